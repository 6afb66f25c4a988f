"""ML models trained on the loan portfolio. Each is saved to a directory after fitting and reloaded for scoring."""
