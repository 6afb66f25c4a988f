"""Data quality checks: declarative mart tests, raw feed profiling, and reconciliation between layers."""
