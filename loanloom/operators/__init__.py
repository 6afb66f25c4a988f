"""Domain-independent DataFrame operators. All of them keep work distributed when keys are skewed."""
