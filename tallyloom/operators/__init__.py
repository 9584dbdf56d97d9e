"""Domain-independent DataFrame operators shared across analyses."""
