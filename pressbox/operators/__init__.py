"""Domain-independent DataFrame operations, all resistant to key skew."""
