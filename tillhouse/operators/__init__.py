"""Domain-agnostic DataFrame operators that handle data volume, skew and reuse."""
