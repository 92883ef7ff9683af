"""Domain-agnostic DataFrame operators; callers supply the column names."""
