"""Column expressions shared by the operators: predicates, hashing, JSON and distributions."""
