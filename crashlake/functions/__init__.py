"""Column expressions for string parsing, predicates, JSON pages and geometry."""
