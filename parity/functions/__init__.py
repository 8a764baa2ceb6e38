"""Column functions: canonical forms, match predicates, collection rules and legacy verdicts."""
