"""Reusable DataFrame operators: relational, skew-aware, ordering, windows, sequences and state."""
