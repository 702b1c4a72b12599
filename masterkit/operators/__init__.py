"""Relational operators: keyed joins, per-key reduction, id assignment, merges and change history."""
