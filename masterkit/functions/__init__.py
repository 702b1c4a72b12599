"""Column functions: each returns a ``Column`` so Catalyst folds it into generated code."""
