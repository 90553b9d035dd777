"""Column expressions and task-side array helpers."""
