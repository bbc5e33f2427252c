"""Column expressions, and numeric helpers that run on a single Arrow batch inside a task."""
