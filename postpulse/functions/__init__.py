"""Column expressions for one post."""
