"""Column expressions for list and timestamp parsing, substring counting and safe arithmetic."""
