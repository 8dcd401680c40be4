"""Reports on input data, features and repository history."""
