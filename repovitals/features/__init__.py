"""Feature engineering: transform raw exports into one feature row per repository."""
