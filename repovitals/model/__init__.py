"""Cross-validated gradient-boosted trees: training, scoring, evaluation and search."""
