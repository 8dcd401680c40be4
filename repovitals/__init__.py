"""Features, data profiles and boosted-tree models to predict which repositories stay active."""

__version__ = "0.2.0"
