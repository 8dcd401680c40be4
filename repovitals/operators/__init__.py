"""Domain-agnostic DataFrame operators for joins, ordering and graphs."""
