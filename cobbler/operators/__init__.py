"""DataFrame operators: quality rules, conforming, history merges, marts and monitoring."""
