"""DataFrame operators: cleaning, counting, ranking, scoring and matching."""
