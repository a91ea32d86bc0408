"""DataFrame operators: transformations from raw trips to results, and shared algorithms."""
