"""Statistics and reports computed from the cases table."""
