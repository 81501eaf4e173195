"""Data quality checks for the source tables, whose declared key constraints are not enforced."""
