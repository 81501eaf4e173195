"""Column expressions for dates, times of day, rating measures and text."""
