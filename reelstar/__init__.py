"""A movie-ratings warehouse on Spark: CSV loading, a star schema, reports, models and streams."""

__version__ = "0.1.0"
