"""Forecasting each movie's number of ratings in the coming year."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    make_date,
    sequence,
    when,
    year,
    zeroifnull,
)

from reelstar.operators.frames import filter_not_null
from reelstar.sources.scratch import materialize
from reelstar.sources.tables import read_table

# Down-weight older years, which reflect site growth more than a movie's demand trend.
_YEARLY_WEIGHT_DECAY = 0.5

_RIDGE_PENALTY = 1.0

# The correction is halved for a movie with this many ratings last year.
_SHRINKAGE_RATINGS = 20

_FEATURES = [
    "ratings_last_quarter",
    "ratings_last_year",
    "ratings_year_before",
    "yearly_mean",
]


def forecast_demand(ratings: DataFrame, start: date | None = None) -> DataFrame:
    """Forecast each movie's rating count for the 12 months beginning with the month of ``start``.

    Only movies rated before that month are included. ``start`` defaults to the month after the last
    rating.

    The forecast is last year's count plus a correction from a regression pooled over all movies.
    It is trained on past years, weighted by recency, with the last quarter, the last two years and
    the lifetime mean as features. The correction shrinks for frequently rated movies, where last
    year's count is sufficient, and is zero if there is no training history.
    """
    month = year("rated_at") * 12 + F.month("rated_at") - 1
    valid_ratings = filter_not_null(ratings, "movie_id", "rated_at")
    monthly_counts = materialize(
        valid_ratings.groupBy("movie_id", month.alias("month")).count()
    )
    if start is None:
        last_month = monthly_counts.agg(F.max("month")).first()[0]
        origin = (last_month or 0) + 1
    else:
        origin = start.year * 12 + start.month - 1

    lag_features = materialize(
        _build_lag_features(monthly_counts.filter(col("month") < origin), origin)
    )
    forecast = col("ratings_last_year") + _fit_correction(
        lag_features.filter("years_back > 0")
    )
    return lag_features.filter("years_back = 0").select(
        "movie_id",
        make_date(lit(origin // 12), lit(origin % 12 + 1), lit(1)).alias(
            "forecast_from"
        ),
        "ratings_year_before",
        "ratings_last_year",
        greatest(forecast, lit(0.0)).alias("forecast_ratings"),
    )


def movie_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many ratings each movie will get next year, to plan film campaigns."""
    return forecast_demand(read_table(spark, data_dir, "ratings"))


def _build_lag_features(monthly_counts: DataFrame, origin: int) -> DataFrame:
    """Build each movie's lag features and next-year ``outcome`` per year back from ``origin``."""
    months_ago = origin - 1 - col("month")
    yearly_counts = monthly_counts.groupBy(
        "movie_id", floor(months_ago / 12).alias("rated_back")
    ).agg(
        F.sum("count").alias("ratings"),
        F.sum(when(months_ago % 12 < 3, col("count")).otherwise(0)).alias(
            "late_ratings"
        ),
        F.max(months_ago + 1).alias("months"),
    )
    # Fill gaps: each year with ratings also generates rows for the empty years that follow it.
    window = Window.partitionBy("movie_id").orderBy(desc("rated_back"))
    gap_end = lead("rated_back", default=-1).over(window) + 1
    gap_filled = yearly_counts.withColumns(
        {
            "so_far": F.sum("ratings").over(window),
            "months": F.max("months").over(window),
            "years": sequence("rated_back", gap_end),
        }
    ).withColumn("years_back", explode("years"))

    def zero_if_gap(column: str) -> Column:
        return when(col("rated_back") == col("years_back"), col(column)).otherwise(0)

    window = Window.partitionBy("movie_id").orderBy(desc("years_back"))
    lifetime_months = greatest(col("months") - 12 * col("years_back"), lit(12))
    return gap_filled.select(
        "movie_id",
        "years_back",
        zero_if_gap("late_ratings").alias("ratings_last_quarter"),
        zero_if_gap("ratings").alias("ratings_last_year"),
        lag(zero_if_gap("ratings"), default=0)
        .over(window)
        .alias("ratings_year_before"),
        (col("so_far") * 12 / lifetime_months).alias("yearly_mean"),
        lead(zero_if_gap("ratings")).over(window).alias("outcome"),
    )


def _fit_correction(examples: DataFrame) -> Column:
    """Fit a weighted ridge regression in one pass and return the correction expression.

    The variance of a count grows with its size, so examples are weighted by the inverse size.
    """
    last_year = col("ratings_last_year")
    shrinkage = _SHRINKAGE_RATINGS / (last_year + _SHRINKAGE_RATINGS)
    terms = [shrinkage, *[shrinkage * col(feature) for feature in _FEATURES]]
    weight = F.pow(_YEARLY_WEIGHT_DECAY, "years_back") / (
        1 + last_year + col("yearly_mean")
    )
    products = [
        weight * a * b for a in terms for b in [*terms, col("outcome") - last_year]
    ]
    sums = examples.agg(*[zeroifnull(F.sum(product)) for product in products]).first()
    moments = np.reshape(sums, (len(terms), -1))
    coefficients = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(terms)), moments[:, -1]
    )
    return sum(
        term * float(coefficient) for term, coefficient in zip(terms, coefficients)
    )
