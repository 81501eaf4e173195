"""Drill-down reports: year-over-year change, calendar and demographic subtotals, hour of week.

Windows not partitioned by user or movie run over aggregated totals, which stay small because
dates and lookup codes have low cardinality.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    grouping_id,
    hour,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from reelstar.functions.dates import calendar_attributes, date_of
from reelstar.functions.measures import mean_rating, sum_columns
from reelstar.operators.frames import union_all
from reelstar.reports.facts import (
    DEMOGRAPHICS,
    FACT_MEASURES,
    build_facts_from_sources,
    build_pairs_from_sources,
    aggregate_measures,
)
from reelstar.sizing import materialize_if_large
from reelstar.sources.tables import read_sources

_PERIODS = ("year", "quarter", "month", "day")
_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 7 * _HOURS_PER_DAY


def compute_year_over_year_change(facts: DataFrame) -> DataFrame:
    """Compute each year's rating count and mean, and their change from the prior calendar year."""
    avg_rating = mean_rating().alias("avg_rating")
    yearly_totals = aggregate_measures(facts, "year").select(
        "year", "total_ratings", avg_rating
    )
    prior_year = Window.orderBy("year").rangeBetween(-1, -1)
    changes = {"count_change": "total_ratings", "avg_change": "avg_rating"}
    return yearly_totals.withColumns(
        {
            name: col(column) - F.max(column).over(prior_year)
            for name, column in changes.items()
        }
    )


def calendar_rollup(facts: DataFrame) -> DataFrame:
    """Roll up rating count, exact active users and mean by day, month, quarter, year and overall.

    A user is counted on their first active day of each period. That makes distinct users additive,
    so the subtotals are computed over one row per date instead of five copies of every fact row.
    """
    user_days = aggregate_measures(facts, "user_id", date_of("rated_at").alias("date"))
    previous_date = lag("date").over(Window.partitionBy("user_id").orderBy("date"))
    first_active_flags = {"day": lit(True), "all": col("previous").isNull()} | {
        period: ~trunc("previous", period).eqNullSafe(trunc("date", period))
        for period in ("month", "quarter", "year")
    }
    user_counts = [
        count_if(flag).alias(f"users_{grain}")
        for grain, flag in first_active_flags.items()
    ]
    daily_totals = user_days.withColumn("previous", previous_date).groupBy("date")
    daily_totals = daily_totals.agg(*sum_columns(*FACT_MEASURES), *user_counts)

    # A zero-count row with a null date keeps the grand total in the result when there are no facts.
    placeholder = facts.sparkSession.range(1).select(
        lit(0).alias("total_ratings"), lit(0).alias("users_all")
    )
    grains = lit([*reversed(_PERIODS), "all"])
    subtotals = (
        union_all([daily_totals, placeholder])
        .withColumns(calendar_attributes("date"))
        .rollup(*_PERIODS)
        .agg(
            grains[bit_count(grouping_id())].alias("grain"),
            *sum_columns(
                *FACT_MEASURES, *[f"users_{grain}" for grain in first_active_flags]
            ),
        )
    )
    active_users = coalesce(
        *[when(col("grain") == g, col(f"users_{g}")) for g in first_active_flags]
    )
    return subtotals.filter(col("year").isNotNull() | (col("grain") == "all")).select(
        "grain",
        *_PERIODS,
        "total_ratings",
        active_users.alias("active_users"),
        mean_rating().alias("avg_rating"),
    )


def demographic_cube(facts: DataFrame) -> DataFrame:
    """Compute totals for every grouping set of age group, gender and occupation.

    ``rolled_up`` is a bitmask of the omitted attributes (4, 2 and 1 respectively). Counts of users
    with one profile are additive; only the few with several keep their id for a distinct count.
    """
    has_multiple_profiles = count("*").over(Window.partitionBy("user_id")) > 1
    profile_totals = (
        aggregate_measures(facts, "user_id", *DEMOGRAPHICS)
        .withColumn("shared_user", when(has_multiple_profiles, col("user_id")))
        .groupBy(*DEMOGRAPHICS, "shared_user")
        .agg(
            *sum_columns(*FACT_MEASURES),
            count_if(col("shared_user").isNull()).alias("own_users"),
        )
    )
    subtotals = profile_totals.cube(*DEMOGRAPHICS).agg(
        grouping_id().alias("rolled_up"),
        (F.sum("own_users") + count_distinct("shared_user")).alias("user_count"),
        *sum_columns(*FACT_MEASURES),
    )
    return subtotals.select(
        "rolled_up",
        *DEMOGRAPHICS,
        "total_ratings",
        "user_count",
        mean_rating().alias("avg_rating"),
        (col("recommendations") / col("rating_rows")).alias("recommend_share"),
    )


def weekday_hour_grid(facts: DataFrame) -> DataFrame:
    """Return each age group's rating count and share for all 168 hours of the week, zero-filled."""
    hour_of_week = weekday("rated_at") * _HOURS_PER_DAY + hour("rated_at")
    age_groups = (
        aggregate_measures(facts, "age_group", hour_of_week.alias("slot"))
        .groupBy("age_group")
        .agg(
            map_from_entries(collect_list(struct("slot", "total_ratings"))).alias(
                "counts"
            ),
            F.sum("total_ratings").alias("band_total"),
        )
    )
    grid = age_groups.withColumn(
        "slot", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
    )
    rating_count = coalesce(try_element_at("counts", "slot"), lit(0))
    return grid.select(
        "age_group",
        (floor(col("slot") / _HOURS_PER_DAY) + 1).alias("day_of_week"),
        (col("slot") % _HOURS_PER_DAY).cast("long").alias("hour"),
        rating_count.alias("total_ratings"),
        try_divide(rating_count, "band_total").alias("share"),
    )


def rating_change_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the year-over-year change in rating count and mean rating."""
    sources = read_sources(spark, data_dir)
    return materialize_if_large(
        compute_year_over_year_change(build_pairs_from_sources(sources, ["year"])),
        sources["ratings"],
    )


def ratings_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rating and active user totals by year, quarter, month and day."""
    return _run_drilldown(calendar_rollup, spark, data_dir)


def ratings_demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals, user count and recommendation rate per demographic group, with subtotals."""
    return _run_drilldown(demographic_cube, spark, data_dir)


def ratings_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each age group's rating activity by weekday and hour, for scheduling campaigns."""
    return _run_drilldown(weekday_hour_grid, spark, data_dir)


def _run_drilldown(
    transform: Callable[[DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    sources = read_sources(spark, data_dir)
    return materialize_if_large(
        transform(build_facts_from_sources(sources)), sources["ratings"]
    )
