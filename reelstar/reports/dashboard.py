"""The five dashboard reports, computed from a published star schema (read-only) or the sources.

Counts include fact rows with a rating id. Means include every non-null rating and are not rounded.
Reports grouped by user attributes count a fact row once per matching row in the user dimension.
"""

from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from reelstar.functions.measures import mean_rating
from reelstar.plans.build import FACT, publish_star
from reelstar.reports.facts import (
    FACT_MEASURES,
    divide_measures,
    needs_user_dimension,
    build_pairs_from_sources,
    build_pairs_from_star,
    aggregate_measures,
)
from reelstar.sizing import materialize_if_large
from reelstar.sources.namespace import Namespace, Snapshot
from reelstar.sources.tables import read_sources

# These grouping columns are shown as text on the dashboard, but sorted numerically.
_NUMERIC_GROUPS = ("year", "rating")


@dataclass(frozen=True)
class Report:
    """A dashboard report definition: grouping columns, optional count column and sort order."""

    name: str
    groups: tuple[str, ...]
    count: str | None = "total_ratings"
    has_mean: bool = True
    busiest_first: bool = False

    def answer(
        self, spark: SparkSession, data_dir: str, target: str | None
    ) -> DataFrame:
        """Run the report on the star schema in ``target`` if it exists, or else on the sources."""
        if target and FACT in (star := Namespace(spark, target).snapshot()):
            return self.run(build_pairs_from_star(star, self.groups), star.table(FACT))
        sources = read_sources(spark, data_dir)
        return self.run(
            build_pairs_from_sources(sources, self.groups), sources["ratings"]
        )

    def run(self, pairs: DataFrame, ratings: DataFrame | None = None) -> DataFrame:
        """Return the report rows in display order, sizing tasks from ``ratings`` if given."""
        facts = (
            pairs
            if needs_user_dimension(self.groups)
            else divide_measures(pairs, col("user_rows"))
        )
        measures = [col("total_ratings").alias(self.count)] if self.count else []
        if self.has_mean:
            measures.append(mean_rating().alias("avg_rating"))
        if self.busiest_first:
            measures.append(col("total_ratings").alias("_volume"))
        result = aggregate_measures(facts, *self.groups).select(*self.groups, *measures)
        if ratings is not None:
            result = materialize_if_large(result, ratings)
        sort_keys = [desc("_volume")] if self.busiest_first else []
        sort_keys += [asc_nulls_last(column) for column in self.groups]
        return result.orderBy(sort_keys).drop("_volume")

    def dashboard_cell(self) -> Column:
        """Return a struct of this report's settings and grouping keys, in the shared schema."""
        fields = [
            lit(self.name).alias("report"),
            lit(self.count is not None).alias("has_count"),
            lit(self.has_mean).alias("has_mean"),
            lit(self.busiest_first).alias("busiest_first"),
            (lit(1) if needs_user_dimension(self.groups) else col("user_rows")).alias(
                "repeats"
            ),
        ]
        for position, column in zip_longest((1, 2), self.groups):
            label = col(column) if column else lit(None)
            numeric_sort_key = label if column in _NUMERIC_GROUPS else lit(None)
            fields.append(label.cast("string").alias(f"label_{position}"))
            fields.append(numeric_sort_key.cast("long").alias(f"number_{position}"))
        return struct(fields)


DAYPART_GENDER = Report(
    "ratings_by_daypart_gender", ("time_period", "gender"), has_mean=False
)
AGE_OCCUPATION = Report(
    "ratings_by_age_occupation", ("age_group", "occupation"), busiest_first=True
)
YEARLY_VOLUME = Report("ratings_by_year", ("year",))
YEARLY_MEAN = Report("avg_rating_by_year", ("year",), count=None)
OCCUPATION_HISTOGRAM = Report(
    "rating_histogram_by_occupation", ("occupation", "rating"), count="rating_count"
)
REPORTS = (
    DAYPART_GENDER,
    AGE_OCCUPATION,
    YEARLY_VOLUME,
    YEARLY_MEAN,
    OCCUPATION_HISTOGRAM,
)


def dashboard(star: Snapshot) -> DataFrame:
    """Compute all five reports from one snapshot with a single scan of the fact table."""
    report_keys = inline(array([report.dashboard_cell() for report in REPORTS]))
    exploded = build_pairs_from_star(star).select(report_keys, *FACT_MEASURES)
    exploded = divide_measures(exploded, col("repeats")).drop("repeats")
    totals = aggregate_measures(exploded, *exploded.drop(*FACT_MEASURES).columns)
    totals = materialize_if_large(totals, star.table(FACT))
    display_order = Window.partitionBy("report").orderBy(
        when(col("busiest_first"), col("total_ratings")).desc(),
        *map(asc_nulls_last, ["number_1", "label_1", "number_2", "label_2"]),
    )
    return totals.select(
        "report",
        row_number().over(display_order).cast("long").alias("position"),
        "label_1",
        "label_2",
        when(col("has_count"), col("total_ratings")).alias("total_ratings"),
        when(col("has_mean"), mean_rating()).alias("avg_rating"),
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run all five reports on the star schema in ``target``, first publishing it if missing."""
    star = Namespace(spark, target).snapshot()
    return dashboard(star if FACT in star else publish_star(spark, data_dir, target))


def ratings_by_daypart_gender(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the rating count by AM/PM and gender."""
    return DAYPART_GENDER.answer(spark, data_dir, target)


def ratings_by_age_occupation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the rating count and mean by age group and occupation, highest count first."""
    return AGE_OCCUPATION.answer(spark, data_dir, target)


def ratings_by_year(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the rating count and mean by year."""
    return YEARLY_VOLUME.answer(spark, data_dir, target)


def avg_rating_by_year(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the mean rating by year."""
    return YEARLY_MEAN.answer(spark, data_dir, target)


def rating_histogram_by_occupation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the count of each rating value by occupation."""
    return OCCUPATION_HISTOGRAM.answer(spark, data_dir, target)
