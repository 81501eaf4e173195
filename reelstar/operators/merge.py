"""Merge operators: upserts and slowly changing dimension (SCD) Types 0, 1 and 2."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lag,
    lead,
    lit,
    raise_error,
    row_number,
    struct,
    when,
)

from reelstar.functions.clock import timestamp_ntz_literal
from reelstar.operators.joins import USES, lookup_join, popular_join


def find_new_members(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return source rows whose key is not in ``target`` (SCD Type 0). Matching is null-safe."""
    return lookup_join(
        source, target.select(key).distinct(), key, "anti", null_safe=True
    )


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Insert each source row, replacing all target rows with the same key (SCD Type 1).

    ``source`` must have one row per non-null key. Unmatched target rows are unchanged.
    """
    return lookup_join(target, source.select(key), key, "anti").unionByName(source)


def overwrite_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Update matching target rows with the non-key columns of ``updates`` (one row per key).

    If ``updates`` is materialized with each key's ``USES`` count, hot keys are not shuffled.
    """
    aliases = {
        column: f"_new_{column}"
        for column in updates.columns
        if column not in (key, USES)
    }
    flagged_updates = updates.withColumnsRenamed(aliases).withColumn(
        "_found", lit(True)
    )
    assignments = {
        name: when(col("_found"), col(aliases[name])).otherwise(col(name))
        for name in aliases
    }
    join = popular_join if USES in updates.columns else lookup_join
    return (
        join(target, flagged_updates, key, "left")
        .withColumns(assignments)
        .drop("_found", *aliases.values())
    )


def build_scd2_history(
    snapshots: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build a full SCD Type 2 history with a version for each key's initial state and each change.

    ``snapshots`` must have one row per key and ``time_col``, so a window partition holds at most
    one row per extract. A version is valid from ``valid_from`` (inclusive) to ``valid_to``
    (exclusive, null for the current version). Change detection is null-safe.
    """
    window = Window.partitionBy(key).orderBy(time_col)
    state = struct(*tracked_cols)
    changes = snapshots.withColumn(
        "_changed", ~lag(state).over(window).eqNullSafe(state)
    )
    valid_to = lead(time_col).over(window)
    return changes.filter("_changed").select(
        key,
        row_number().over(window).cast("long").alias("version"),
        *tracked_cols,
        col(time_col).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def build_initial_scd2_versions(
    snapshot: DataFrame, key: str, tracked_cols: Sequence[str], as_of: datetime
) -> DataFrame:
    """Build the initial SCD Type 2 load: each snapshot row is version 1, current from ``as_of``."""
    return _build_current_versions(
        snapshot.withColumn("version", lit(1)), key, tracked_cols, as_of
    )


def build_next_scd2_versions(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Build the SCD Type 2 versions for new and changed members in an incremental load.

    ``snapshot`` must have one row per key. A change dated at or before the start of the current
    version would overlap it, and fails the job.
    """
    current = history.filter("is_current").select(
        key, "version", "valid_from", struct(*tracked_cols).alias("_state")
    )
    changed = lookup_join(snapshot, current, key, "left").filter(
        ~col("_state").eqNullSafe(struct(*tracked_cols))
    )
    error_msg = format_string(
        f"the snapshot of {as_of} is not newer than the history of %s", key
    )
    version = when(
        col("valid_from") >= timestamp_ntz_literal(as_of), raise_error(error_msg)
    )
    version = version.otherwise(coalesce("version", lit(0)) + 1)
    return _build_current_versions(
        changed.withColumn("version", version), key, tracked_cols, as_of
    )


def apply_scd2_versions(
    history: DataFrame, new_versions: DataFrame, key: str
) -> DataFrame:
    """Append ``new_versions`` to an SCD Type 2 ``history`` and expire the superseded versions."""
    effective_times = new_versions.select(
        key, col("valid_from").alias("_superseded_at")
    )
    valid_to = coalesce("valid_to", "_superseded_at")
    return (
        lookup_join(history, effective_times, key, "left")
        .withColumns({"valid_to": valid_to, "is_current": valid_to.isNull()})
        .drop("_superseded_at")
        .unionByName(new_versions)
    )


def _build_current_versions(
    members: DataFrame, key: str, tracked_cols: Sequence[str], as_of: datetime
) -> DataFrame:
    return members.select(
        key,
        col("version").cast("long"),
        *tracked_cols,
        timestamp_ntz_literal(as_of).alias("valid_from"),
        timestamp_ntz_literal(None).alias("valid_to"),
        lit(True).alias("is_current"),
    )
