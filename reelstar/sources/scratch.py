"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelstar.concurrency import map_concurrently
from reelstar.sources.locations import Location, OwnedLocation

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_dirs: ContextVar[list[OwnedLocation] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelstar-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> OwnedLocation:
    """Return a unique path under the shared checkpoint directory."""
    return Location(spark, get_checkpoint_dir(spark)).new_child(f"reelstar-{label}")


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates lineage, freezes non-deterministic columns and gives the planner an accurate
    size. The table is deleted when the enclosing ``scratch_scope``, or else the application, exits.
    """
    return _materialize_to_parquet(df, _scoped_dirs.get(), compression)


def materialize_all(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch tables that this thread created inside the block.

    Yields a variant of ``materialize`` for results that must outlive the scope.
    """
    materialize_in_parent = partial(_materialize_to_parquet, scope=_scoped_dirs.get())
    scratch_dirs: list[OwnedLocation] = []
    token = _scoped_dirs.set(scratch_dirs)
    try:
        yield materialize_in_parent
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query finishes instead of waiting for garbage collection.

    Intended for iterative jobs that materialize every step and so never reuse shuffle output.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def _materialize_to_parquet(
    df: DataFrame, scope: list[OwnedLocation] | None, compression: str | None = None
) -> DataFrame:
    scratch_dir = new_scratch_dir(df.sparkSession, "scratch")
    df.write.parquet(scratch_dir.uri, compression=compression)
    if scope is None:
        scratch_dir.remove_on_exit()
    else:
        scope.append(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir.uri)
