"""Atomic commits across multiple Parquet tables.

Surrogate keys change between builds, so a reader must never see a new dimension table with an old
fact table. Overwriting in place cannot guarantee that. Instead, every write goes to a new
directory, and a versioned manifest lists the directories that make up each table. Changes become
visible to readers only when the next manifest is added::

    <root>/data/<table>-<unique>/    immutable Parquet files
    <root>/manifests/<n>.json        tables and progress markers as of commit n

A namespace supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import accumulate
from typing import Any
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelstar.sources.locations import Location, OwnedLocation
from reelstar.sources.scratch import new_scratch_dir

# Limit the size of a table's manifest entry, regardless of the number of appends and updates.
MAX_PARTS = 24
MAX_RETIRED_FILES = 2000

_COMPRESSION = "zstd"

_RELATIVE_DATA_PATH_PATTERN = re.compile(r"(?<=/)[^/]+(/table=[^/]+)?/[^/]+$")

# Directories written by this run and still referenced by a table. The run may delete only these.
_own_folders: dict[str, OwnedLocation] = {}


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. The transaction is rolled back."""


class Namespace:
    """A directory of versioned tables, created if it does not exist.

    If ``root`` is omitted, the namespace is temporary: it is created under the cluster's shared
    checkpoint directory and deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, root) if root else new_scratch_dir(spark, "warehouse")
        )
        self._data = self.root / "data"
        self._manifests = self.root / "manifests"
        self._manifests.make_folder()
        if not root:
            self.root.remove_on_exit()

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot at ``version`` (default: latest), isolated from later commits."""
        return Snapshot(self, version)

    def table(self, name: str) -> DataFrame:
        """Read the latest version of a table. Use ``snapshot`` for consistent multi-table reads."""
        return self.snapshot().table(name)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table with ``df``, commit, and return the stored table."""
        with self.transaction() as txn:
            return txn.replace(name, df)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, or rolls back if the block raises."""
        txn = Transaction(self)
        try:
            yield txn
        except Exception:
            txn._discard()
            raise
        txn._commit()

    def superseded_paths(self) -> list[str]:
        """List directories and files no current table references, for a retention job to expire."""
        snapshot = self.snapshot()
        data_dirs = set(self._data.child_names()) if self._data.exists() else set()
        retired_files = [
            file for name in snapshot.names() for file in snapshot._retired(name)
        ]
        unused_dirs = sorted(data_dirs - snapshot._folders_in_use())
        return [f"{self._data.uri}/{path}" for path in unused_dirs + retired_files]

    def _last_version(self) -> int:
        """Find the latest version by exponential search, avoiding a listing. Assumes no gaps."""
        low, high = 0, 1
        while self._manifest(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._manifest(mid).exists():
                low = mid
            else:
                high = mid
        return low

    def _manifest(self, version: int) -> Location:
        return self._manifests / f"{version}.json"


class Snapshot:
    """The tables as of one commit, plus ``marks``: metadata that jobs use to track progress."""

    def __init__(self, namespace: Namespace, version: int | None = None):
        self.spark = namespace.spark
        self.version = namespace._last_version() if version is None else version
        manifest = {"tables": {}, "marks": {}}
        if self.version:
            manifest = json.loads(namespace._manifest(self.version).read_text())
        self.marks: dict[str, Any] = manifest["marks"]
        self._tables: dict[str, dict[str, Any]] = manifest["tables"]
        self._namespace = namespace

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(self._tables)

    def table(self, name: str) -> DataFrame:
        """Read a table as of this snapshot."""
        return self._read(name, self._parts(name))

    def last_changed(self, name: str) -> int:
        """Return the version of the commit that last wrote to a table."""
        return self._tables[name].get("changed", 0)

    def part_count(self, name: str) -> int:
        """Return the number of parts (separate writes) in a table, or zero if it does not exist."""
        return len(self._parts(name))

    def create_views(self) -> None:
        """Register every table as a temporary view for ``spark.sql``, pinned to this commit."""
        for name in self._tables:
            self.table(name).createOrReplaceTempView(name)

    def _schema(self, name: str) -> StructType:
        if name not in self:
            raise KeyError(f"no table {name!r} in {self._namespace.root.uri}")
        return StructType.fromJson(self._tables[name]["schema"])

    def _parts(self, name: str) -> list[str]:
        return self._tables[name]["parts"] if name in self else []

    def _retired(self, name: str) -> list[str]:
        """Return the files in the table's parts that have been superseded by an update."""
        return self._tables.get(name, {}).get("retired", [])

    def _live_files(self, name: str) -> list[str]:
        files = {
            _RELATIVE_DATA_PATH_PATTERN.search(uri)[0]
            for uri in self.table(name).inputFiles()
        }
        return sorted(files.difference(self._retired(name)))

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        schema = self._schema(name)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        uris = [f"{self._namespace._data.uri}/{path}" for path in paths]
        df = self.spark.read.schema(schema).parquet(*uris)
        retired = [file.rpartition("/")[2] for file in self._retired(name)]
        return df.filter(~col("_metadata.file_name").isin(retired)) if retired else df

    def _folders_of(self, name: str) -> set[str]:
        return {part.partition("/")[0] for part in self._parts(name)}

    def _folders_in_use(self) -> set[str]:
        return {
            data_dir for name in self._tables for data_dir in self._folders_of(name)
        }


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Threads may write to different tables."""

    def __init__(self, namespace: Namespace):
        super().__init__(namespace)
        self._written: list[OwnedLocation] = []
        self._dropped: set[str] = set()
        self._used_before = self._folders_in_use()

    def create(self, name: str, df: DataFrame) -> DataFrame:
        """Create a table and read it back. Raises ``TableExistsError`` if it already exists."""
        if name in self:
            raise TableExistsError(f"table {name!r} already exists")
        return self.replace(name, df)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and read it back. ``df`` may read from the table it replaces."""
        self._record(name, df.schema, [self._write(name, df).name])
        return self.table(name)

    def append(
        self, name: str, df: DataFrame, sort_col: str | None = None
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and read back only the appended rows.

        Sorting files by ``sort_col`` lets filters on that column skip most Parquet pages.
        """
        self._require_same_columns(name, df.schema)
        self._compact(name, sort_col)
        data_dir = self._write(name, df, sort_col)
        self._record(name, df.schema, [*self._parts(name), data_dir.name])
        return self._read(name, [data_dir.name])

    def update(
        self,
        name: str,
        filter_fn: Callable[[DataFrame], DataFrame],
        update_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``update_fn`` to the files containing rows that match ``filter_fn`` (copy-on-write).

        ``update_fn`` must leave rows that ``filter_fn`` does not select unchanged.
        """
        if not self._parts(name):
            return
        # Carry a file name checksum, rather than the full path, through the joins in ``filter_fn``.
        # A checksum collision only causes an unaffected file to be rewritten unchanged.
        tagged_df = self.table(name).withColumn("_file", F.crc32("_metadata.file_name"))
        limit = MAX_RETIRED_FILES - len(self._retired(name))
        crcs = {
            crc
            for (crc,) in filter_fn(tagged_df)
            .select("_file")
            .distinct()
            .take(limit + 1)
        }
        files = [
            f
            for f in self._live_files(name)
            if crc32(f.rpartition("/")[2].encode()) in crcs
        ]
        if len(files) > limit:
            self.replace(name, update_fn(self.table(name)))
        elif files:
            updated_df = update_fn(self._read(name, files))
            self._tables[name]["retired"] = self._retired(name) + files
            self.append(name, updated_df)

    def add_columns(self, name: str, ddl: str) -> None:
        """Add any missing columns in ``ddl`` to the table schema. Existing rows read them as null."""
        schema = self._schema(name)
        new_fields = [
            field for field in StructType.fromDDL(ddl) if field.name not in schema.names
        ]
        self._tables[name]["schema"] = StructType(
            schema.fields + new_fields
        ).jsonValue()

    def append_routed(
        self, df: DataFrame, destination: Column, schemas: Mapping[str, StructType]
    ) -> None:
        """Append each row to the table named by ``destination``, in a single pass over ``df``.

        ``schemas`` maps every destination table to its subset of the columns of ``df``.
        """
        for name, schema in schemas.items():
            self._require_same_columns(name, schema)
        data_dir = self._new_folder("routed")
        routed_df = df.withColumn("table", destination)
        routed_df.write.partitionBy("table").parquet(
            data_dir.uri, compression=_COMPRESSION
        )
        partitions = {
            child.partition("=")[2] for child in data_dir.child_names() if "=" in child
        }
        if undeclared := partitions - set(schemas):
            raise ValueError(
                f"rows were routed to undeclared tables: {sorted(undeclared)}"
            )
        for name, schema in schemas.items():
            new_parts = [f"{data_dir.name}/table={name}"] if name in partitions else []
            self._compact(name)
            self._record(name, schema, self._parts(name) + new_parts)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table, replacing any existing table named ``new_name``."""
        self._tables[new_name] = self._tables.pop(name) | {"changed": self.version + 1}

    def drop(self, name: str) -> None:
        """Drop a table if it exists. Its files are deleted only if this run wrote them."""
        self._dropped |= self._folders_of(name)
        self._tables.pop(name, None)

    def _new_folder(self, prefix: str) -> OwnedLocation:
        if not prefix.isidentifier():
            raise ValueError(f"{prefix!r} is not a valid table name")
        data_dir = self._namespace._data.new_child(prefix)
        self._written.append(data_dir)
        return data_dir

    def _write(
        self, name: str, df: DataFrame, sort_col: str | None = None
    ) -> OwnedLocation:
        data_dir = self._new_folder(name)
        output_df = df.sortWithinPartitions(sort_col) if sort_col else df
        output_df.write.parquet(data_dir.uri, compression=_COMPRESSION)
        return data_dir

    def _compact(self, name: str, sort_col: str | None = None) -> None:
        """Compact the smallest parts once the table reaches ``MAX_PARTS``.

        A part is merged only with others whose combined size is at least its own, so each row is
        rewritten a logarithmic number of times over the life of the table.
        """
        if self.part_count(name) < MAX_PARTS:
            return
        by_size = sorted(
            ((self._namespace._data / p).size(), p) for p in self._parts(name)
        )
        sizes, parts = map(list, zip(*by_size))
        merge_counts = [
            i + 1 for i, total in enumerate(accumulate(sizes)) if total >= 2 * sizes[i]
        ]
        num_to_merge = max([2, *merge_counts])
        compacted_dir = self._write(
            name, self._read(name, parts[:num_to_merge]), sort_col
        )
        self._record(
            name, self._schema(name), [*parts[num_to_merge:], compacted_dir.name]
        )

    def _record(self, name: str, schema: StructType, parts: list[str]) -> None:
        self._tables[name] = {
            "schema": schema.toNullable().jsonValue(),
            "parts": parts,
            "retired": [
                file for file in self._retired(name) if file.rpartition("/")[0] in parts
            ],
            "changed": self.version + 1,
        }

    def _require_same_columns(self, name: str, schema: StructType) -> None:
        if (
            name in self
            and (stored := self._schema(name).simpleString()) != schema.simpleString()
        ):
            raise ValueError(
                f"table {name!r} holds {stored}, not {schema.simpleString()}"
            )

    def _discard(self) -> None:
        for data_dir in self._written:
            data_dir.remove()

    def _commit(self) -> None:
        manifest = json.dumps({"tables": self._tables, "marks": self.marks})
        try:
            self._namespace._manifests.add_file(f"{self.version + 1}.json", manifest)
        except FileExistsError as error:
            self._discard()
            raise ConcurrentWriteError(f"another writer committed {error}") from error
        written_dirs = {data_dir.name: data_dir for data_dir in self._written}
        _own_folders.update(written_dirs)
        for name in (self._used_before | written_dirs.keys()) - self._folders_in_use():
            data_dir = _own_folders.pop(name, None)
            if data_dir and name in self._dropped:
                data_dir.remove()
