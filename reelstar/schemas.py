"""Input table schemas: columns in file order, maximum string lengths and foreign keys."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
DATE = DateType()


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is in characters; ``references`` is the parent table."""

    name: str
    type: DataType = INTEGER
    max_length: int | None = None
    references: str | None = None


# The eight source tables of the star schema. Each declares ``id`` as its primary key.
SOURCE_TABLES: dict[str, tuple[Field, ...]] = {
    "age_group": (Field("id"), Field("name", TEXT, 45)),
    "genres": (Field("id"), Field("name", TEXT, 255)),
    "occupations": (Field("id"), Field("name", TEXT, 255)),
    "movies": (Field("id"), Field("title", TEXT, 255), Field("release_year", TEXT, 4)),
    "users": (
        Field("id"),
        Field("age", references="age_group"),
        Field("gender", TEXT, 1),
        Field("zip_code", TEXT, 255),
        Field("occupation_id", references="occupations"),
    ),
    "genres_movies": (
        Field("id"),
        Field("movie_id", references="movies"),
        Field("genre_id", references="genres"),
    ),
    "ratings": (
        Field("id"),
        Field("user_id", references="users"),
        Field("movie_id", references="movies"),
        Field("rating"),
        Field("rated_at", TIMESTAMP),
    ),
    "tags": (
        Field("id"),
        Field("user_id", references="users"),
        Field("movie_id", references="movies"),
        Field("tags", TEXT, 4000),
        Field("created_at", TIMESTAMP),
    ),
}

# Tables delivered after the initial load. Each starts with a unique arrival sequence number.
DELIVERY_TABLES: dict[str, tuple[Field, ...]] = {
    "landing_lines": (
        Field("line_id"),
        Field("table_name", TEXT),
        Field("file_name", TEXT),
        Field("landed_at", TIMESTAMP),
        Field("line_no"),
        Field("raw_line", TEXT),
    ),
    "user_snapshots": (
        Field("row_id"),
        Field("user_id"),
        Field("age"),
        Field("gender", TEXT),
        Field("zip_code", TEXT),
        Field("occupation_id"),
        Field("snapshot_at", TIMESTAMP),
    ),
    "movie_snapshots": (
        Field("row_id"),
        Field("movie_id"),
        Field("title", TEXT),
        Field("release_year", TEXT),
        Field("snapshot_at", TIMESTAMP),
    ),
    "calendar_marks": (
        Field("mark_id"),
        Field("calendar_date", DATE),
        Field("day_type", TEXT),
        Field("announced_at", TIMESTAMP),
    ),
}

# Column order of a wide DataFrame that combines rows from multiple source tables.
RECORD_COLUMNS = (
    "id",
    "name",
    "title",
    "release_year",
    "age",
    "gender",
    "zip_code",
    "occupation_id",
    "user_id",
    "movie_id",
    "genre_id",
    "rating",
    "rated_at",
    "tags",
    "created_at",
)


def get_schema(table: str) -> StructType:
    """Return the Spark schema of a source or delivery table."""
    fields = (SOURCE_TABLES | DELIVERY_TABLES)[table]
    return StructType([StructField(field.name, field.type) for field in fields])


def get_column_names(table: str) -> list[str]:
    """Return the column names of a source or delivery table, in file order."""
    return get_schema(table).fieldNames()
