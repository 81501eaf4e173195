"""Tests for strict CSV loading. The malformed records in this file are synthetic."""

import gzip
import os
import re
from random import Random

import pytest

from reelstar.plans import sql
from reelstar.plans.build import build_warehouse, load_staging
from reelstar.plans.staging import BUILD_STAGING, REJECTED_EXPORT_LINES
from reelstar.schemas import SOURCE_TABLES, get_column_names, get_schema
from reelstar.sources.csv_files import read_csv, read_records, write_csv
from reelstar.sources.tables import conform_to_schema, read_table
from tests.awkward import TEXTS, csv_record
from tests.exports import EXPORTS, write_exports
from tests.support import at, create_table_df, in_order, rows_of

EDGE_CASE_TEXTS = [
    *TEXTS,
    "\n",
    "\r",
    "a\r",
    '"',
    '""',
    '"\n"',
    ",",
    "#x",
    "\ufeffx",
    "a\x1fb",
    '\\"',
]
CORRUPTION_TOKENS = [
    "",
    '"',
    '""',
    ",",
    " ",
    "\t",
    "\n",
    "\r",
    "\\",
    "-",
    ".",
    ":",
    "0",
    "6",
    "9" * 19,
    "é",
]


def load(spark, csv_dir, table):
    return rows_of(
        read_csv(spark, str(csv_dir), [table]).select(get_column_names(table))
    )


def nullify_empty_strings(rows):
    return in_order([None if value == "" else value for value in row] for row in rows)


def test_round_trip_preserves_all_tables(spark, awkward, tmp_path):
    for table in SOURCE_TABLES:
        write_csv(
            read_table(spark, awkward, table).repartition(2), f"{tmp_path}/{table}.csv"
        )
    for table, staged_df in BUILD_STAGING.tables(
        load_staging(spark, str(tmp_path))
    ).items():
        assert staged_df.schema == get_schema(table)
        assert rows_of(staged_df) == nullify_empty_strings(
            read_table(spark, awkward, table).collect()
        )


def test_round_trip_preserves_control_characters(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "\0", 'a\0"b', '\0\0"']
    rows = [(row_id, 1, 2, text, None) for row_id, text in enumerate(texts)]
    write_csv(create_table_df(spark, "tags", rows), f"{tmp_path}/tags.csv")
    assert load(spark, tmp_path, "tags") == nullify_empty_strings(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [7, 64, 1 << 20])
def test_reads_multiline_records_across_input_splits(
    spark, configure, tmp_path, line_end, split_bytes
):
    rows = [
        (row_id, text)
        for row_id, text in enumerate(EDGE_CASE_TEXTS)
        if len(text or "") < 99
    ]
    records = ['id,"two\nlines"', *map(csv_record, rows), ""]
    (tmp_path / "genres.csv").write_bytes(line_end.join(records).encode("utf-8-sig"))
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.maxPartitionNum", 3)
    assert load(spark, tmp_path, "genres") == nullify_empty_strings(rows)


@pytest.mark.parametrize("split_bytes", [50, 1 << 20])
def test_reads_all_records_from_files_with_many_quotes_and_newlines(
    spark, configure, tmp_path, split_bytes
):
    rng, expected = Random(3), []
    (tmp_path / "genres.csv").mkdir()
    for file_index, header in enumerate(["id,name", '"i\n\nd",name', 'i"d",name']):
        texts = [
            "".join(rng.choices('\n\n",a', k=rng.randrange(40))) for _ in range(60)
        ]
        rows = list(enumerate(texts))
        records = "\n".join([header, *map(csv_record, rows)])
        (tmp_path / "genres.csv" / f"{file_index}.csv").write_text(records)
        expected += rows
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.maxPartitionNum", 3)
    assert load(spark, tmp_path, "genres") == nullify_empty_strings(expected)


def test_unclosed_quote_in_header_fails_read(spark, tmp_path):
    (tmp_path / "genres.csv").write_text('id,"name\n1,Caper\n2,Saga\n')
    with pytest.raises(Exception, match="bad_quotes"):
        load(spark, tmp_path, "genres")


def test_reads_max_length_field_of_only_newlines(spark, tmp_path):
    row = (1, 2, 3, "\n" * 4000, None)
    (tmp_path / "tags.csv").write_text(f"header\n{csv_record(row)}\n")
    assert load(spark, tmp_path, "tags") == [row]


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "genres.csv").mkdir()
    (tmp_path / "genres.csv" / "part.csv.gz").write_bytes(
        gzip.compress(b'id,name\n1,"a\nb"\n')
    )
    assert load(spark, tmp_path, "genres") == [(1, "a\nb")]


@pytest.mark.parametrize(
    "table, records, reason",
    [
        ("genres", '1,"open\n2,swallowed', "bad_quotes"),
        ("genres", '1,"open' + "\n2,swallowed" * 5000 + '"', "bad_quotes"),
        ("genres", "8", "field_count"),
        ("users", "1,18,FF,1,0", "too_long"),
        ("ratings", '1,2,3,4,"2024-01-01 00:00:00', "bad_quotes"),
        ("genres_movies", "1,2,x", "bad_integer"),
    ],
    ids=["unclosed", "runaway", "short", "long text", "unclosed time", "word"],
)
def test_single_malformed_record_fails_read(spark, tmp_path, table, records, reason):
    (tmp_path / f"{table}.csv").write_text(f"header\n{records}\n")
    with pytest.raises(Exception, match=rf"{table}\.csv \({reason}\)"):
        load(spark, tmp_path, table)


@pytest.mark.parametrize(
    "table, record", [("ratings", "1,2,3,4,"), ("genres", "1,Caper")]
)
@pytest.mark.parametrize("line", ["", "  ", "\t", "\x01\x02"])
def test_blank_or_nonprintable_line_is_malformed(spark, tmp_path, table, record, line):
    (tmp_path / f"{table}.csv").write_text(f"header\n{record}\n{line}\n{record}\n")
    with pytest.raises(Exception, match="field_count"):
        load(spark, tmp_path, table)


def test_malformed_line_recovery_matches_sequential_parse(spark, configure, tmp_path):
    fragments = [
        '1,"',
        '1,"',
        '1,"',
        '2,"open',
        'shut"',
        '"',
        "3,plain",
        "",
        'x,"',
        'a""b',
        "é" * 130,
    ]
    lines = ["id,name", *Random(6).choices(fragments, k=4200)]
    record_pattern = re.compile(r'\d*,([^",\n]{0,255}|"([^"]|""){0,255}")')
    expected, start = [], 1
    while start < len(lines):
        ends = range(start + 1, min(start + 40, len(lines) + 1))
        end = next(
            (
                end
                for end in ends
                if record_pattern.fullmatch("\n".join(lines[start:end]))
            ),
            None,
        )
        expected.append(
            (start + 1, "\n".join(lines[start : end or start + 1]), end is not None)
        )
        start = end or start + 1

    (tmp_path / "genres.csv").write_text("\n".join(lines) + "\n", "utf-8")
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    records = read_records(spark, str(tmp_path), ["genres"])
    assert (
        rows_of(records.selectExpr("line_no", "raw_line", "reason IS NULL")) == expected
    )


def test_lenient_build_quarantines_bad_lines_and_loads_multiline_records(
    spark, tmp_path
):
    genres = EXPORTS["genres"] + '7,"unclosed\n8,"two\nlines"\n\n'
    source = write_exports(
        tmp_path, genres=genres, ratings=EXPORTS["ratings"] + "8,1,10,five,\n"
    )
    star = build_warehouse(spark, source, skip_bad_rows=True)
    assert rows_of(star.table("dim_genres"))[4:] == [(8, "two\nlines")]
    assert rows_of(star.table(REJECTED_EXPORT_LINES).drop("file_name")) == [
        ("genres", 6, '7,"unclosed', "bad_quotes"),
        ("genres", 9, "", "field_count"),
        ("ratings", 9, "8,1,10,five,", "bad_integer"),
    ]
    assert not [name for name in star.names() if "staging" in name]


def test_failed_load_leaves_no_staging_tables(spark, namespace, tmp_path):
    source = write_exports(tmp_path / "exports", ratings="header\n1,2,3,four,\n")
    with pytest.raises(Exception, match="bad_integer"):
        load_staging(spark, source, namespace.root.uri)
    assert namespace.snapshot().names() == namespace.superseded_paths() == []


def test_header_only_files_produce_empty_tables(spark, tmp_path):
    source = write_exports(tmp_path, **dict.fromkeys(SOURCE_TABLES, "header\n"))
    for table, staged_df in BUILD_STAGING.tables(load_staging(spark, source)).items():
        assert (staged_df.schema, staged_df.count()) == (get_schema(table), 0)


def test_enforces_string_length_limits_on_typed_sources(spark):
    with pytest.raises(Exception, match="movies.release_year allows at most 4"):
        conform_to_schema(
            create_table_df(spark, "movies", [(1, "Title", "19999")]), "movies"
        ).collect()
