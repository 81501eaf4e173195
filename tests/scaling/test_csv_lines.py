"""Tests that a few multiline CSV records do not cause a full shuffle. All records are synthetic."""

import pytest

from reelstar.operators import joins
from reelstar.sources.csv_files import read_csv, read_records
from tests.scaling.observe import stages_run
from tests.support import rows_of

NUM_LINES = 12_000


@pytest.mark.parametrize("room", [0, joins.POPULAR_BYTES])
def test_lenient_read_avoids_shuffling_lines_without_text_fields(
    spark, configure, monkeypatch, tmp_path, room
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "POPULAR_BYTES", room)
    ratings = [
        '1,2,3,"4',
        '5",',
        *[f"{n},2,3,4," for n in range(NUM_LINES)],
        '1,2,3,"4',
        '5",',
    ]
    (tmp_path / "ratings.csv").write_text("\n".join(['id,"two', 'lines"', *ratings]))
    (tmp_path / "genres.csv").write_text('id,name\n1,"a\nb\nc"\n2,d\n')
    with stages_run(spark) as stages:
        records_df = read_records(spark, str(tmp_path), ["genres", "ratings"])
        actual = rows_of(
            records_df.selectExpr("table_name", "line_no", "raw_line", "reason IS NULL")
        )
    assert actual[:2] == [
        ("genres", 2, '1,"a\nb\nc"', True),
        ("genres", 5, "2,d", True),
    ]
    assert actual[2:] == [
        ("ratings", n, line, '"' not in line) for n, line in enumerate(ratings, 3)
    ]
    assert max(stage.shuffled_rows for stage in stages) < NUM_LINES / 2


def test_strict_read_shuffles_only_multiline_records(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(n, "plain" if n % 1000 else "two\nlines") for n in range(NUM_LINES)]
    (tmp_path / "genres.csv").write_text(
        "\n".join(["id,name", *[f'{n},"{t}"' for n, t in rows]])
    )
    with stages_run(spark) as stages:
        assert (
            rows_of(read_csv(spark, str(tmp_path), ["genres"]).select("id", "name"))
            == rows
        )
    assert max(stage.shuffled_rows for stage in stages) < 100
