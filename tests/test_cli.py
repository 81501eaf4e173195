"""End-to-end CLI tests, from CSV files to query results."""

import pytest

from reelstar.cli import main
from reelstar.plans import sql
from tests.exports import EXPORTS, write_exports
from tests.support import assert_matches_sql, rows_of


def test_build_then_refresh_then_query(spark, tmp_path, capsys):
    exports = write_exports(tmp_path / "exports")
    target = str(tmp_path / "warehouse")
    main(["build", exports, target])
    main(["dashboard", target])
    assert "rating_histogram_by_occupation" in capsys.readouterr().out

    # Synthetic input: a late-arriving movie for rating 7, a corrected rating and a malformed line.
    for table, records in {
        "movies": "99,Late,2000",
        "ratings": "1,1,10,2,\nbroken",
    }.items():
        (tmp_path / "landing" / table).mkdir(parents=True)
        (tmp_path / "landing" / table / "monday.csv").write_text(f"header\n{records}\n")
    with pytest.raises(SystemExit, match="--exports"):
        main(["refresh", str(tmp_path / "landing"), target])
    main(["refresh", str(tmp_path / "landing"), target, "--exports", exports])

    query = "SELECT fact_ratingID, title FROM fact_ratings JOIN dim_movies USING (dim_movieID)"
    main(["sql", target, query, "--output", str(tmp_path / "answer")])
    assert rows_of(spark.read.parquet(str(tmp_path / "answer"))) == [
        (2, "Harbor, The"),
        (4, 'Say "Hi"'),
        (5, "Žltý dom"),
        (7, "Late"),
    ]

    updated_exports = write_exports(
        tmp_path / "newer", ratings=EXPORTS["ratings"].replace("\n4,", "\n44,")
    )
    main(["build", updated_exports, target])
    main(["refresh", str(tmp_path / "landing"), target])
    main(["sql", target, query, "--output", str(tmp_path / "again")])
    assert [row[0] for row in rows_of(spark.read.parquet(str(tmp_path / "again")))] == [
        1,
        2,
        5,
        44,
    ]


def test_runs_job_by_name(awkward, namespace):
    main(["run", "plans.dimensions.dim_users", awkward, "--target", namespace.root.uri])
    assert_matches_sql(namespace.table("dim_users"), awkward, sql.DIM_USERS)
