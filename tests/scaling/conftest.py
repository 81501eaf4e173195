"""Synthetic test tables with far more ratings than dimension rows."""

from datetime import timedelta

import pytest

from tests.support import at, write_tables

NUM_RATINGS = 6000


@pytest.fixture
def busy(tmp_path, configure) -> str:
    """Write a dataset with ``NUM_RATINGS`` ratings and disable automatic broadcast joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    base_ts = at("2023-12-26 12:00")
    landed_at = at("2025-01-01")
    ratings = [
        (n, n % 100, n // 100, 1 + n % 11 % 5, base_ts + timedelta(days=n % 7))
        for n in range(NUM_RATINGS)
    ]
    lines = ["header", *[f"{n * 100},1,{n},5,2024-02-02 10:00:00" for n in range(5)]]
    lines += [f"{NUM_RATINGS + n},1,{n},5,2024-02-02 10:00:00" for n in range(60)]
    return write_tables(
        tmp_path / "busy",
        ratings=ratings,
        tags=[
            (n, n, n % 60, f"tag {n % 9}", base_ts + timedelta(days=n % 7))
            for n in range(100)
        ],
        users=[(n, 18, "F", "12345", 1) for n in range(100)],
        movies=[(n, f"Movie {n}", "2000") for n in range(60)],
        age_group=[(18, "18 and over")],
        occupations=[(1, "baker")],
        user_snapshots=[(1, 1, 18, "X", "12345", 1, at("2023-12-28"))],
        landing_lines=[
            (n, "ratings", "a.csv", landed_at, n, text)
            for n, text in enumerate(lines, 1)
        ],
    )
