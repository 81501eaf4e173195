"""Small input tables covering the edge cases and dirty data that the sources allow.

All values, including the malformed CSV lines, are synthetic test data.
"""

from datetime import date, datetime, timedelta
from random import Random

from reelstar.schemas import get_column_names
from tests.support import at

HOT_USER = 1
HOT_MOVIE = 1
USER_IDS = [*range(-1, 44), 5_000_000_001]
MOVIE_IDS = [*range(0, 15), 5_000_000_002]

AGE_GROUP = [(30, "adult"), (6, "child"), (60, "adult"), (90, None)]
OCCUPATIONS = [(0, "N/A"), (1, "baker"), (2, "Welder"), (3, "baker"), (4, None)]
GENRES = list(
    enumerate(["Western", "Épopée", "Caper", "Caper", None, "", "noir"], start=1)
)

TEXTS = [
    "witty",
    "Witty",
    " witty\t",
    "slow, long",
    'say "hi"',
    "back\\",
    "two\nlines",
    'a\r\n\n"b"\nc',
    "",
    " ",
    "null",
    "007",
    "ŽLTÝ",
    "žltý",
    "z\u030clty\u0301",
    "ｚ",
    "🎬",
    "x" * 4000,
    None,
]

# Noon, midnight, a daylight-saving gap, ISO week 53, the load cutoffs and a pre-epoch timestamp.
BASE_TIMESTAMPS = [
    at("1969-12-31 23:58:00"),
    at("2016-01-01 00:00:00"),
    at("2020-02-29 11:55:00"),
    at("2023-03-12 01:55:00"),
    at("2023-03-20 12:00:00"),
    at("2023-12-31 23:30:00"),
    at("2024-06-30 23:00:00"),
]

# Gaps in seconds, at and just above the burst, session and tag-match thresholds.
GAP_SECONDS = [0, 0, 0.25, 60, 300, 600, 900.000001, 1800, 3600, 5400.000001]

MALFORMED_LINES = {
    "ratings": [
        "",
        "id,user_id,movie_id,rating,rated_at",
        '1,2,3,4,"2024-01-0',
        '1,2,3"",4,',
        "1,2,3,4",
        "1,2,3,4,,",
        "1,2,3, 4,",
        "1,2,3,+4,",
        "1,2,3,4.0,",
        "1,2,3,٤,",
        "9223372036854775808,2,3,4,",
        "x,2,3,4,yesterday",
        "1,2,3,4,2023-02-29 00:00:00",
        "1,2,3,4,2023-02-28 24:00:00",
        "1,2,3,4,2023-02-28 23:59:60",
        "1,2,3,4,2023-02-28T00:00:00",
        "1,2,3,4,2023-02-28 00:00:00.1234567",
    ],
    "users": ["1,30,FF,123,0", '1,30,"F"M,123,0'],
    "movies": ["1,Title,19999", f"1,{'é' * 256},1999"],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = Random(seed)
    pick = rng.choice

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.05 else value

    def skewed_id(ids: list[int], hot_id: int) -> object:
        return maybe_null(hot_id if rng.random() < 1 / 3 else pick(ids))

    def event_ts() -> datetime:
        return pick(BASE_TIMESTAMPS) + timedelta(seconds=pick(GAP_SECONDS))

    def event_row(values: list) -> tuple:
        row_id = maybe_null(rng.randrange(900))
        user_id = skewed_id(USER_IDS, HOT_USER)
        movie_id = skewed_id(MOVIE_IDS, HOT_MOVIE)
        return row_id, user_id, movie_id, pick(values), maybe_null(event_ts())

    def user_attrs() -> tuple:
        age = pick([6, 30, 30, 60, 90] * 3 + [-1, 45])
        occupation = pick([0, 1, 2, 3, 4] * 3 + [9])
        gender = pick(["F", "F", "M", "M", "f", None])
        zip_code = pick(["01234", "", None])
        return maybe_null(age), gender, zip_code, maybe_null(occupation)

    def movie_attrs() -> tuple:
        return pick(TEXTS[:6] + [None]), pick(
            ["1999", "2010", "2021", "19??", "0000", "98", None]
        )

    def movie_genre_row() -> tuple:
        row_id = maybe_null(rng.randrange(40))
        return row_id, pick([*MOVIE_IDS, None]), rng.randrange(1, 9)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 8)

    def midnight_ts() -> datetime:
        return datetime.combine(
            pick(BASE_TIMESTAMPS) + timedelta(days=pick([0, 1])), datetime.min.time()
        )

    rating_values = [1, 2, 3, 4, 4, 4, 5, 5, 5, 5, 10, -1, None]
    user_states = [user_attrs() for _ in range(5)]
    dates = [
        None,
        date(2031, 5, 3),
        date(2001, 1, 1),
        *[ts.date() for ts in BASE_TIMESTAMPS],
    ]
    tables = {
        "age_group": AGE_GROUP,
        "occupations": OCCUPATIONS,
        "genres": GENRES,
        "users": add_duplicates(
            [(id_, *user_attrs()) for id_ in [*USER_IDS[:-4], 1, 1, 2, None]]
        ),
        "movies": add_duplicates(
            [(id_, *movie_attrs()) for id_ in [*MOVIE_IDS[:-2], 1, 3, None]]
        ),
        "genres_movies": add_duplicates([movie_genre_row() for _ in range(30)]),
        "ratings": add_duplicates([event_row(rating_values) for _ in range(2200)]),
        "tags": add_duplicates([event_row(TEXTS) for _ in range(300)]),
        "user_snapshots": [
            (i, skewed_id(USER_IDS, HOT_USER), *pick(user_states), midnight_ts())
            for i in range(200)
        ],
        "movie_snapshots": [
            (i, pick([*MOVIE_IDS[-4:-1], 77, None]), *movie_attrs(), midnight_ts())
            for i in range(30)
        ],
        "calendar_marks": [
            (
                i,
                pick(dates),
                pick(["holiday", "workday", None]),
                pick(BASE_TIMESTAMPS[:2]),
            )
            for i in range(25)
        ],
    }
    landing_rows = {
        "ratings": [event_row(rating_values) for _ in range(60)]
        + [(-(2**63), 2, 3, 4, None)],
        "tags": [event_row(TEXTS) for _ in range(40)],
        "users": [(id_, *user_attrs()) for id_ in USER_IDS[-5:]],
        "movies": [(id_, *movie_attrs()) for id_ in MOVIE_IDS[-3:]],
        "genres_movies": [movie_genre_row() for _ in range(5)],
        "genres": [(8, "Aviation")],
        "age_group": [],
    }
    return tables | {"landing_lines": _generate_landing_lines(landing_rows, rng)}


def csv_record(values: tuple, quote_all: bool = False) -> str:
    """Format ``values`` as a CSV record, quoting fields only as needed unless ``quote_all``."""
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or set(field) & set(',"\r\n')
            else field
        )
        for field in fields
    )


def _generate_landing_lines(
    rows_by_table: dict[str, list[tuple]], rng: Random
) -> list[tuple]:
    """Generate three deliveries of each file, with malformed lines in the first and third."""
    lines = [("reviews", "reviews.csv", at("2025-01-01"), 2, "1,unknown table")]
    for table, rows in rows_by_table.items():
        for day in (1, 2, 3):
            records = [csv_record(row, quote_all=rng.random() < 0.5) for row in rows]
            records += MALFORMED_LINES.get(table, []) if day != 2 else []
            rng.shuffle(records)
            for line_no, record in enumerate(
                [",".join(get_column_names(table)), *records], start=1
            ):
                lines.append(
                    (table, f"{table}.csv", datetime(2025, 1, day), line_no, record)
                )
    rng.shuffle(lines)
    return [(line_id, *line) for line_id, line in enumerate(lines)]
