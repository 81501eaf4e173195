"""DuckDB reference queries that define the expected output of the warehouse jobs in tests."""

from reelstar.schemas import INTEGER, RECORD_COLUMNS, SOURCE_TABLES, TEXT, TIMESTAMP


def with_ctes(query: str, **tables: str) -> str:
    """Wrap ``query`` with the given CTEs, which may shadow existing tables."""
    definitions = ", ".join(
        f"{name} AS ({statement})" for name, statement in tables.items()
    )
    return f"WITH {definitions} SELECT * FROM ({query})"


_RECORD = ", ".join(RECORD_COLUMNS)

# Exact mean of ``rating``, rounded to two decimal places with ties away from zero.
ROUNDED_MEAN = """
sign(sum(rating)) * ((200 * abs(sum(rating)) + count(rating)) // (2 * count(rating))) / 100
"""

SOURCE_ROWS = with_ctes(
    f"SELECT table_name, {_RECORD} FROM all_rows",
    all_rows=" UNION ALL BY NAME ".join(
        f"SELECT '{table}' AS table_name, * FROM {table}" for table in SOURCE_TABLES
    ),
)

GENRE_LINKS = """
SELECT movie_id, genres.name AS genre_name
FROM genres_movies JOIN genres ON genres.id = genre_id
WHERE movie_id IS NOT NULL AND genres.name IS NOT NULL
"""

MOVIE_GENRES = f"SELECT DISTINCT * FROM ({GENRE_LINKS})"

DIM_GENRES = "SELECT id AS dim_genreID, name AS genre_name FROM genres"

DIM_MOVIES = f"""
WITH listed AS (
    SELECT *,
        (SELECT list_sort(list(genre_name)) FROM ({MOVIE_GENRES}) WHERE movie_id = movies.id) AS g,
        (SELECT list_sort(list(DISTINCT t.tags)) FROM tags t
         WHERE t.movie_id = movies.id AND t.tags IS NOT NULL) AS t
    FROM movies
)
SELECT id AS dim_movieID, title, release_year,
    list_aggregate(g, 'string_agg', ', ') AS associated_genres, g[1] AS main_genre,
    list_aggregate(t, 'string_agg', ', ') AS associated_tags, t[1] AS first_tag
FROM listed
"""

TAG_MEMBERS = """
SELECT t.tags AS tag_name, min(created_at) AS created_at,
    count(DISTINCT movie_id) AS tag_usage_count
FROM tags t GROUP BY 1
"""

DIM_TAGS = (
    f"SELECT row_number() OVER (ORDER BY tag_name) AS dim_tagID, * FROM ({TAG_MEMBERS})"
)

DIM_USERS = """
SELECT users.id AS dim_userID, band.name AS age_group, gender, zip_code, trade.name AS occupation
FROM users, age_group band, occupations trade
WHERE band.id = age AND trade.id = occupation_id
"""

DIM_DATES = """
SELECT row_number() OVER (ORDER BY d) AS dim_dateID, d AS rated_at, day(d) AS day,
    isodow(d) AS day_of_week, dayname(d) AS day_of_week_string, week(d) AS week,
    month(d) AS month, monthname(d) AS month_string, year(d) AS year, quarter(d) AS quarter
FROM (SELECT DISTINCT rated_at::DATE AS d FROM ratings)
"""

DIM_DATES_SUNDAY_FIRST = f"""
SELECT dim_dateID, rated_at, dayofweek(rated_at) + 1 AS day_of_week,
    dayname(rated_at + 1) AS day_of_week_string
FROM ({DIM_DATES})
"""

DIM_TIME = """
SELECT row_number() OVER (ORDER BY t) AS dim_timeID, t::VARCHAR AS time, hour(t) AS hour,
    minute(t) AS minute, second(t) AS second, if(t < TIME '12:00:00', 'AM', 'PM') AS ampm
FROM (SELECT DISTINCT rated_at::TIME AS t FROM ratings)
"""

AGE_BANDS = """
SELECT users.id, age, band.id AS band_code, band.name AS age_group
FROM users ASOF LEFT JOIN age_group band ON age >= band.id
"""

RATINGS_WITH_STATISTICS = f"""
SELECT ratings.*, coalesce(m.n, 0) AS num_of_movie_ratings, m.mean AS avg_movie_rating,
    coalesce(u.n, 0) AS num_of_user_ratings, u.mean AS avg_user_rating
FROM ratings
LEFT JOIN (SELECT movie_id, count(*) AS n, {ROUNDED_MEAN} AS mean FROM ratings GROUP BY 1) m
    USING (movie_id)
LEFT JOIN (SELECT user_id, count(*) AS n, {ROUNDED_MEAN} AS mean FROM ratings GROUP BY 1) u
    USING (user_id)
"""

MOVIE_KEYS = f"""
SELECT dim_movieID, dim_genreID, dim_tagID
FROM ({DIM_MOVIES})
LEFT JOIN ({DIM_GENRES}) ON genre_name = main_genre
LEFT JOIN ({DIM_TAGS}) ON tag_name = first_tag
"""


def _build_fact_sql(dim_dates: str, dim_time: str) -> str:
    return f"""
    SELECT id AS fact_ratingID, r.rated_at AS rating_datetime, rating, dim_userID, dim_movieID,
        dim_dateID, dim_timeID, dim_genreID, dim_tagID, num_of_movie_ratings, avg_movie_rating,
        avg_user_rating, num_of_user_ratings, if(rating >= 4, 'Yes', 'No') AS user_recommends
    FROM ({RATINGS_WITH_STATISTICS}) r, ({DIM_USERS}), ({MOVIE_KEYS}), ({dim_dates}) d,
        ({dim_time}) t
    WHERE dim_userID = user_id AND dim_movieID = movie_id
        AND d.rated_at = r.rated_at::DATE AND t.time::TIME = r.rated_at::TIME
    """


def _build_incremental_keys_sql(key: str, column: str, sql_type: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY is_late, member) AS {key}, member AS {column}
    FROM (
        SELECT rated_at::{sql_type} AS member, coalesce(min(rated_at) >= '2024-01-01', true) AS is_late
        FROM ratings GROUP BY 1
    )
    """


FACT_RATINGS = _build_fact_sql(DIM_DATES, DIM_TIME)

FACT_AFTER_TWO_LOADS = _build_fact_sql(
    _build_incremental_keys_sql("dim_dateID", "rated_at", "DATE"),
    _build_incremental_keys_sql("dim_timeID", "time", "TIME"),
)

DENORMALIZED_FACTS = f"""
SELECT f.*, rating_datetime::DATE AS rated_on, rating_datetime::TIME::VARCHAR AS time,
    genre_name, tag_name
FROM ({FACT_RATINGS}) f
LEFT JOIN ({DIM_GENRES}) USING (dim_genreID)
LEFT JOIN ({DIM_TAGS}) USING (dim_tagID)
"""


def _totals(column: str, key: str) -> str:
    return f"""
    SELECT {column} AS {key}, count(*) AS rating_rows, count(rating) AS rating_count,
        coalesce(sum(rating), 0)::BIGINT AS rating_sum
    FROM ratings WHERE {column} IS NOT NULL GROUP BY 1
    """


MOVIE_TOTALS = _totals("movie_id", "dim_movieID")
USER_TOTALS = _totals("user_id", "dim_userID")


def _build_table_stats_sql(**tables: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count, max(#1) AS max_key FROM ({query})"
        for name, query in tables.items()
    )


_STAR_QUERIES = {
    "dim_genres": DIM_GENRES,
    "dim_movies": DIM_MOVIES,
    "dim_tags": DIM_TAGS,
    "dim_users": DIM_USERS,
    "dim_dates": DIM_DATES,
    "dim_time": DIM_TIME,
    "fact_ratings": FACT_RATINGS,
}

STAR_TABLE_STATS = _build_table_stats_sql(**_STAR_QUERIES)

PUBLISHED_TABLE_STATS = f"""
{STAR_TABLE_STATS} UNION ALL {_build_table_stats_sql(movie_totals=MOVIE_TOTALS, user_totals=USER_TOTALS)}
"""

_INITIAL_STAR_TABLE_STATS = with_ctes(
    STAR_TABLE_STATS,
    ratings="FROM main.ratings WHERE rated_at < '2024-01-01'",
    tags="FROM main.tags WHERE created_at < '2024-01-01'",
)

RESTART_TABLE_STATS = f"""
SELECT unnest(['first', 'stopped']) AS moment, * FROM ({_INITIAL_STAR_TABLE_STATS})
UNION ALL SELECT 'finished', * FROM ({STAR_TABLE_STATS})
"""

CREATE_ONCE_ATTEMPTS = """
SELECT attempt::BIGINT AS attempt, outcome, count(present) AS row_count, max(d) AS last_date
FROM (VALUES (1, 'created'), (2, 'refused'), (3, 'replaced')) attempts(attempt, outcome)
LEFT JOIN (SELECT DISTINCT rated_at::DATE AS d, true AS present FROM ratings)
    ON attempt = 3 OR d < '2024-01-01'
GROUP BY ALL
"""

_CSV_FIELD_PATTERN = """("([^"]|"")*"|[^",]*)"""

_SPLIT_LINES = f"""
SELECT *, regexp_full_match(raw_line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') AS well_quoted,
    [
        nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(raw_line || ',', '{_CSV_FIELD_PATTERN},', 1)
    ] AS fields
FROM landing_lines WHERE line_no <> 1
"""

# SQL type and full-match validation regex for each non-text field type.
_TYPE_PARSING_RULES = {
    INTEGER: ("BIGINT", "-?[0-9]+"),
    TIMESTAMP: (
        "TIMESTAMP",
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    ),
}


def _build_parsed_lines_sql(table: str) -> str:
    select_exprs = []
    error_checks = {INTEGER: ["false"], TIMESTAMP: ["false"], TEXT: ["false"]}
    for position, field in enumerate(SOURCE_TABLES[table], start=1):
        raw_value = f"fields[{position}]"
        if field.type == TEXT:
            value = raw_value
            is_invalid = f"length({raw_value}) > {field.max_length}"
        else:
            sql_type, pattern = _TYPE_PARSING_RULES[field.type]
            value = f"if(regexp_full_match({raw_value}, '{pattern}'), try_cast({raw_value} AS {sql_type}), NULL)"
            is_invalid = f"({raw_value} IS NOT NULL AND {value} IS NULL)"
        select_exprs.append(f"{value} AS {field.name}")
        error_checks[field.type].append(is_invalid)
    return f"""
    SELECT * EXCLUDE (fields, well_quoted), {", ".join(select_exprs)},
        CASE WHEN NOT well_quoted THEN 'bad_quotes'
            WHEN len(fields) <> {len(select_exprs)} THEN 'field_count'
            WHEN {" OR ".join(error_checks[INTEGER])} THEN 'bad_integer'
            WHEN {" OR ".join(error_checks[TIMESTAMP])} THEN 'bad_timestamp'
            WHEN {" OR ".join(error_checks[TEXT])} THEN 'too_long'
        END AS reason
    FROM split_lines WHERE table_name = '{table}'
    """


PARSED_LINES = with_ctes(
    " UNION ALL BY NAME ".join(map(_build_parsed_lines_sql, SOURCE_TABLES)),
    split_lines=_SPLIT_LINES,
)

VALID_LINES = (
    f"SELECT line_id, table_name, {_RECORD} FROM ({PARSED_LINES}) WHERE reason IS NULL"
)

REJECTED_LINES = f"""
SELECT line_id, table_name, file_name, line_no, raw_line, reason
FROM ({PARSED_LINES}) WHERE reason IS NOT NULL
"""

DELIVERY_LEDGER = f"""
WITH deliveries AS (
    SELECT l.table_name, l.file_name, l.landed_at, count(p.line_id) AS data_lines,
        count(reason) AS bad_lines, min(l.line_no) FILTER (reason IS NOT NULL) AS first_bad_line
    FROM landing_lines l LEFT JOIN ({PARSED_LINES}) p ON p.line_id = l.line_id
    WHERE l.table_name IN {tuple(SOURCE_TABLES)} GROUP BY ALL
), judged AS (
    SELECT *,
        CASE WHEN EXISTS (
                FROM deliveries e
                WHERE e.table_name = d.table_name AND e.file_name = d.file_name
                    AND e.landed_at < d.landed_at AND e.bad_lines = 0
            ) THEN 'skipped'
            WHEN bad_lines > 0 THEN 'failed' ELSE 'loaded'
        END AS status
    FROM deliveries d
)
SELECT *, if(status = 'loaded', data_lines, 0) AS rows_loaded FROM judged
"""

_LATEST_RECORDS = f"""
FROM ({PARSED_LINES}) WHERE reason IS NULL AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY landed_at DESC, line_id DESC) = 1
"""

MERGED_RATINGS = f"""
WITH delivered AS (FROM ({_LATEST_RECORDS}) WHERE table_name = 'ratings')
SELECT *, 'kept' AS action FROM ratings ANTI JOIN delivered USING (id)
UNION ALL
SELECT id, user_id, movie_id, rating, rated_at,
    if(id IN (SELECT id FROM ratings), 'updated', 'inserted')
FROM delivered
"""

_REFRESHED_SOURCES = {"winners": _LATEST_RECORDS} | {table: f"""
    SELECT * FROM main.{table} ANTI JOIN (FROM winners WHERE table_name = '{table}') USING (id)
    UNION ALL
    SELECT {", ".join(field.name for field in fields)} FROM winners WHERE table_name = '{table}'
    """ for table, fields in SOURCE_TABLES.items()}

FACT_AFTER_REFRESH = with_ctes(FACT_RATINGS, **_REFRESHED_SOURCES)

PARKED_RATINGS = """
WITH checked AS (
    SELECT *,
        NOT EXISTS (FROM users WHERE users.id = r.user_id) AS no_user,
        NOT EXISTS (FROM movies WHERE movies.id = r.movie_id) AS no_movie,
        (SELECT min(snapshot_at) FROM user_snapshots WHERE user_id = r.user_id) AS user_at,
        (SELECT min(snapshot_at) FROM movie_snapshots WHERE movie_id = r.movie_id) AS movie_at
    FROM ratings r WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
)
SELECT id, user_id, movie_id, rating, rated_at,
    CASE WHEN no_user AND no_movie THEN 'both' WHEN no_user THEN 'user' ELSE 'movie' END AS missing,
    CASE WHEN NOT (no_user AND user_at IS NULL OR no_movie AND movie_at IS NULL)
        THEN greatest(rated_at, if(no_user, user_at, NULL), if(no_movie, movie_at, NULL))
    END AS released_at
FROM checked WHERE no_user OR no_movie
"""

MOVIES_AS_FIRST_SEEN = """
SELECT id AS dim_movieID, title, release_year, NULL::TIMESTAMP AS added_at FROM movies
UNION ALL
SELECT movie_id, title, release_year, snapshot_at
FROM movie_snapshots ANTI JOIN movies ON movies.id = movie_id WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY snapshot_at, row_id) = 1
"""

MOVIES_AS_LAST_SEEN = """
SELECT id AS dim_movieID, title, release_year FROM movies ANTI JOIN movie_snapshots ON id = movie_id
UNION ALL
SELECT movie_id, title, release_year FROM movie_snapshots WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY snapshot_at DESC, row_id DESC) = 1
"""

TAGS_AFTER_TWO_LOADS = """
SELECT row_number() OVER (ORDER BY load_no, tag_name) AS dim_tagID, tag_name,
    min(created_at) AS created_at, count(DISTINCT movie_id) AS tag_usage_count, load_no
FROM (
    SELECT t.tags AS tag_name, created_at, movie_id,
        if(created_at < '2024-01-01', 1, 2)::BIGINT AS load_no
    FROM tags t QUALIFY load_no = min(load_no) OVER (PARTITION BY tag_name)
)
GROUP BY tag_name, load_no
"""

DAY_TYPES = """
WITH marks AS (
    FROM calendar_marks WHERE calendar_date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY calendar_date ORDER BY announced_at DESC, mark_id DESC) = 1
), days AS (
    SELECT coalesce(d, calendar_date) AS rated_at, stored IS NULL AS added, day_type AS marked,
        CASE WHEN isodow(rated_at) > 5 THEN 'weekend' WHEN isodow(rated_at) > 0 THEN 'workday' END
            AS usual
    FROM (SELECT DISTINCT rated_at::DATE AS d, true AS stored FROM ratings)
    FULL JOIN marks ON d = calendar_date
)
SELECT row_number() OVER (ORDER BY added, rated_at) AS dim_dateID, rated_at,
    coalesce(marked, usual) AS day_type,
    CASE WHEN added THEN 'inserted' WHEN marked <> usual THEN 'updated' ELSE 'kept' END AS action
FROM days
"""

_USER_TRACKED_COLUMNS = "age_group, gender, zip_code, occupation"

_USER_STATES = """
SELECT user_id AS dim_userID, band.name AS age_group, gender, zip_code, trade.name AS occupation,
    snapshot_at, row_id
FROM user_snapshots, age_group band, occupations trade
WHERE user_id IS NOT NULL AND band.id = age AND trade.id = occupation_id
"""

USERS_AS_FIRST_SEEN = f"""
WITH registered AS ({DIM_USERS})
FROM registered
UNION ALL
SELECT dim_userID, {_USER_TRACKED_COLUMNS} FROM ({_USER_STATES}) ANTI JOIN registered USING (dim_userID)
QUALIFY row_number() OVER (PARTITION BY dim_userID ORDER BY snapshot_at, row_id) = 1
"""


def _build_scd2_sql(
    source_query: str, key: str, tracked_columns: str, time: str = "snapshot_at"
) -> str:
    return f"""
    WITH latest AS (
        SELECT *, {time} AS valid_from FROM ({source_query})
        QUALIFY rank() OVER (
            PARTITION BY {key}, valid_from ORDER BY snapshot_at DESC, row_id DESC
        ) = 1
    ), changes AS (
        FROM latest QUALIFY [{tracked_columns}] IS DISTINCT FROM
            lag([{tracked_columns}]) OVER (PARTITION BY {key} ORDER BY valid_from)
    )
    SELECT {key}, row_number() OVER w AS version, {tracked_columns}, valid_from,
        lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current
    FROM changes WINDOW w AS (PARTITION BY {key} ORDER BY valid_from)
    """


USER_VERSIONS = _build_scd2_sql(_USER_STATES, "dim_userID", _USER_TRACKED_COLUMNS)

USER_VERSIONS_AFTER_TWO_LOADS = _build_scd2_sql(
    _USER_STATES,
    "dim_userID",
    _USER_TRACKED_COLUMNS,
    time="if(snapshot_at < '2024-01-01', TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01')",
)

MOVIE_VERSIONS = _build_scd2_sql(
    "SELECT movie_id AS dim_movieID, * FROM movie_snapshots WHERE movie_id IS NOT NULL",
    "dim_movieID",
    "title, release_year",
)

RATINGS_WITH_USER_VERSION = f"""
WITH versions AS ({USER_VERSIONS})
SELECT ratings.*, v.version, v.age_group, v.occupation, c.occupation AS current_occupation
FROM ratings
ASOF LEFT JOIN versions v ON v.dim_userID = user_id AND rated_at >= v.valid_from
LEFT JOIN (FROM versions WHERE is_current) c ON c.dim_userID = user_id
"""

_TAGGED_FACTS = f"""
SELECT f.*, tag_name, tag_usage_count FROM ({FACT_RATINGS}) f
LEFT JOIN ({DIM_TAGS}) USING (dim_tagID)
"""

FACTS_WITH_TAG_NAMES = f"SELECT * EXCLUDE (tag_usage_count) FROM ({_TAGGED_FACTS})"

DORMANT_USERS = """
SELECT user_id FROM (
    SELECT user_id, rated_at FROM main.ratings UNION ALL SELECT user_id, created_at FROM main.tags
)
WHERE user_id IS NOT NULL GROUP BY 1 HAVING max(rated_at) < '2020-01-01'
"""

PURGED_SOURCES = {
    table: f"FROM main.{table} t ANTI JOIN ({DORMANT_USERS}) d ON d.user_id = t.{column}"
    for table, column in (("users", "id"), ("ratings", "user_id"), ("tags", "user_id"))
}

FACT_AFTER_PURGE = f"""
SELECT f.* REPLACE (
    d.dim_dateID AS dim_dateID, t.dim_timeID AS dim_timeID, g.dim_tagID AS dim_tagID
)
FROM ({with_ctes(_TAGGED_FACTS, **PURGED_SOURCES)}) f
JOIN ({DIM_DATES}) d ON d.rated_at = rating_datetime::DATE
JOIN ({DIM_TIME}) t ON t.time::TIME = rating_datetime::TIME
LEFT JOIN ({DIM_TAGS}) g ON g.tag_name = f.tag_name
"""

_ALL_MOVIES = (
    f"SELECT dim_movieID AS id, * EXCLUDE (dim_movieID) FROM ({MOVIES_AS_FIRST_SEEN})"
)

FACT_WITH_HISTORY = f"""
WITH versions AS ({USER_VERSIONS}), registered AS ({DIM_USERS}), catalogue AS ({_ALL_MOVIES}),
user_rows AS (SELECT *, 0::BIGINT AS version FROM registered UNION ALL BY NAME FROM versions),
timed AS (
    SELECT *,
        coalesce(
            (SELECT max(version) FROM versions
             WHERE dim_userID = user_id AND valid_from <= rated_at),
            if(EXISTS (FROM registered WHERE dim_userID = user_id), 0, 1)
        ) AS valid_version
    FROM ({RATINGS_WITH_STATISTICS})
)
SELECT id AS fact_ratingID, r.rated_at AS rating_datetime, rating, dim_userID, dim_movieID,
    dim_dateID, dim_timeID, dim_genreID, dim_tagID, num_of_movie_ratings, avg_movie_rating,
    avg_user_rating, num_of_user_ratings, if(rating >= 4, 'Yes', 'No') AS user_recommends,
    version, u.age_group, occupation, title,
    NOT EXISTS (FROM registered k WHERE k.dim_userID = user_id)
        OR NOT EXISTS (FROM movies k WHERE k.id = movie_id) AS released
FROM timed r
JOIN user_rows u ON dim_userID = user_id AND version = valid_version
JOIN ({with_ctes(DIM_MOVIES, movies="FROM catalogue")}) ON dim_movieID = movie_id
JOIN ({DIM_DATES}) d ON d.rated_at = r.rated_at::DATE
JOIN ({DIM_TIME}) t ON t.time::TIME = r.rated_at::TIME
LEFT JOIN ({DIM_GENRES}) ON genre_name = main_genre
LEFT JOIN ({DIM_TAGS}) ON tag_name = first_tag
"""


def _build_member_rows_sql(query: str) -> str:
    """Build SQL for the row count and sorted records per natural key, excluding surrogate keys."""
    return f"""
    WITH compared AS MATERIALIZED (
        SELECT #1::VARCHAR AS member, to_json(r) AS record FROM (
            SELECT COLUMNS(lambda c: c NOT IN ('dim_dateID', 'dim_timeID', 'dim_tagID'))
            FROM ({query})
        ) r
    )
    SELECT member, count(*) AS n, list(record ORDER BY record) AS records FROM compared GROUP BY 1
    """


def _build_table_diff_sql(table: str, query: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, coalesce(a.member, b.member) AS member,
        CASE WHEN a.n IS NULL THEN 'inserted' WHEN b.n IS NULL THEN 'deleted' ELSE 'updated' END
            AS change,
        coalesce(a.n, 0) AS old_rows, coalesce(b.n, 0) AS new_rows,
        coalesce(list_sort([
            c FOR c IN json_keys(a.records[1])
            IF list_sort([json_extract_string(r, c) FOR r IN a.records])
                <> list_sort([json_extract_string(r, c) FOR r IN b.records])
        ]), []) AS changed_columns
    FROM ({_build_member_rows_sql(query)}) a
    FULL JOIN ({with_ctes(_build_member_rows_sql(query), **_REFRESHED_SOURCES)}) b
        ON a.member IS NOT DISTINCT FROM b.member
    WHERE a.records IS DISTINCT FROM b.records
    """


CHANGES_BY_REFRESH = " UNION ALL ".join(
    _build_table_diff_sql(*table)
    for table in (_STAR_QUERIES | {"fact_ratings": FACTS_WITH_TAG_NAMES}).items()
)
