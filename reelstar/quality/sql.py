"""DuckDB reference queries that the tests use to verify the audits and previews."""

from reelstar.plans import sql as star
from reelstar.schemas import SOURCE_TABLES, TEXT

_COLUMNS = [
    (table, field) for table, fields in SOURCE_TABLES.items() for field in fields
]

PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, id, count(*) AS row_count, count(DISTINCT r) AS variant_count
    FROM {table} r GROUP BY id HAVING id IS NULL OR row_count > 1
    """ for table in SOURCE_TABLES)

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, id, {field.name} AS missing_value
    FROM {table} child WHERE {field.name} IS NOT NULL
        AND NOT EXISTS (FROM {field.references} parent WHERE parent.id = child.{field.name})
    """ for table, field in _COLUMNS if field.references)

RECONCILIATION = f"""
SELECT year(rated_at) AS year,
    CASE WHEN rated_at IS NULL THEN 'no_timestamp'
        WHEN NOT is_registered THEN 'unknown_user'
        WHEN user_rows = 0 THEN 'unlisted_codes'
        WHEN movie_rows = 0 THEN 'unknown_movie'
        WHEN user_rows * movie_rows = 1 THEN 'loaded' ELSE 'multiplied'
    END AS outcome,
    count(*) AS rating_rows,
    sum(if(rated_at IS NULL, 0, user_rows * movie_rows))::BIGINT AS fact_rows
FROM (
    SELECT rated_at, EXISTS (FROM users WHERE users.id = r.user_id) AS is_registered,
        (SELECT count(*) FROM ({star.DIM_USERS}) WHERE dim_userID = r.user_id) AS user_rows,
        (SELECT count(*) FROM ({star.MOVIE_KEYS}) WHERE dim_movieID = r.movie_id) AS movie_rows
    FROM ratings r
)
GROUP BY 1, 2
"""

COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
        coalesce(max(alike), 0) AS top_count,
        max({"length(value)" if field.type == TEXT else "NULL::BIGINT"}) AS max_length
    FROM (
        SELECT r.{field.name} AS value, count(value) OVER (PARTITION BY value) AS alike
        FROM {table} r
    )
    """ for table, field in _COLUMNS)

RATINGS_WITH_FACT_COLUMN_NAMES = """
FROM ratings AS renamed(fact_ratingID, dim_userID, dim_movieID, rating, rating_datetime)
"""

RATINGS_OF_MOST_RATED_MOVIE = """
FROM ratings WHERE movie_id = (
    SELECT movie_id FROM ratings GROUP BY 1 ORDER BY count(movie_id) DESC, 1 LIMIT 1
)
"""

RECOMMENDATION_FLAGS = """
SELECT id, rating, if(rating >= 4, 'Yes', 'No') AS user_recommends FROM ratings
"""


def _build_rating_columns_sql(**expressions: str) -> str:
    columns = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return f"SELECT id, rated_at, {columns} FROM ratings"


RATING_AM_PM = _build_rating_columns_sql(ampm="if(hour(rated_at) < 12, 'AM', 'PM')")
RATING_DATES = _build_rating_columns_sql(rated_on="rated_at::DATE")
RATING_TIMES = _build_rating_columns_sql(time="rated_at::TIME::VARCHAR")
RATING_TIME_PARTS = _build_rating_columns_sql(
    **{p: f"{p}(rated_at)" for p in ("hour", "minute", "second")}
)
RATING_DATE_PARTS = _build_rating_columns_sql(
    **{p: f"{p}(rated_at)" for p in ("day", "month", "year", "quarter")}
)
RATING_WEEKS = _build_rating_columns_sql(week="week(rated_at)")
RATING_WEEKDAY_NUMBERS = _build_rating_columns_sql(day_of_week="isodow(rated_at)")
RATING_WEEKDAY_NAMES = _build_rating_columns_sql(day_of_week_string="dayname(rated_at)")
RATING_MONTH_NAMES = _build_rating_columns_sql(month_string="monthname(rated_at)")

DISTINCT_TIMES = "SELECT DISTINCT rated_at::TIME::VARCHAR AS time FROM ratings"
TIME_MEMBERS = f"SELECT * EXCLUDE (dim_timeID) FROM ({star.DIM_TIME})"
DATE_MEMBERS = f"SELECT * EXCLUDE (dim_dateID) FROM ({star.DIM_DATES})"

TAG_KEYS = f"SELECT dim_tagID, tag_name FROM ({star.DIM_TAGS})"
TAGS_IN_KEY_ORDER = (
    "SELECT t.tags AS tag_name, count(*) AS uses FROM tags t GROUP BY 1 ORDER BY 1"
)
TAGS_BY_USAGE = f"FROM ({TAGS_IN_KEY_ORDER}) ORDER BY uses DESC, tag_name"
FIRST_TAG_USES = f"SELECT tag_name, created_at FROM ({star.TAG_MEMBERS})"
MOVIES_PER_TAG = f"SELECT tag_name, tag_usage_count FROM ({star.TAG_MEMBERS})"

GENRE_LISTS = f"""
SELECT movie_id, string_agg(genre_name, ', ' ORDER BY genre_name) AS associated_genres
FROM ({star.MOVIE_GENRES}) GROUP BY 1
"""
MAIN_GENRES = f"SELECT movie_id, min(genre_name) AS main_genre FROM ({star.GENRE_LINKS}) GROUP BY 1"
MOVIE_LABELS = f"SELECT * EXCLUDE (title, release_year) FROM ({star.DIM_MOVIES})"

DECODED_USERS = """
SELECT users.id, age, band.name AS age_group, occupation_id, trade.name AS occupation
FROM users, age_group band, occupations trade WHERE band.id = age AND trade.id = occupation_id
"""

RATINGS_PER_TAG_ROW = """
SELECT id, movie_id, t.tags,
    greatest(1, (SELECT count(*) FROM ratings WHERE movie_id = t.movie_id)) AS pairs
FROM tags t
"""

RATING_CALENDAR_KEYS = f"""
SELECT id, r.rated_at, dim_dateID, dim_timeID
FROM ratings r, ({star.DIM_DATES}) d, ({star.DIM_TIME}) t
WHERE d.rated_at = r.rated_at::DATE AND t.time::TIME = r.rated_at::TIME
"""

RATINGS_WITH_MEMBERS = f"""
SELECT ratings.* FROM ratings, ({star.DIM_USERS}), movies
WHERE dim_userID = user_id AND movies.id = movie_id
"""

RATINGS_WITH_STATISTICS = f"""
SELECT id AS fact_ratingID, user_id AS dim_userID, movie_id AS dim_movieID, num_of_movie_ratings,
    avg_movie_rating, num_of_user_ratings, avg_user_rating
FROM ({star.RATINGS_WITH_STATISTICS})
"""

MOVIE_STATISTICS = f"""
SELECT movie_id AS dim_movieID, count(*) AS num_of_movie_ratings,
    {star.ROUNDED_MEAN} AS avg_movie_rating
FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1
"""

RATING_ROW_COUNT_PER_USER = (
    "SELECT user_id, count(*) AS rating_rows FROM ratings GROUP BY 1"
)
RATING_ID_COUNT_PER_USER = (
    "SELECT user_id, count(id) AS total_ratings FROM ratings GROUP BY 1"
)
MEAN_RATING_PER_USER = (
    "SELECT user_id, avg(rating) AS avg_rating FROM ratings GROUP BY 1"
)
USERS_PER_CODE_PAIR = (
    "SELECT age, occupation_id, count(*) AS user_rows FROM users GROUP BY 1, 2"
)

FACTS_WITH_DIMENSIONS = f"""
SELECT fact_ratingID, rating, age_group, gender, occupation, year, ampm
FROM ({star.FACT_RATINGS}) JOIN ({star.DIM_USERS}) USING (dim_userID)
JOIN ({star.DIM_DATES}) USING (dim_dateID) JOIN ({star.DIM_TIME}) USING (dim_timeID)
"""
