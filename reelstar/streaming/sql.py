"""DuckDB reference queries that tests use to verify the final output of the streaming jobs."""

from reelstar.plans.sql import (
    FACT_RATINGS,
    MOVIE_GENRES,
    PARSED_LINES,
    ROUNDED_MEAN,
    USER_VERSIONS,
)
from reelstar.reports.sql import FACTS, build_sessionization_sql

LINE_OUTCOMES = f"""
SELECT line_id, table_name, coalesce(reason, 'loaded') AS outcome,
    if(reason IS NULL, id, NULL) AS record_id
FROM ({PARSED_LINES})
"""

STREAMED_FACTS = f"""
SELECT fact_ratingID, rating_datetime, rating, dim_userID, dim_movieID, dim_genreID, dim_tagID,
    user_recommends
FROM ({FACT_RATINGS})
"""

DASHBOARD_TOTALS = f"""
SELECT year, time_period, gender, count(id) AS total_ratings, avg(rating) AS avg_rating
FROM ({FACTS}) GROUP BY ALL
"""

RATING_STATISTICS = f"""
SELECT 'movie' AS subject, movie_id AS subject_id, count(*) AS num_of_ratings,
    {ROUNDED_MEAN} AS avg_rating
FROM ratings WHERE movie_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'user', user_id, count(*), {ROUNDED_MEAN} FROM ratings WHERE user_id IS NOT NULL GROUP BY 2
"""

UNIQUE_RATINGS = "SELECT DISTINCT * FROM ratings"

GENRE_WEEKS = f"""
SELECT first_day, genre_name, count(*) AS rating_rows, avg(rating) AS avg_rating
FROM (SELECT *, rated_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS first_day FROM ratings)
JOIN ({MOVIE_GENRES}) USING (movie_id)
WHERE rated_at IS NOT NULL GROUP BY 1, 2
"""

RATING_BURSTS = f"""
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS rating_rows,
    avg(rating) AS avg_rating
FROM ({build_sessionization_sql("5 minutes")}) GROUP BY user_id, run_no HAVING rating_rows >= 10
"""

TAG_RATING_MATCHES = """
SELECT t.id AS tag_id, r.id AS rating_id, user_id, movie_id, t.tags AS tag_name, rating, created_at,
    rated_at
FROM tags t JOIN ratings r USING (user_id, movie_id)
WHERE abs(epoch_us(created_at) - epoch_us(rated_at)) <= 3600000000
"""

USER_HISTORY = f"SELECT * EXCLUDE (version) FROM ({USER_VERSIONS})"
