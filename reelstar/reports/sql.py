"""Reference DuckDB SQL queries that define the expected report results for tests."""

from reelstar.plans.sql import DIM_USERS, MOVIE_GENRES, MOVIE_KEYS

FACTS = f"""
SELECT ratings.*, age_group, gender, occupation, year(rated_at) AS year,
    if(hour(rated_at) < 12, 'AM', 'PM') AS time_period
FROM ratings, ({DIM_USERS}), ({MOVIE_KEYS})
WHERE rated_at IS NOT NULL AND dim_userID = user_id AND dim_movieID = movie_id
"""

_PAIRS = f"""
SELECT id, rating, time_period, u.* FROM ({FACTS}) JOIN ({DIM_USERS}) u ON dim_userID = user_id
"""

RATINGS_BY_DAYPART_GENDER = f"""
SELECT time_period, gender, count(id) AS total_ratings FROM ({_PAIRS}) GROUP BY ALL ORDER BY 1, 2
"""

RATINGS_BY_AGE_OCCUPATION = f"""
SELECT age_group, occupation, count(id) AS total_ratings, avg(rating) AS avg_rating
FROM ({_PAIRS}) GROUP BY ALL ORDER BY 3 DESC, 1, 2
"""

RATINGS_BY_YEAR = f"""
SELECT year, count(id) AS total_ratings, avg(rating) AS avg_rating
FROM ({FACTS}) GROUP BY ALL ORDER BY 1
"""

AVG_RATING_BY_YEAR = f"SELECT year, avg_rating FROM ({RATINGS_BY_YEAR}) ORDER BY 1"

RATING_HISTOGRAM_BY_OCCUPATION = f"""
SELECT occupation, rating, count(id) AS rating_count, avg(rating) AS avg_rating
FROM ({_PAIRS}) GROUP BY 1, 2 ORDER BY 1, 2
"""

DASHBOARD = f"""
SELECT 'ratings_by_daypart_gender' AS report,
    row_number() OVER (ORDER BY time_period, gender) AS position,
    time_period AS label_1, gender AS label_2, total_ratings, NULL::DOUBLE AS avg_rating
FROM ({RATINGS_BY_DAYPART_GENDER})
UNION ALL
SELECT 'ratings_by_age_occupation',
    row_number() OVER (ORDER BY total_ratings DESC, age_group, occupation), *
FROM ({RATINGS_BY_AGE_OCCUPATION})
UNION ALL
SELECT 'ratings_by_year', row_number() OVER (ORDER BY year), year::VARCHAR, NULL, total_ratings,
    avg_rating
FROM ({RATINGS_BY_YEAR})
UNION ALL
SELECT 'avg_rating_by_year', row_number() OVER (ORDER BY year), year::VARCHAR, NULL, NULL,
    avg_rating
FROM ({AVG_RATING_BY_YEAR})
UNION ALL
SELECT 'rating_histogram_by_occupation', row_number() OVER (ORDER BY occupation, rating),
    occupation, rating::VARCHAR, rating_count, avg_rating
FROM ({RATING_HISTOGRAM_BY_OCCUPATION})
"""

RATING_CHANGE_BY_YEAR = f"""
WITH years AS ({RATINGS_BY_YEAR})
SELECT y.*, y.total_ratings - p.total_ratings AS count_change,
    y.avg_rating - p.avg_rating AS avg_change
FROM years y LEFT JOIN years p ON p.year = y.year - 1
"""

CALENDAR_ROLLUP = f"""
SELECT ['day', 'month', 'quarter', 'year', 'all'][
        bit_count(grouping(year, quarter, month, day)) + 1
    ] AS grain,
    year, quarter, month, day, count(id) AS total_ratings, count(DISTINCT user_id) AS active_users,
    avg(rating) AS avg_rating
FROM (
    SELECT *, quarter(rated_at) AS quarter, month(rated_at) AS month, day(rated_at) AS day
    FROM ({FACTS})
)
GROUP BY ROLLUP (year, quarter, month, day)
"""

DEMOGRAPHIC_CUBE = f"""
SELECT grouping(age_group, gender, occupation) AS rolled_up, age_group, gender, occupation,
    count(id) AS total_ratings, count(DISTINCT user_id) AS user_count, avg(rating) AS avg_rating,
    avg(if(rating >= 4, 1, 0)) AS recommend_share
FROM ({FACTS}) GROUP BY CUBE (age_group, gender, occupation) HAVING count(*) > 0
"""

WEEKDAY_HOUR_GRID = f"""
WITH facts AS ({FACTS})
SELECT b.age_group, day_of_week, hour, count(id) AS total_ratings,
    count(id) / nullif(sum(count(id)) OVER (PARTITION BY b.age_group), 0) AS share
FROM (SELECT DISTINCT age_group, unnest(range(1, 8)) AS day_of_week FROM facts) d
JOIN (SELECT DISTINCT age_group, unnest(range(24)) AS hour FROM facts) b
    ON b.age_group IS NOT DISTINCT FROM d.age_group
LEFT JOIN facts f ON f.age_group IS NOT DISTINCT FROM b.age_group
    AND isodow(rated_at) = day_of_week AND hour(rated_at) = hour
GROUP BY 1, 2, 3
"""

MOVIE_SCORECARDS = """
SELECT m.id AS movie_id, count(r.movie_id) AS rating_rows, count(DISTINCT user_id) AS rater_count,
    avg(rating) AS avg_rating, median(rating) AS median_rating,
    avg((rating >= 4)::INT) AS recommend_share, stddev_samp(rating) AS stddev_rating,
    min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM (SELECT DISTINCT id FROM movies WHERE id IS NOT NULL) m
LEFT JOIN ratings r ON r.movie_id = m.id GROUP BY 1
"""

TOP_MOVIES_BY_GENRE = f"""
SELECT genre_name, rank() OVER (PARTITION BY genre_name ORDER BY score DESC, movie_id) AS position,
    movie_id, title, rating_count, score
FROM (
    SELECT movie_id, count(*) AS rating_count, (sum(rating) + 30) / (count(*) + 10) AS score
    FROM ratings WHERE rating IS NOT NULL GROUP BY 1
)
JOIN (SELECT id AS movie_id, min(title) AS title FROM movies GROUP BY 1) USING (movie_id)
JOIN ({MOVIE_GENRES}) USING (movie_id)
QUALIFY position <= 10
"""

TOP_MOVIES_BY_SEGMENT = f"""
SELECT age_group, occupation,
    rank() OVER (PARTITION BY age_group, occupation ORDER BY recommenders DESC, raters, movie_id)
        AS position,
    movie_id, recommenders, raters
FROM (
    SELECT age_group, occupation, movie_id, count(DISTINCT user_id) AS raters,
        count(DISTINCT user_id) FILTER (rating >= 4) AS recommenders
    FROM ratings JOIN ({DIM_USERS}) ON dim_userID = user_id
    WHERE rating IS NOT NULL AND movie_id IN (SELECT id FROM movies) GROUP BY ALL
)
WHERE recommenders > 0 QUALIFY position <= 10
"""

MOVIE_GENDER_GAP = """
SELECT movie_id, count(f) AS count_f, count(m) AS count_m, avg(f) AS avg_f, avg(m) AS avg_m,
    avg_f - avg_m AS gap
FROM (
    SELECT movie_id,
        if(user_id IN (SELECT id FROM users WHERE gender = 'F'), rating, NULL) AS f,
        if(user_id IN (SELECT id FROM users WHERE gender = 'M'), rating, NULL) AS m
    FROM ratings WHERE movie_id IS NOT NULL
)
GROUP BY 1 HAVING count_f >= 5 AND count_m >= 5
"""

RATINGS_BY_MOVIE_AGE = """
SELECT year(rated_at) - released AS movie_age, count(*) AS total_ratings,
    count(DISTINCT movie_id) AS movie_count, avg(rating) AS avg_rating
FROM ratings JOIN (
    SELECT id AS movie_id,
        min(release_year) FILTER (release_year SIMILAR TO '[1-9][0-9]{3}')::BIGINT AS released
    FROM movies GROUP BY 1
) USING (movie_id)
WHERE rated_at IS NOT NULL GROUP BY 1
"""

TRENDING_MOVIES = """
WITH weeks AS (
    SELECT date_trunc('week', rated_at)::DATE AS week_start, movie_id,
        count(DISTINCT user_id) AS raters
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT w.*, coalesce(sum(p.raters), 0)::BIGINT AS prior_raters
    FROM weeks w LEFT JOIN weeks p ON p.movie_id = w.movie_id
        AND p.week_start BETWEEN w.week_start - 28 AND w.week_start - 7
    GROUP BY ALL
)
SELECT week_start, rank() OVER (PARTITION BY week_start ORDER BY growth DESC, movie_id) AS position,
    movie_id, raters, prior_raters, growth
FROM (SELECT *, raters - prior_raters / 4 AS growth FROM compared)
WHERE growth > 0 QUALIFY position <= 10
"""

LATEST_RATINGS = """
SELECT user_id, movie_id, last(rating ORDER BY rated_at NULLS FIRST, rating) AS rating,
    max(rated_at) AS rated_at, first(rating ORDER BY rated_at NULLS FIRST, rating) AS first_rating,
    count(DISTINCT (rated_at, rating)) AS times_rated
FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY 1, 2
"""

USERS_BESIDE_PEERS = """
WITH peers AS (
    SELECT own.user_id, own.movie_id, sum(rating) AS total, count(rating) AS n
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings) own
    JOIN ratings other ON other.movie_id = own.movie_id AND other.user_id <> own.user_id
    WHERE rating IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, count(*) AS total_ratings, count(DISTINCT movie_id) AS movie_count,
    avg(rating) AS avg_rating, count(n) FILTER (rating IS NOT NULL) AS compared,
    avg(total / n) FILTER (rating IS NOT NULL) AS peer_avg_rating,
    count(*) FILTER (rating * n > total) AS above_peers
FROM ratings LEFT JOIN peers USING (user_id, movie_id) WHERE user_id IS NOT NULL GROUP BY 1
"""


def build_sessionization_sql(gap: str) -> str:
    """Build SQL that sessionizes each user's timestamped ratings on inactivity longer than ``gap``."""
    return f"""
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY rated_at)::BIGINT AS run_no
    FROM (
        SELECT *, if(lag(rated_at) OVER w + INTERVAL '{gap}' >= rated_at, 0, 1) AS opens
        FROM ratings WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
        WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)
    )
    """


RATING_SESSIONS = f"""
SELECT user_id, run_no AS session_no, min(rated_at) AS started_at, max(rated_at) AS ended_at,
    count(*) AS rating_rows, count(DISTINCT movie_id) AS movie_count, avg(rating) AS avg_rating
FROM ({build_sessionization_sql("30 minutes")}) GROUP BY 1, 2
"""

PRIOR_STATISTICS = """
SELECT *, count(*) OVER m AS prior_movie_ratings, avg(rating) OVER m AS prior_movie_avg,
    count(*) OVER u AS prior_user_ratings, avg(rating) OVER u AS prior_user_avg
FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
WINDOW
    m AS (PARTITION BY movie_id ORDER BY rated_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
    u AS (PARTITION BY user_id ORDER BY rated_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
"""

COHORT_RETENTION = """
WITH activity AS (
    SELECT user_id, date_trunc('month', moment)::DATE AS month
    FROM (
        SELECT user_id, rated_at AS moment FROM ratings UNION SELECT user_id, created_at FROM tags
    )
    WHERE user_id IS NOT NULL AND moment IS NOT NULL
), cohorts AS (
    SELECT user_id, min(month) AS cohort_month,
        count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM activity GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM activity JOIN cohorts USING (user_id) GROUP BY 1, 2, 4
"""

CAMPAIGN_AUDIENCE = f"""
WITH used AS (
    SELECT DISTINCT * FROM ratings WHERE rated_at IS NOT NULL AND user_id IN (SELECT id FROM users)
), favourites AS (
    SELECT user_id, genre_name FROM used JOIN ({MOVIE_GENRES}) USING (movie_id)
    WHERE rating >= 4 GROUP BY 1, 2
    QUALIFY rank() OVER (
        PARTITION BY user_id ORDER BY count(DISTINCT movie_id) DESC, genre_name
    ) = 1
)
SELECT user_id, max(rated_at) AS last_rated_at, count(*) AS rating_rows,
    genre_name AS favourite_genre,
    if(avg((hour(rated_at) < 12)::INT) > 0.5, 'AM', 'PM') AS time_period
FROM used LEFT JOIN favourites USING (user_id)
GROUP BY user_id, genre_name HAVING last_rated_at < '2024-07-01' AND rating_rows >= 5
"""

GENRE_PREFERENCES = f"""
SELECT age_group, gender, genre_name, count(*) AS rating_count, avg(rating) AS avg_rating,
    count(*) / sum(count(*)) OVER (PARTITION BY age_group, gender) AS share,
    share * sum(count(*)) OVER () / sum(count(*)) OVER (PARTITION BY genre_name) AS lift
FROM ratings JOIN ({DIM_USERS}) ON dim_userID = user_id JOIN ({MOVIE_GENRES}) USING (movie_id)
WHERE rating IS NOT NULL GROUP BY 1, 2, 3
"""

GENRE_SHARES = f"""
SELECT year, quarter, genre_name, sum(weight) AS weighted_ratings,
    sum(weight) / sum(sum(weight)) OVER (PARTITION BY year, quarter) AS share,
    sum(weight * rating) / sum(weight) FILTER (rating IS NOT NULL) AS avg_rating
FROM (SELECT *, year(rated_at) AS year, quarter(rated_at) AS quarter FROM ratings)
JOIN (SELECT *, 1 / count(*) OVER (PARTITION BY movie_id) AS weight FROM ({MOVIE_GENRES}))
    USING (movie_id)
WHERE rated_at IS NOT NULL GROUP BY 1, 2, 3
"""

TAG_REACH = """
SELECT t.tags AS tag_name, count(DISTINCT row_no) AS tag_rows, count(*) AS pair_count,
    count(rating) AS rated_pairs, avg(rating) AS avg_rating
FROM (SELECT *, row_number() OVER () AS row_no FROM tags) t LEFT JOIN ratings USING (movie_id)
GROUP BY 1
"""

PREFERRED_SPELLINGS = r"""
SELECT tag_name, normal_form,
    first(tag_name) OVER (PARTITION BY normal_form ORDER BY uses DESC, tag_name) AS preferred_name,
    uses, sum(uses) OVER (PARTITION BY normal_form)::BIGINT AS group_uses
FROM (
    SELECT t.tags AS tag_name, count(*) AS uses,
        lower(trim(regexp_replace(t.tags, '[ \t\r\n]+', ' ', 'g'), ' ')) AS normal_form
    FROM tags t GROUP BY t.tags
)
WHERE normal_form <> ''
"""

_TAG_USES = """
SELECT DISTINCT user_id, movie_id, t.tags AS tag_name FROM tags t
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND t.tags IS NOT NULL
"""

MOVIE_TOP_TAGS = f"""
WITH uses AS ({_TAG_USES}), scored AS (
    SELECT movie_id, tag_name, count(*) AS taggers,
        taggers * ln(
            1 + (SELECT count(DISTINCT movie_id) FROM uses) / count(*) OVER (PARTITION BY tag_name)
        ) AS score
    FROM uses GROUP BY 1, 2
)
SELECT movie_id, rank() OVER (PARTITION BY movie_id ORDER BY score DESC, tag_name) AS position,
    tag_name, taggers, score
FROM scored QUALIFY position <= 5
"""

TAG_PAIRS = f"""
WITH uses AS (SELECT *, count(*) OVER (PARTITION BY tag_name) AS posts FROM ({_TAG_USES}))
SELECT a.tag_name AS tag_a, b.tag_name AS tag_b, count(*) AS together, a.posts AS posts_a,
    b.posts AS posts_b,
    together * (SELECT count(DISTINCT (user_id, movie_id)) FROM uses) / (a.posts * b.posts) AS lift
FROM uses a JOIN uses b USING (user_id, movie_id)
WHERE a.tag_name < b.tag_name GROUP BY 1, 2, 4, 5 HAVING together >= 2
"""
