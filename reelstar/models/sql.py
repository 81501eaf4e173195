"""Reference DuckDB SQL queries that define the expected results of the exact models in tests."""

from reelstar.plans.sql import with_ctes

LIKES = """
SELECT DISTINCT user_id, movie_id FROM ratings
WHERE rating >= 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL
"""

MOVIE_NEIGHBOURS = f"""
WITH likes AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS fans FROM ({LIKES})), pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS common_users,
        count(*) / (a.fans + b.fans - count(*)) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2, a.fans, b.fans HAVING common_users >= 3
)
SELECT movie_id,
    rank() OVER (PARTITION BY movie_id ORDER BY similarity DESC, neighbour_id) AS position,
    neighbour_id, common_users, similarity
FROM pairs QUALIFY position <= 10
"""

MOVIE_CLUSTERS = f"""
WITH RECURSIVE nearest AS (
    SELECT movie_id, neighbour_id FROM ({MOVIE_NEIGHBOURS}) WHERE position = 1
), links(one, other) AS (
    FROM nearest UNION ALL SELECT neighbour_id, movie_id FROM nearest
), reached(movie_id, member) AS (
    SELECT movie_id, movie_id FROM ({LIKES})
    UNION SELECT movie_id, other FROM reached JOIN links ON one = member
)
SELECT movie_id, neighbour_id AS nearest_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached LEFT JOIN nearest USING (movie_id) GROUP BY 1, 2
"""

MOVIE_WALK_RANK = with_ctes(
    "SELECT node.id AS movie_id, degree AS like_count, score FROM step_10 WHERE node.is_movie",
    likes=f"""
    SELECT {{is_movie: false, id: user_id}} AS node, {{is_movie: true, id: movie_id}} AS target
    FROM ({LIKES})
    """,
    edges="FROM likes UNION ALL SELECT target, node FROM likes",
    step_0="SELECT node, count(*) AS degree, 1::DOUBLE AS score FROM edges GROUP BY 1",
    **{f"step_{step + 1}": f"""
        SELECT target AS node, count(*) AS degree, 0.15 + 0.85 * sum(score / s.degree) AS score
        FROM edges JOIN step_{step} s USING (node) GROUP BY 1
        """ for step in range(10)},
)


def _bias_update_sql(entity: str, other_entity: str, previous_cte: str) -> str:
    return f"""
    SELECT {entity}_id, count(*) AS rating_count, avg(rating) AS avg_rating, min(overall) AS base,
        sum(rating - overall - p.shift) / (count(*) + 5) AS shift
    FROM used JOIN {previous_cte} p USING ({other_entity}_id) GROUP BY 1
    """


ADJUSTED_MEANS = with_ctes(
    """
    SELECT 'movie' AS subject, movie_id AS subject_id, rating_count, avg_rating,
        base + shift AS adjusted_rating
    FROM step_19
    UNION ALL SELECT 'user', user_id, rating_count, avg_rating, base + shift FROM step_20
    """,
    used="""
    SELECT *, avg(rating) OVER () AS overall FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
    """,
    step_0="SELECT DISTINCT user_id, 0 AS shift FROM used",
    **{
        f"step_{step + 1}": _bias_update_sql(entity, other_entity, f"step_{step}")
        for step, (entity, other_entity) in enumerate(
            [("movie", "user"), ("user", "movie")] * 10
        )
    },
)

FREQUENT_MOVIE_SETS = f"""
WITH RECURSIVE likes AS (
    SELECT *, count(DISTINCT user_id) OVER () AS users FROM ({LIKES})
    QUALIFY count(*) OVER (PARTITION BY movie_id) >= greatest(20, users / 500)
), holders(movie_ids, user_id, users) AS (
    SELECT [movie_id], user_id, users FROM likes
    UNION ALL
    SELECT list_append(movie_ids, movie_id), user_id, likes.users
    FROM holders JOIN likes USING (user_id) WHERE movie_id > movie_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY movie_ids, movie_id) >= greatest(20, likes.users / 500)
)
SELECT movie_ids, len(movie_ids) AS set_size, count(*) AS user_count, count(*) / users AS support
FROM holders WHERE len(movie_ids) > 1 GROUP BY movie_ids, users
"""

# Every qualifying pair. The job may miss a few, so tests check its recall against this.
ALL_SIMILAR_USERS = """
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common_movies,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a JOIN sets b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY 1, 2, a.size, b.size HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
"""
