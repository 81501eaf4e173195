"""DuckDB reference queries that give tests the expected output of the exact corpus jobs."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


EXACT_DUPLICATES = r"""
SELECT doc_id, first(doc_id) OVER ranked AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER ranked = 1 AS kept, text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id)
"""

_WORDS = (
    rf"regexp_extract_all({_ascii_lower('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

CONTAMINATION = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS n, doc_id, {_WORDS} AS w FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(w), 10) AS size,
        unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))]) AS run
    FROM (SELECT item_id, {_WORDS} AS w FROM benchmark) WHERE len(w) > 0
),
places AS (
    SELECT n, i, list(word) OVER (
        PARTITION BY n ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (SELECT n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM texts)
),
hits AS (
    SELECT n, item, unnest(range(i, i + size)) AS word
    FROM (
        SELECT n, i, array_to_string(ahead[:size], ' ') AS run
        FROM places, (SELECT DISTINCT size FROM windows)
    ) JOIN windows USING (run)
)
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (n) GROUP BY n, doc_id
"""

STATIC_RULE_VERDICTS = rf"""
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM (
    SELECT row_number() OVER () AS n, page_id,
        {_ascii_lower("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
LEFT JOIN (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
) rules(verdict, rule_host, rule_path)
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(rule) DESC) = 1
"""
