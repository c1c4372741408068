"""Reference implementations of some of the named queries in plain DuckDB SQL.

The statements read views named after the corpus tables. They are written for clarity rather than
scale, and the tests validate the Spark queries against them.
"""

_WORD_POSITIONS_SQL = r"""
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT doc_id, regexp_extract_all({}, '[^\x20\x09-\x0D]+') AS words FROM documents)
"""
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM ({_WORD_POSITIONS_SQL.format(_LOWERCASE_TEXT_SQL)})
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

REPEATED_WORDS_SQL = f"""
WITH words AS MATERIALIZED ({_WORD_POSITIONS_SQL.format("text")}), passages AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS is_removed
    FROM (FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), ''))
        AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""
