"""Independent reference implementations of the corpus queries in plain DuckDB SQL.

They compare shingles as strings, without hashing or candidate filtering, so they are only suitable for small tables.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase


def _shingle_sets_sql(table: str, id_column: str, word_pattern: str, width: int) -> str:
    """Build SQL for each row's number `n`, id and distinct `shingles`. Texts of 1 to `width` words give one shingle."""
    return f"""
    SELECT row_number() OVER () AS n, {id_column}, list_distinct([
        array_to_string(words[i : i + {width - 1}], ' ')
        FOR i IN generate_series(1, greatest(len(words) - {width - 1}, least(len(words), 1)))
    ]) AS shingles
    FROM (
        SELECT {id_column}, regexp_extract_all(
            translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{word_pattern}'
        ) AS words
        FROM {table}
    )
"""


_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"(?:[a-z0-9]|[^\x00-\x7F])+"

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE sets AS MATERIALIZED ({_shingle_sets_sql("documents", "doc_id", _NON_WHITESPACE_PATTERN, 3)}),
entries AS MATERIALIZED (SELECT n, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT own.n, other.n AS partner
    FROM entries AS own JOIN entries AS other USING (shingle)
    GROUP BY own.n, other.n, own.size, other.size
    HAVING 10 * count(*) >= 9 * (own.size + other.size - count(*))
),
reached AS (
    SELECT n, doc_id FROM sets
    UNION
    SELECT partner, doc_id FROM reached JOIN links USING (n)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT n, min(doc_id) AS component_id FROM reached GROUP BY n) USING (n)
"""

BENCHMARK_LEAKS_SQL = f"""
WITH docs AS ({_shingle_sets_sql("documents", "doc_id", _ALPHANUMERIC_PATTERN, 5)}),
items AS ({_shingle_sets_sql("benchmark", "item_id", _ALPHANUMERIC_PATTERN, 5)})
SELECT doc_id, item_id, count(*) AS n_shared, n_shingles, count(*) / n_shingles AS containment
FROM (SELECT n, doc_id, unnest(shingles) AS shingle FROM docs) AS doc
JOIN (SELECT n, item_id, len(shingles) AS n_shingles, unnest(shingles) AS shingle FROM items) AS item USING (shingle)
GROUP BY doc.n, item.n, doc_id, item_id, n_shingles
HAVING 5 * count(*) >= 4 * n_shingles
"""
