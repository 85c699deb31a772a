"""DuckDB reference SQL for two corpus queries, using brute-force pairwise comparison."""


def _shingle_sets_sql(table: str, id_col: str, words_expr: str) -> str:
    return f"""
        SELECT DISTINCT {id_col}, array_to_string(words[place : place + 4], ' ') AS shingle
        FROM (
            SELECT {id_col}, words, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS place
            FROM (SELECT {id_col}, {words_expr} AS words FROM {table})
            WHERE len(words) > 0
        )
    """


_WHITESPACE_WORDS_SQL = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
)"""
_ALPHANUMERIC_WORDS_SQL = r"regexp_extract_all(lower(text), '[\pL\pN\pM]+')"

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE sets AS ({_shingle_sets_sql("documents", "doc_id", _WHITESPACE_WORDS_SQL)}),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM sets),
    links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
    ),
    reach AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other
    )
    SELECT
        doc_id,
        (SELECT count(*) FROM sets WHERE sets.doc_id = reach.doc_id) AS n_shingles,
        min(other) AS component_id
    FROM reach
    GROUP BY doc_id
"""

BENCHMARK_LEAKS = f"""
    WITH held AS ({_shingle_sets_sql("documents", "doc_id", _ALPHANUMERIC_WORDS_SQL)}),
    wanted AS ({_shingle_sets_sql("benchmark", "item_id", _ALPHANUMERIC_WORDS_SQL)}),
    sized AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM wanted)
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM held JOIN sized USING (shingle)
    GROUP BY doc_id, item_id, size
    HAVING count(*) / size >= 0.75
"""
