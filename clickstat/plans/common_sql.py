"""Shared SQL expressions and CTEs for the DuckDB reference queries.

The queries implement the definitions directly, per cell and per term, without any of the
optimisations used by the Spark queries.
"""

from __future__ import annotations

from collections.abc import Sequence

from clickstat.roles import CLICK_LOG


def cells(columns: Sequence[str]) -> str:
    """Build a select list that unpivots ``columns`` into ``ordinal``, ``feature`` and ``v``."""
    return (
        f"unnest(range({len(columns)})) AS ordinal, unnest({list(columns)}) AS feature, "
        f"unnest([{', '.join(columns)}]) AS v"
    )


def hash_32_bits(seed: str, key: str) -> str:
    """Build SQL that parses the first 8 hex digits of the MD5 of ``seed:key`` as an integer."""
    return f"('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT"


def split_expr(key: str) -> str:
    """Build SQL that assigns a row to 'train' or 'test' using the standard split."""
    return f"if({hash_32_bits('2615', key)} % 100 < 20, 'test', 'train')"


def softplus(expr: str) -> str:
    """Build SQL for ``ln(1 + exp(expr))`` that avoids overflow and is accurate for tiny results."""
    return (
        f"CASE WHEN ({expr}) > 36 THEN ({expr}) "
        f"WHEN ({expr}) < -12 THEN exp({expr}) - exp(2 * ({expr})) / 2 "
        f"ELSE ln(1 + exp({expr})) END"
    )


COUNTER_CELLS = cells(CLICK_LOG.numeric)
NUMBER_CELLS = cells(CLICK_LOG.label_and_numeric)
TOKEN_CELLS = cells(CLICK_LOG.categorical)
NULL_CELL_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in CLICK_LOG.features)

SPLIT_ROWS = (
    f"split_rows AS (SELECT *, {split_expr('impression_id')} AS split FROM impressions)"
)
DEDUPLICATED_FEED = "feed AS (SELECT DISTINCT * FROM impression_feed)"

LATEST_LABELS = """
verdicts AS (
    SELECT impression_id, label AS verdict FROM label_reports
    WHERE impression_id IS NOT NULL AND label IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY impression_id ORDER BY reported_at DESC, report_id DESC) = 1)
"""

CONFUSION = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn
"""


def scores(table: str, model_name: str | None = None) -> str:
    """Build scoring CTEs: ``effects`` per row, model and term, and ``scores`` per row and model."""
    return f"""
    terms AS (FROM model_terms WHERE {f"model_name = '{model_name}'" if model_name else "true"}),
    named AS (
        SELECT model_name, feature, token AS v, true AS is_named FROM terms WHERE token <> 'rare'),
    marked AS MATERIALIZED (
        FROM (SELECT impression_id, {TOKEN_CELLS} FROM {table})
        JOIN (SELECT DISTINCT model_name, feature FROM terms) USING (feature)
        LEFT JOIN named USING (model_name, feature, v)),
    inputs AS (
        SELECT impression_id, terms.*, 1.0::DOUBLE AS x
        FROM (SELECT impression_id, 'bias' AS feature FROM {table}) JOIN terms USING (feature)
        UNION ALL
        SELECT impression_id, terms.*, coalesce(v, if_null)
        FROM (SELECT impression_id, {COUNTER_CELLS} FROM {table}) JOIN terms USING (feature)
        UNION ALL
        SELECT impression_id, terms.*,
            CASE WHEN v IS NULL THEN if_null
                 WHEN token = 'rare' THEN if(is_named, 0, 1)
                 ELSE if(v = token, 1, 0) END
        FROM marked JOIN terms USING (model_name, feature)),
    effects AS NOT MATERIALIZED (
        SELECT impression_id, model_name, feature,
            if(spread = 0, 0, weight * (x - center) / spread) AS effect,
            if(spread = 0, 0, weight * (if_null - center) / spread) AS null_effect
        FROM inputs),
    scores AS (
        SELECT impression_id, model_name, fsum(effect) AS margin,
            1 / (1 + exp(-margin)) AS probability, (probability >= 0.5)::INT AS prediction
        FROM effects GROUP BY impression_id, model_name)
    """


def build_column_profile_query(table: str) -> str:
    """Build a complete ``SELECT`` that profiles every click log column in a table."""
    return f"""
    SELECT feature AS column_name, data_type, present, missing, distinct_values, top_count,
        mean, sample_stddev, min_value, max_value, median
    FROM (
        SELECT feature, 'int' AS data_type, count(v) AS present, count(*) - count(v) AS missing,
            count(DISTINCT v) AS distinct_values, max(copies) AS top_count, avg(v) AS mean,
            stddev_samp(v) AS sample_stddev, min(v) AS min_value, max(v) AS max_value,
            list_sort(list(v), 'ASC', 'NULLS LAST')[(count(v) + 1) // 2] AS median
        FROM (SELECT *, count(*) OVER (PARTITION BY feature, v) AS copies
              FROM (SELECT {NUMBER_CELLS} FROM {table}))
        GROUP BY feature
        UNION ALL BY NAME
        SELECT feature, 'string' AS data_type, count(v) AS present, count(*) - count(v) AS missing,
            count(DISTINCT v) AS distinct_values, max(copies) AS top_count
        FROM (SELECT *, count(*) OVER (PARTITION BY feature, v) AS copies
              FROM (SELECT {TOKEN_CELLS} FROM {table}))
        GROUP BY feature)
    """
