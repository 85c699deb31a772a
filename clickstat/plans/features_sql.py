"""DuckDB reference queries for :mod:`clickstat.plans.features`."""

from clickstat.plans.common_sql import (
    COUNTER_CELLS,
    DEDUPLICATED_FEED,
    NULL_CELL_COUNT,
    SPLIT_ROWS,
    TOKEN_CELLS,
)
from clickstat.roles import CLICK_LOG

_LOG_CTES = f"{SPLIT_ROWS}, all_rows AS (FROM split_rows)"
_LOG_AND_FEED_CTES = f"""
{SPLIT_ROWS}, {DEDUPLICATED_FEED},
all_rows AS (FROM split_rows UNION ALL BY NAME SELECT *, 'feed' AS split FROM feed)
"""

_ENCODING_CTES = f"""
counters AS (SELECT impression_id, split, label, {COUNTER_CELLS} FROM all_rows),
tokens AS (SELECT impression_id, split, label, {TOKEN_CELLS} FROM all_rows),
ranking AS (
    SELECT feature, v, count(*) AS n,
        row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, v NULLS LAST) AS place
    FROM tokens WHERE split = 'train' GROUP BY feature, v),
modes AS (
    SELECT feature, arg_min(v, place) FILTER (v IS NOT NULL) AS fill,
        list(v) FILTER (place <= 3) AS kept, sum(if(v IS NULL, n, 0))::BIGINT AS missing
    FROM ranking GROUP BY feature),
medians AS (
    SELECT feature, list(v ORDER BY v NULLS LAST)[(count(v) + 1) // 2] AS fill,
        count(*) - count(v) AS missing
    FROM counters WHERE split = 'train' GROUP BY feature),
filled_counters AS (
    SELECT counters.*, coalesce(v, fill) AS filled FROM counters JOIN medians USING (feature)),
bucketed AS (
    SELECT tokens.*, coalesce(v, fill) AS filled,
        if(list_contains(kept, filled), filled, 'rare') AS bucket
    FROM tokens JOIN modes USING (feature)),
vocabulary AS (
    SELECT (13 + row_number() OVER (ORDER BY ordinal, bucket))::INT AS slot, feature,
        bucket AS token, count(*) AS train_rows
    FROM bucketed WHERE split = 'train' GROUP BY ordinal, feature, bucket),
unscaled AS (
    SELECT impression_id, split, label, (ordinal + 1)::INT AS slot, feature,
        NULL::VARCHAR AS token, filled::DOUBLE AS x
    FROM filled_counters
    UNION ALL
    SELECT impression_id, split, label, slot, feature, token, (bucket = token)::DOUBLE
    FROM bucketed JOIN vocabulary USING (feature)),
moments AS (
    SELECT slot, feature, token, avg(x) AS center, stddev_pop(x) AS spread
    FROM unscaled WHERE split = 'train' GROUP BY ALL),
scaled AS (
    SELECT impression_id, split, label, slot, moments.feature, spread,
        if(spread = 0, 0, (x - center) / spread) AS x
    FROM unscaled JOIN moments USING (slot))
"""

ENCODED_LOG = f"{_LOG_CTES}, {_ENCODING_CTES}"


def _build_pivot_query(table: str, value_column: str, columns: tuple[str, ...]) -> str:
    agg_exprs = ", ".join(
        f"max({value_column}) FILTER (feature = '{name}') AS {name}" for name in columns
    )
    return f"SELECT impression_id, split, {agg_exprs} FROM {table} GROUP BY impression_id, split"


TRAIN_TEST_SPLIT = f"WITH {SPLIT_ROWS} SELECT impression_id, split FROM split_rows"

FREQUENT_CATEGORIES = f"""
WITH {ENCODED_LOG}
SELECT feature, place::INT AS place, v AS token, n AS row_count FROM ranking WHERE place <= 3
"""

FILL_VALUES = f"""
WITH {ENCODED_LOG}
SELECT feature, fill AS fill_number, NULL AS fill_token, missing AS train_missing FROM medians
UNION ALL SELECT feature, NULL, fill, missing FROM modes
"""

IMPUTE_MISSING = f"""
WITH {ENCODED_LOG}
FROM ({_build_pivot_query("filled_counters", "filled", CLICK_LOG.numeric)})
JOIN ({_build_pivot_query("bucketed", "filled", CLICK_LOG.categorical)}) USING (impression_id, split)
"""

BUCKET_RARE = f"WITH {ENCODED_LOG} {_build_pivot_query('bucketed', 'bucket', CLICK_LOG.categorical)}"

CATEGORY_VOCABULARY = f"WITH {ENCODED_LOG} FROM vocabulary"

ONE_HOT_DENSE = f"""
WITH {ENCODED_LOG}
SELECT impression_id, split, label, list_prepend(1.0::DOUBLE, list(x ORDER BY slot)) AS features
FROM unscaled GROUP BY impression_id, split, label
"""

FEATURE_MOMENTS = f"WITH {ENCODED_LOG} FROM moments"

FEATURE_TABLE = f"""
WITH {ENCODED_LOG}
SELECT impression_id, split, label, list(x ORDER BY slot) AS features
FROM scaled GROUP BY impression_id, split, label
"""

ONE_HOT_SPARSE = f"""
WITH {ENCODED_LOG},
numbered AS (
    SELECT ordinal, v, row_number() OVER (ORDER BY ordinal, v) - 1 AS number
    FROM tokens WHERE split = 'train' AND v IS NOT NULL GROUP BY ordinal, v)
SELECT impression_id, (SELECT count(*) FROM numbered) AS width,
    coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS positions,
    coalesce(list(1.0::DOUBLE) FILTER (number IS NOT NULL), []) AS entries
FROM tokens LEFT JOIN numbered USING (ordinal, v) GROUP BY impression_id
"""

ENCODE_NEW_TRAFFIC = f"""
WITH {_LOG_AND_FEED_CTES}, {_ENCODING_CTES},
rare AS (
    SELECT impression_id, count(*) FILTER (bucket = 'rare')::INT AS rare_cells,
        count(*) FILTER (slot IS NULL)::INT AS slotless_cells
    FROM bucketed b LEFT JOIN vocabulary ON b.feature = vocabulary.feature AND bucket = token
    WHERE split = 'feed' GROUP BY impression_id),
vectors AS (
    SELECT impression_id, list(x ORDER BY slot) AS features
    FROM scaled WHERE split = 'feed' GROUP BY impression_id)
SELECT impression_id, {NULL_CELL_COUNT} AS filled_cells, rare_cells, slotless_cells, features
FROM feed JOIN rare USING (impression_id) JOIN vectors USING (impression_id)
"""

SLOT_COLLINEARITY = f"""
WITH {ENCODED_LOG}, train AS (FROM scaled WHERE split = 'train')
SELECT a.slot AS slot_a, b.slot AS slot_b, a.feature AS feature_a, b.feature AS feature_b,
    if(min(a.spread) > 0 AND min(b.spread) > 0, round(corr(a.x, b.x), 9), NULL) AS correlation
FROM train a JOIN train b ON a.impression_id = b.impression_id AND a.slot > b.slot
GROUP BY 1, 2, 3, 4
"""


def _build_mutual_information_query(level_column: str, prefix: str) -> str:
    return f"""
    SELECT feature, count(DISTINCT [level]) AS {prefix}_levels,
        round(sum(n / total * ln(n * total / (of_level * of_label))), 12) AS {prefix}_information
    FROM (SELECT *, sum(n) OVER (PARTITION BY feature) AS total,
            sum(n) OVER (PARTITION BY feature, level) AS of_level,
            sum(n) OVER (PARTITION BY feature, label) AS of_label
          FROM (SELECT feature, {level_column} AS level, label, count(*) AS n FROM bucketed
                WHERE split = 'train' AND label IN (0, 1) GROUP BY ALL))
    GROUP BY feature
    """


BUCKETING_INFORMATION_LOSS = f"""
WITH {ENCODED_LOG}
SELECT feature, raw_levels, bucketed_levels, raw_information, bucketed_information
FROM ({_build_mutual_information_query("v", "raw")}) JOIN ({_build_mutual_information_query("bucket", "bucketed")}) USING (feature)
"""

CLICK_HISTORY = f"""
WITH dated AS (SELECT *, shown_at::DATE AS day FROM impressions),
tokens AS (SELECT impression_id, label, day, {TOKEN_CELLS} FROM dated),
daily AS (
    SELECT ordinal, v, day, count(*) AS n, sum(label) AS k FROM tokens
    WHERE label IN (0, 1) GROUP BY ALL),
priors AS (
    SELECT impression_id, coalesce(
        (SELECT avg(label) FROM dated WHERE label IN (0, 1) AND day < own.day), 0.25) AS prior
    FROM dated own),
earlier AS (
    SELECT impression_id, label, own.ordinal, coalesce(sum(n), 0) AS n, coalesce(sum(k), 0) AS k
    FROM tokens own LEFT JOIN daily
        ON daily.ordinal = own.ordinal AND daily.v IS NOT DISTINCT FROM own.v
            AND daily.day < own.day
    GROUP BY ALL)
SELECT impression_id, label, prior, list(n::BIGINT ORDER BY ordinal) AS seen,
    list((k + 20 * prior) / (n + 20) ORDER BY ordinal) AS rates
FROM earlier JOIN priors USING (impression_id) GROUP BY impression_id, label, prior
"""
