"""DuckDB reference queries for :mod:`clickstat.plans.profiling`."""

from clickstat.plans.common_sql import (
    COUNTER_CELLS,
    DEDUPLICATED_FEED,
    NULL_CELL_COUNT,
    NUMBER_CELLS,
    SPLIT_ROWS,
    TOKEN_CELLS,
    cells,
    build_column_profile_query,
)
from clickstat.roles import CLICK_LOG

LABEL_DISTRIBUTION = f"""
WITH {SPLIT_ROWS}
SELECT split, label, count(*) AS row_count,
    (sum(count(*)) OVER (PARTITION BY split))::BIGINT AS split_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY split) AS label_share
FROM split_rows GROUP BY split, label
"""

_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in CLICK_LOG.columns)

COMPLETE_CASE_SUMMARY = f"""
SELECT (SELECT count(*) FROM impressions) AS row_count, count(*) AS complete_rows,
    avg(label) AS label_mean, stddev_samp(label) AS label_stddev,
    min(label) AS label_min, max(label) AS label_max
FROM impressions WHERE {_IS_COMPLETE}
"""

COLUMN_PROFILE = build_column_profile_query("impressions")

NUMERIC_HISTOGRAMS = f"""
WITH present AS (FROM (SELECT {NUMBER_CELLS} FROM impressions) WHERE v IS NOT NULL),
ranges AS (SELECT feature, min(v)::BIGINT AS lo, max(v)::BIGINT AS hi FROM present GROUP BY ALL),
bins AS (SELECT *, unnest(generate_series(1, if(lo = hi, 1, 30)))::INT AS bin FROM ranges),
counts AS (
    SELECT feature, if(lo = hi, 1, least(30, 30 * (v - lo) // (hi - lo) + 1)) AS bin, count(*) AS n
    FROM present JOIN ranges USING (feature) GROUP BY ALL)
SELECT feature AS column_name, bins.bin, lo + (bin - 1) * (hi - lo) / 30 AS lower_edge,
    lo + bin * (hi - lo) / 30 AS upper_edge, coalesce(n, 0) AS row_count
FROM bins LEFT JOIN counts USING (feature, bin)
"""

CORRELATION_MATRIX = f"""
WITH present AS (FROM (SELECT impression_id, {NUMBER_CELLS} FROM impressions))
SELECT a.feature AS column_a, b.feature AS column_b, regr_count(a.v, b.v)::BIGINT AS pair_rows,
    if(regr_sxx(a.v, b.v) > 0 AND regr_syy(a.v, b.v) > 0, round(corr(a.v, b.v), 9), NULL)
        AS correlation
FROM present a JOIN present b ON a.impression_id = b.impression_id AND a.ordinal > b.ordinal
GROUP BY a.feature, b.feature
"""

TOP_NUMERIC_VALUES = f"""
SELECT feature,
    row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, v::VARCHAR NULLS LAST)::INT
        AS place,
    v AS counter_value, count(*) AS row_count
FROM (SELECT {cells(CLICK_LOG.numeric[:11])} FROM impressions)
GROUP BY feature, v QUALIFY place <= 20
"""

_GRID_COLUMNS = ", ".join(
    f"(SELECT list(n ORDER BY n DESC) FROM (SELECT count(*) AS n FROM impressions GROUP BY {name}))"
    f"[place] AS {name}"
    for name in CLICK_LOG.features
)

TOP_COUNTS_GRID = (
    f"SELECT place, {_GRID_COLUMNS} FROM (VALUES (1), (2), (3)) places(place)"
)

_QUANTILES = ", ".join(
    f"sorted[({q} * present + 99) // 100] AS p{q}" for q in (25, 50, 75, 99)
)

NUMERIC_SHAPE = f"""
WITH centred AS (
    SELECT *, v - avg(v) OVER (PARTITION BY feature) AS d
    FROM (SELECT {COUNTER_CELLS} FROM impressions))
SELECT feature, present, negatives, zeros, {_QUANTILES}, skew
FROM (SELECT feature, count(v) AS present, count(*) FILTER (v < 0) AS negatives,
        count(*) FILTER (v = 0) AS zeros, list(v ORDER BY v NULLS LAST) AS sorted,
        if(min(v) < max(v), avg(d * d * d) / pow(avg(d * d), 1.5), NULL) AS skew
      FROM centred GROUP BY feature)
"""

CATEGORY_CARDINALITY = f"""
WITH counts AS (
    SELECT feature, v, count(v) AS n FROM (SELECT {TOKEN_CELLS} FROM impressions) GROUP BY ALL),
ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY feature ORDER BY n DESC, v) - n AS covered,
        sum(n) OVER (PARTITION BY feature) AS total
    FROM counts)
SELECT feature, sum(n)::BIGINT AS present, count(v) AS distinct_tokens,
    count(*) FILTER (n = 1) AS singletons,
    count(*) FILTER (2 * covered < total) AS tokens_for_half,
    count(*) FILTER (10 * covered < 9 * total) AS tokens_for_90
FROM ranked GROUP BY feature
"""

VOCABULARY_COVERAGE = f"""
WITH {SPLIT_ROWS},
counts AS (
    SELECT feature, v, count(*) FILTER (split = 'train') AS train,
        count(*) FILTER (split = 'test') AS test
    FROM (SELECT split, {TOKEN_CELLS} FROM split_rows) GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY train DESC, v NULLS LAST) AS place
    FROM counts),
marked AS (
    SELECT *, v IS NOT NULL AND train > 0 AND place <= keep_count AS kept
    FROM (SELECT *, unnest([3, 10, 100, 1000, 10000]) AS keep_count FROM ranked))
SELECT feature, keep_count, count(*) FILTER (kept) AS kept_tokens,
    sum(if(kept, train, 0)) / nullif(sum(train) FILTER (v IS NOT NULL), 0) AS train_coverage,
    sum(if(kept, test, 0)) / nullif(sum(test) FILTER (v IS NOT NULL), 0) AS test_coverage
FROM marked GROUP BY feature, keep_count
"""

CATEGORY_CLICK_RATES = f"""
SELECT feature, v AS token, count(*) AS row_count,
    count(*) FILTER (label IN (0, 1)) AS labelled_rows, count(*) FILTER (label = 1) AS click_rows,
    click_rows / nullif(labelled_rows, 0) AS click_rate,
    click_rate / (SELECT nullif(avg(label), 0) FROM impressions WHERE label IN (0, 1)) AS lift
FROM (SELECT label, {TOKEN_CELLS} FROM impressions) GROUP BY feature, v
"""

COUNTER_CLICK_RATES = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY v NULLS LAST) - 1 AS below,
        count(v) OVER (PARTITION BY feature) AS n
    FROM (SELECT label, {COUNTER_CELLS} FROM impressions WHERE label IN (0, 1)))
SELECT feature, if(v IS NULL, 0, 10 * below // n + 1)::INT AS band, min(v) AS min_value,
    max(v) AS max_value, count(*) AS row_count, sum(label)::BIGINT AS click_rows,
    avg(label) AS click_rate
FROM ranked GROUP BY ALL
"""

MISSING_VALUE_REPORT = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) - count({name}) AS missing,
        missing / count(*) AS missing_share,
        avg(label) FILTER (label IN (0, 1) AND {name} IS NULL) AS rate_when_missing,
        avg(label) FILTER (label IN (0, 1) AND {name} IS NOT NULL) AS rate_when_present
    FROM impressions
    """ for name in CLICK_LOG.features)

_NULL_PATTERN = " || ".join(
    f"if({name} IS NULL, '1', '0')" for name in CLICK_LOG.features
)

MISSING_PATTERNS = f"""
SELECT {_NULL_PATTERN} AS null_pattern, {NULL_CELL_COUNT} AS missing_features,
    count(*) AS row_count, count(*) / (SELECT count(*) FROM impressions) AS row_share,
    avg(label) FILTER (label IN (0, 1)) AS click_rate
FROM impressions GROUP BY 1, 2
"""

UNSEEN_CATEGORIES = f"""
WITH {DEDUPLICATED_FEED},
known AS (SELECT DISTINCT feature, v, true AS seen FROM (SELECT {TOKEN_CELLS} FROM impressions)),
marked AS (
    SELECT *, min(received_day) OVER (PARTITION BY feature, v) AS first_day
    FROM (SELECT received_at::DATE AS received_day, {TOKEN_CELLS} FROM feed)
    LEFT JOIN known USING (feature, v))
SELECT feature, received_day, count(v) AS cells, count(v) FILTER (seen IS NULL) AS unseen_cells,
    count(DISTINCT v) FILTER (seen IS NULL) AS unseen_tokens,
    count(DISTINCT v) FILTER (seen IS NULL AND received_day = first_day) AS first_time_tokens
FROM marked GROUP BY feature, received_day
"""


def _build_proportion_diff_query(columns: str) -> str:
    return f"""
    SELECT *, if(v IS NULL, 0, log) / nullif(sum(if(v IS NULL, 0, log)) OVER own, 0)
        - if(v IS NULL, 0, new) / nullif(sum(if(v IS NULL, 0, new)) OVER own, 0) AS gap
    FROM (SELECT feature, v, count(*) FILTER (in_log) AS log, count(*) FILTER (NOT in_log) AS new
          FROM (SELECT true AS in_log, {columns} FROM impressions
                UNION ALL SELECT false, {columns} FROM feed)
          GROUP BY feature, v)
    WINDOW own AS (PARTITION BY feature)
    """


FEATURE_DRIFT = f"""
WITH {DEDUPLICATED_FEED},
distances AS (
    SELECT feature, v IS NULL AS absent, log, new,
        abs(sum(gap) OVER (PARTITION BY feature ORDER BY v)) AS distance
    FROM ({_build_proportion_diff_query(COUNTER_CELLS)})
    UNION ALL
    SELECT feature, v IS NULL, log, new, sum(abs(gap)) OVER (PARTITION BY feature) / 2
    FROM ({_build_proportion_diff_query(TOKEN_CELLS)}))
SELECT feature, sum(if(absent, log, 0)) / nullif(sum(log), 0) AS log_missing_share,
    sum(if(absent, new, 0)) / nullif(sum(new), 0) AS feed_missing_share,
    round(max(distance), 9) AS distance
FROM distances GROUP BY feature
"""
