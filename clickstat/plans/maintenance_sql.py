"""DuckDB reference queries for :mod:`clickstat.plans.maintenance`, using full recomputation."""

from clickstat.plans.common_sql import (
    COUNTER_CELLS,
    DEDUPLICATED_FEED,
    TOKEN_CELLS,
    LATEST_LABELS,
)

LABEL_UPSERT = f"""
WITH {DEDUPLICATED_FEED}, {LATEST_LABELS}
SELECT impression_id, shown_at, coalesce(verdict, label) AS label,
    if(coalesce(verdict, label) IS DISTINCT FROM impressions.label, 'updated', 'kept')
        AS merge_result
FROM impressions LEFT JOIN verdicts USING (impression_id)
UNION ALL
SELECT impression_id, shown_at, verdict, 'inserted'
FROM feed JOIN verdicts USING (impression_id) ANTI JOIN impressions USING (impression_id)
"""

CATEGORY_COUNTS = f"""
WITH {DEDUPLICATED_FEED}
SELECT feature, v AS token, count(*) AS row_count, count(feed_day) AS feed_rows,
    max(feed_day) AS last_feed_day
FROM (SELECT NULL::DATE AS feed_day, {TOKEN_CELLS} FROM impressions
      UNION ALL SELECT received_at::DATE, {TOKEN_CELLS} FROM feed)
GROUP BY feature, v
"""

RUNNING_NUMERIC_PROFILE = f"""
SELECT shown_day, feature, count(v) AS present, count(*) - count(v) AS missing, avg(v) AS mean,
    stddev_samp(v) AS sample_stddev, min(v) AS min_value, max(v) AS max_value
FROM (SELECT DISTINCT shown_at::DATE AS shown_day FROM impressions)
JOIN (SELECT shown_at::DATE AS row_day, {COUNTER_CELLS} FROM impressions) ON row_day <= shown_day
GROUP BY shown_day, feature
"""
