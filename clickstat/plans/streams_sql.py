"""DuckDB batch reference queries for the final results of :mod:`clickstat.plans.streams`."""

from clickstat.plans.common_sql import (
    CONFUSION,
    DEDUPLICATED_FEED,
    NULL_CELL_COUNT,
    TOKEN_CELLS,
    LATEST_LABELS,
    scores,
    softplus,
)
from clickstat.plans.logs_sql import PARSED_LINES
from clickstat.roles import CLICK_LOG


def _null_count_expr(columns: tuple[str, ...]) -> str:
    return " + ".join(f"count(*) - count({name})" for name in columns)


LOADED_FILES = f"""
WITH {PARSED_LINES}
SELECT file_name, count(*) AS row_count, count(*) FILTER (label IN (0, 1)) AS labelled_rows,
    count(*) FILTER (label = 1) AS click_rows, {_null_count_expr(CLICK_LOG.numeric)} AS null_counters,
    {_null_count_expr(CLICK_LOG.categorical)} AS null_tokens
FROM parsed GROUP BY file_name
"""

LIVE_SCORES = f"""
WITH {DEDUPLICATED_FEED}, {scores("feed", "live")}
SELECT impression_id, request_id, probability, prediction
FROM feed JOIN scores USING (impression_id)
"""

HOURLY_CLICK_RATE = """
SELECT date_trunc('hour', shown_at) AS hour_start, count(*) AS row_count,
    count(*) FILTER (label IN (0, 1)) AS labelled_rows, count(*) FILTER (label = 1) AS click_rows,
    click_rows / nullif(labelled_rows, 0) AS click_rate
FROM impressions WHERE shown_at IS NOT NULL GROUP BY 1
"""

TOP_CATEGORIES = f"""
WITH {DEDUPLICATED_FEED}
SELECT feature,
    row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, v NULLS LAST)::INT AS place,
    v AS token, count(*) AS row_count
FROM (SELECT {TOKEN_CELLS} FROM feed) GROUP BY feature, v QUALIFY place <= 3
"""

FEED_HEALTH = f"""
WITH {DEDUPLICATED_FEED},
known AS (
    SELECT feature, token AS v FROM model_terms WHERE model_name = 'live' AND token <> 'rare'),
unknowns AS (
    SELECT impression_id, count(v) AS unknown_count
    FROM (SELECT impression_id, {TOKEN_CELLS} FROM feed) ANTI JOIN known USING (feature, v)
    GROUP BY impression_id),
copies AS (SELECT impression_id, count(*) AS delivered FROM impression_feed GROUP BY impression_id)
SELECT date_trunc('hour', received_at) AS hour_start, sum(delivered)::BIGINT AS deliveries,
    count(*) AS row_count,
    count(*) FILTER (received_at > shown_at + INTERVAL 3600 SECONDS) AS late_rows,
    count(*) FILTER (shown_at IS NULL) AS undated_rows,
    sum({NULL_CELL_COUNT})::BIGINT AS null_cells,
    sum(coalesce(unknown_count, 0))::BIGINT AS unknown_cells
FROM feed JOIN copies USING (impression_id) LEFT JOIN unknowns USING (impression_id) GROUP BY 1
"""

CLICK_ATTRIBUTION = f"""
WITH {DEDUPLICATED_FEED}, clicks AS (SELECT DISTINCT * FROM label_reports WHERE label = 1)
SELECT feed.impression_id, (count(report_id) > 0)::INT AS label, count(report_id) AS click_reports,
    min(reported_at) AS first_click_at
FROM feed LEFT JOIN clicks ON feed.impression_id = clicks.impression_id
    AND reported_at BETWEEN shown_at AND shown_at + INTERVAL 1 HOUR
WHERE shown_at IS NOT NULL GROUP BY feed.impression_id
"""

MODEL_MONITOR = f"""
WITH {DEDUPLICATED_FEED}, {LATEST_LABELS}, {scores("feed", "live")}
SELECT shown_at::DATE AS shown_day, count(*) FILTER (label IS NULL) AS pending_rows, {CONFUSION},
    avg({softplus("(1 - 2 * label) * margin")}) AS mean_loss
FROM feed JOIN scores USING (impression_id)
LEFT JOIN (SELECT impression_id, verdict AS label FROM verdicts) USING (impression_id)
WHERE shown_at IS NOT NULL GROUP BY 1
"""
