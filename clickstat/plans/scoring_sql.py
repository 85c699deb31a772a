"""DuckDB reference queries for :mod:`clickstat.plans.scoring`."""

from clickstat.plans.common_sql import (
    CONFUSION,
    DEDUPLICATED_FEED,
    LATEST_LABELS,
    scores,
    softplus,
)
from clickstat.roles import CLICK_LOG

_LABELLED_CTE = f"""
labelled AS (
    SELECT scores.*, label, c1, round(margin, 9) AS grade,
        {softplus("(1 - 2 * label) * margin")} AS loss
    FROM scores JOIN impressions USING (impression_id) WHERE label IN (0, 1))
"""
_LIVE_MODEL_CTES = f"{scores('impressions', 'live')}, {_LABELLED_CTE}"
_ALL_MODELS_CTES = f"{scores('impressions')}, {_LABELLED_CTE}"

_CLICK_METRICS = """
    tp / nullif(tp + fp, 0) AS click_precision, tp / nullif(tp + fn, 0) AS click_recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
"""

SCORE_IMPRESSIONS = f"""
WITH {_LIVE_MODEL_CTES}
SELECT impression_id, s.margin, s.probability, s.prediction, loss,
    ['tn', 'fp', 'fn', 'tp'][2 * label + s.prediction + 1] AS outcome
FROM scores s LEFT JOIN labelled USING (impression_id)
"""

DAILY_FEED_SCORES = f"""
WITH {DEDUPLICATED_FEED}, {scores("feed", "wide")}
SELECT impression_id, shown_at::DATE AS shown_day, probability, prediction
FROM feed JOIN scores USING (impression_id)
"""

MODEL_COMPARISON = f"""
WITH {DEDUPLICATED_FEED}, {LATEST_LABELS}, {scores("feed")},
losses AS (
    SELECT model_name, impression_id, {softplus("(1 - 2 * verdict) * margin")} AS loss,
        coalesce('request ' || request_id, 'alone ' || impression_id) AS request
    FROM scores JOIN feed USING (impression_id) JOIN verdicts USING (impression_id)),
gains AS (
    SELECT losses.*, live.loss - losses.loss AS gain,
        avg(gain) OVER (PARTITION BY losses.model_name) AS mean_gain
    FROM losses JOIN (FROM losses WHERE model_name = 'live') live USING (impression_id)),
totals AS (
    SELECT model_name, mean_gain, count(*) AS n, sum(loss) AS loss, sum(gain - mean_gain) AS excess
    FROM gains GROUP BY model_name, mean_gain, request),
figures AS (
    SELECT model_name, sum(n)::BIGINT AS row_count, count(*) AS requests,
        sum(loss) / row_count AS mean_loss, mean_gain,
        sqrt(sum(excess ** 2) * requests / nullif(requests - 1, 0)) / row_count AS standard_error
    FROM totals GROUP BY model_name, mean_gain),
winner AS (
    FROM figures WHERE mean_gain > 1.96 * standard_error
    ORDER BY mean_gain DESC, model_name LIMIT 1)
SELECT *, model_name = coalesce((SELECT model_name FROM winner), 'live') AS is_chosen FROM figures
"""

MEAN_LOG_LOSS = f"""
WITH {_ALL_MODELS_CTES}
SELECT * EXCLUDE (r), if(r IN (0, 1), 0, -r * ln(r) - (1 - r) * ln(1 - r)) AS baseline_loss
FROM (SELECT model_name, count(*) AS row_count, sum(loss) AS total_loss, avg(loss) AS mean_loss,
        avg({softplus("-label * margin")}) AS mean_loss_as_published, avg(label) AS r
      FROM labelled GROUP BY model_name)
"""

CLASSIFICATION_METRICS = f"""
WITH {_ALL_MODELS_CTES}
SELECT *, (tp + tn) / (tp + fn + fp + tn) AS accuracy, {_CLICK_METRICS},
    (fp + tn) / (tp + fn + fp + tn) AS baseline_accuracy
FROM (SELECT model_name, {CONFUSION} FROM labelled GROUP BY model_name)
"""

CALIBRATION_TABLE = f"""
WITH {_ALL_MODELS_CTES}
SELECT model_name, least(20, floor(20 * probability) + 1)::INT AS bin, count(*) AS row_count,
    sum(label)::BIGINT AS click_rows, avg(probability) AS mean_probability, avg(label) AS click_rate
FROM labelled GROUP BY ALL
"""


def _build_ranking_query(group_column: str) -> str:
    return f"""
    SELECT *,
        sum(1 - label) OVER (PARTITION BY {group_column} ORDER BY grade)
            - sum(1 - label) OVER (PARTITION BY {group_column}, grade) / 2 AS beaten,
        avg(label) OVER (PARTITION BY {group_column} ORDER BY grade DESC) AS click_share
    FROM labelled
    """


_AUC = "avg(beaten) FILTER (label = 1) / nullif(sum(1 - label), 0) AS auc"

RANKING_QUALITY = f"""
WITH {_ALL_MODELS_CTES}
SELECT model_name, sum(label)::BIGINT AS click_rows, sum(1 - label)::BIGINT AS other_rows, {_AUC},
    avg(click_share) FILTER (label = 1) AS average_precision
FROM ({_build_ranking_query("model_name")}) GROUP BY model_name
"""

SEGMENT_METRICS = f"""
WITH {_LIVE_MODEL_CTES}
SELECT c1, count(*) AS row_count, sum(label)::BIGINT AS click_rows,
    sum(probability) AS expected_clicks, avg(loss) AS mean_loss, {_AUC}
FROM ({_build_ranking_query("c1")}) GROUP BY c1
"""

THRESHOLD_SWEEP = f"""
WITH {_LIVE_MODEL_CTES},
decisions AS (
    SELECT label, threshold_pct, (probability >= threshold_pct / 100)::INT AS prediction
    FROM (SELECT label, probability, unnest(range(1, 100))::INT AS threshold_pct FROM labelled)),
metrics AS (
    SELECT *, {_CLICK_METRICS}
    FROM (SELECT threshold_pct, {CONFUSION} FROM decisions GROUP BY threshold_pct))
SELECT *, row_number() OVER (ORDER BY f1 DESC NULLS LAST, threshold_pct) = 1 AS is_best FROM metrics
"""

LIFT_DECILES = f"""
WITH {_LIVE_MODEL_CTES},
placed AS (
    SELECT label,
        10 * (row_number() OVER (ORDER BY grade DESC, impression_id) - 1) // count(*) OVER () + 1
            AS decile
    FROM labelled)
SELECT decile::INT AS decile, count(*) AS row_count, sum(label)::BIGINT AS click_rows,
    avg(label) AS click_rate, avg(label) / (SELECT nullif(avg(label), 0) FROM labelled) AS lift,
    sum(sum(label)) OVER (ORDER BY decile) / nullif(sum(sum(label)) OVER (), 0) AS captured_share
FROM placed GROUP BY placed.decile
"""

FEATURE_ABLATION = f"""
WITH {_LIVE_MODEL_CTES},
changes AS (
    SELECT impression_id, feature, sum(null_effect - effect) AS d FROM effects GROUP BY ALL),
variants AS (
    SELECT *, margin + coalesce(d, 0) AS withheld
    FROM (SELECT *, unnest({list(CLICK_LOG.features)}) AS feature FROM labelled)
    LEFT JOIN changes USING (impression_id, feature))
SELECT feature, avg(loss) AS full_loss,
    avg({softplus("(1 - 2 * label) * withheld")}) AS withheld_loss,
    round(avg(abs(withheld - margin)), 9) AS mean_margin_change,
    count(*) FILTER ((1 / (1 + exp(-withheld)) >= 0.5)::INT <> prediction) AS flipped_rows
FROM variants GROUP BY feature
"""

BEST_AD_PER_REQUEST = f"""
WITH {DEDUPLICATED_FEED}, {scores("feed", "live")}
SELECT request_id, count(*) AS ads,
    first(impression_id ORDER BY round(margin, 9) DESC, impression_id) AS best_impression_id,
    first(probability ORDER BY round(margin, 9) DESC, impression_id) AS best_probability,
    avg(probability) AS mean_probability
FROM feed JOIN scores USING (impression_id) WHERE request_id IS NOT NULL GROUP BY request_id
"""
