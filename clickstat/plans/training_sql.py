"""DuckDB reference query for the only non-iterative result of :mod:`clickstat.plans.training`."""

from clickstat.plans.features_sql import ENCODED_LOG

DESCENT_STEP = f"""
WITH {ENCODED_LOG},
inputs AS (
    SELECT impression_id, label, slot::INT AS slot, x, coalesce(weight, 0) AS w
    FROM (SELECT impression_id, split, label, slot, x FROM scaled
          UNION ALL SELECT impression_id, split, label, 0, 1 FROM split_rows)
    LEFT JOIN start_weights USING (slot)
    WHERE split = 'train' AND label IN (0, 1)),
gradients AS (
    SELECT slot, w, avg((1 / (1 + exp(-margin)) - label) * x) AS gradient
    FROM (SELECT *, sum(w * x) OVER (PARTITION BY impression_id) AS margin FROM inputs)
    GROUP BY slot, w),
sums AS (
    SELECT *, if(slot = 0, 0, w) AS own, sum(own) OVER () AS total, sum(abs(own)) OVER () AS size
    FROM gradients)
SELECT unnest(['none', 'ridge', 'lasso']) AS penalty, slot, gradient,
    w - 0.1 * (gradient + unnest([0, 2 * 0.1 * own, 0.1 * sign(own)])) AS new_weight,
    w - 0.1 * (gradient + unnest([0, 2 * 0.1 * total, 0.1 * size])) AS new_weight_as_published
FROM sums
"""
