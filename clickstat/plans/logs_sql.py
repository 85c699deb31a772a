"""DuckDB reference queries for :mod:`clickstat.plans.logs`."""

from clickstat.plans.common_sql import (
    CONFUSION,
    build_column_profile_query,
    scores,
    softplus,
    split_expr,
)
from clickstat.roles import CLICK_LOG


def _parse_integer_expr(position: int) -> str:
    field = f"fields[{position}]"
    return f"if(regexp_full_match({field}, ' *[+-]?[0-9]+ *'), TRY_CAST({field} AS INT), NULL)"


_TYPED_COLUMNS = ", ".join(
    (
        f"nullif(fields[{position}], '') AS {name}"
        if name in CLICK_LOG.categorical
        else f"{_parse_integer_expr(position)} AS {name}"
    )
    for position, name in enumerate(CLICK_LOG.columns, start=1)
)
_HAS_BAD_NUMBER = " OR ".join(
    f"(fields[{position}] <> '' AND {_parse_integer_expr(position)} IS NULL)"
    for position in range(2, 15)
)

PARSED_LINES = rf"""
parsed AS (
    SELECT file_name, line, {_TYPED_COLUMNS}
    FROM (SELECT *, string_split(line, chr(9)) AS fields
          FROM (SELECT file_name, unnest(regexp_split_to_array(line, '[\r\n]')) AS line
                FROM log_lines))
    WHERE NOT regexp_full_match(line, '[ \t]*'))
"""

LOAD_CLICK_LOG = f"WITH {PARSED_LINES} SELECT * EXCLUDE (file_name, line) FROM parsed"

LOG_VALIDATION = rf"""
WITH classified AS (
    SELECT file_name,
        CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
             WHEN len(fields) < 40 THEN 'too_short'
             WHEN len(fields) > 40 THEN 'too_long'
             WHEN coalesce({_parse_integer_expr(1)}, -1) NOT IN (0, 1) THEN 'bad_label'
             WHEN {_HAS_BAD_NUMBER} THEN 'bad_number'
             ELSE 'accepted' END AS kind
    FROM (SELECT *, string_split(line, chr(9)) AS fields FROM log_lines))
SELECT file_name, count(*) AS line_count,
    count(*) FILTER (kind = 'blank') AS blank,
    count(*) FILTER (kind = 'too_short') AS too_short,
    count(*) FILTER (kind = 'too_long') AS too_long,
    count(*) FILTER (kind = 'bad_label') AS bad_label,
    count(*) FILTER (kind = 'bad_number') AS bad_number,
    count(*) FILTER (kind = 'accepted') AS accepted
FROM classified GROUP BY file_name
"""

QUALITY_PER_FILE = f"""
WITH {PARSED_LINES},
lines AS MATERIALIZED (SELECT row_number() OVER () AS impression_id, * FROM parsed),
{scores("lines")}
SELECT *, (tp + tn) / nullif(tp + fn + fp + tn, 0) AS accuracy,
    tp / nullif(tp + fp, 0) AS click_precision, tp / nullif(tp + fn, 0) AS click_recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (SELECT model_name, file_name, count(*) AS row_count, sum(probability) AS expected_clicks,
        avg({softplus("(1 - 2.0 * label) * margin")}) FILTER (label IN (0, 1)) AS mean_loss,
        {CONFUSION}
      FROM scores JOIN lines USING (impression_id) GROUP BY model_name, file_name)
"""

TRAINING_LINE_PROFILE = f"""
WITH {PARSED_LINES}, train AS (SELECT * FROM parsed WHERE {split_expr("line")} = 'train')
{build_column_profile_query("train")}
"""
