"""DuckDB reference query for :mod:`clickstat.plans.signed`."""

from clickstat.plans.common_sql import softplus
from clickstat.roles import SIGNED_EXAMPLES

_STANDARDISED = ", ".join(
    f"coalesce(({c} - avg({c}) OVER ()) / nullif(stddev_pop({c}) OVER (), 0), 0) AS x_{c}"
    for c in SIGNED_EXAMPLES.numeric
)
_MARGIN = " + ".join(
    f"{x} * coalesce((SELECT weight FROM start_weights WHERE slot = {slot}), 0)"
    for slot, x in enumerate(["1", *(f"x_{name}" for name in SIGNED_EXAMPLES.numeric)])
)

SIGNED_PREDICTIONS = f"""
SELECT * EXCLUDE (label), if(margin > 0, 1, -1) AS prediction, {softplus("-label * margin")} AS loss
FROM (SELECT *, {_MARGIN} AS margin
      FROM (SELECT example_id, label, {_STANDARDISED} FROM signed_examples))
"""
