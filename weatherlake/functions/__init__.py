"""Column-level helpers shared by the operators."""

from weatherlake.functions.json_values import (
    as_double, day_start_utc, iso_instant, local_date,
)
from weatherlake.functions.keys import stable_id
