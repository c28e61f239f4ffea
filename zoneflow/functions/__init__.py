"""Column-level helpers built from Spark's own functions."""

from zoneflow.functions.columns import (
    epoch_millis_to_timestamp,
    null_default,
    quote,
    strict_integer,
    timestamp_literal,
    utc_date_of_epoch_millis,
)
from zoneflow.functions.text import normalize_name

__all__ = [
    "epoch_millis_to_timestamp",
    "normalize_name",
    "null_default",
    "quote",
    "strict_integer",
    "timestamp_literal",
    "utc_date_of_epoch_millis",
]
