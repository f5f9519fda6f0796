"""Column expressions shared by the parsers and operators."""

from eventloom.functions.text import (
    field, is_strict_int, split_fields, strict_int, strict_long, java_trim, to_double,
)
from eventloom.functions.timefmt import (
    epoch_millis_to_ts, floor_to, parse_datetime, utc_date,
)

__all__ = [
    "field", "is_strict_int", "split_fields", "strict_int", "strict_long", "java_trim",
    "to_double", "epoch_millis_to_ts", "floor_to", "parse_datetime", "utc_date",
]
