"""Column expressions shared by the loaders, stores and streams.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; nothing runs as a Python UDF.
"""

from tidewater.functions.encoding import crc32_partition, escape_tag, line_protocol_number
from tidewater.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    empty_as,
    is_decimal,
    is_integer,
    parse_local_utc,
    parse_with_offset,
    strict_decimal,
    strict_int,
    true_flag,
)
from tidewater.functions.timebuckets import (
    bucket_start,
    epoch_seconds,
    month_period,
    seconds_between,
    to_instant,
)

__all__ = [
    "DECIMAL_PATTERN", "INTEGER_PATTERN", "bucket_start", "crc32_partition", "empty_as",
    "epoch_seconds", "escape_tag", "is_decimal", "is_integer", "line_protocol_number",
    "month_period", "parse_local_utc", "parse_with_offset", "seconds_between", "strict_decimal",
    "strict_int", "to_instant", "true_flag",
]
