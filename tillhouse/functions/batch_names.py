"""Format, validate and parse sales batch names.

A batch is named ``sales_YYYYMMDD_HHMMSS.json``, with the timestamp in UTC. It is either a single
file or, when written by a cluster, a directory of ``part-`` files.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    substring_index,
    try_to_timestamp,
    unix_seconds,
    when,
)

from tillhouse.functions.dates import as_utc

_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"(?:[0-9][0-9]{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_NON_LEAP_MONTH_DAY = (
    "(?!0229|0230|0[2469]31|1131)(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])"
)
_DATE = f"(?:(?!0000)[0-9]{{4}}{_NON_LEAP_MONTH_DAY}|{_LEAP_YEAR}0229)"
_BATCH_NAME_PATTERN = (
    rf"\Asales_{_DATE}_(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\.json\z"
)
_NAME_FORMAT = "'sales_'yyyyMMdd_HHmmss'.json'"


def format_batch_name(batch_time: datetime) -> str:
    """Return the batch name for the given timestamp."""
    return f"sales_{as_utc(batch_time):%Y%m%d_%H%M%S}.json"


def is_batch(key: Column) -> Column:
    """Check whether the key's basename is a batch name with a valid date and time."""
    basename = substring_index(key, "/", -1)
    # This runs on every raw line, and a filter re-evaluates the key for each reference to it,
    # so a single regex validates both the format and the calendar date.
    return coalesce(basename.rlike(_BATCH_NAME_PATTERN), lit(False))


def parse_batch_time(key: Column) -> Column:
    """Parse the timestamp from the key's basename, or return null if it is not a batch name."""
    name_with_zone = concat(substring_index(key, "/", -1), lit("Z"))
    return when(
        is_batch(key), try_to_timestamp(name_with_zone, lit(f"{_NAME_FORMAT}X"))
    )


def batch_epoch(key: Column) -> Column:
    """Return the result of `parse_batch_time` in Unix epoch seconds."""
    return unix_seconds(parse_batch_time(key))
