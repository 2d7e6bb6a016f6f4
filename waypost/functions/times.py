"""Date and time expressions that are independent of the session time zone.

The `moment` column is a Unix timestamp: whole seconds since 1970-01-01 00:00:00 UTC.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = (
    "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-2][0-9]:[0-5][0-9]:[0-5][0-9]"
)


def parse_utc_timestamp(text: str = "datetime") -> Column:
    """Parse a UTC string in exactly the format yyyy-MM-dd HH:mm:ss to epoch seconds. Return null for other input."""
    return F.expr(
        f"if(octet_length({text}) = 19 AND {text} RLIKE '{_TIMESTAMP_PATTERN}',"
        f" bigint(try_cast({text} AS timestamp_ntz) - {_EPOCH}), NULL)"
    )


def to_utc_date(epoch_seconds: str = "moment") -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.expr(f"date_from_unix_date(int(floor({epoch_seconds} / {DAY})))")


def to_local_timestamp(
    time_zone: str, common_time_zones: Sequence[str] = (), epoch_seconds: str = "moment"
) -> Column:
    """Shift epoch seconds by a time zone's offset, so that the result gives local time when interpreted as UTC.

    The time zone must be null or an ID that Spark recognises. Spark resolves a non-literal ID for
    every row, so each of the `common_time_zones` gets its own CASE branch with a literal.
    """
    shift_template = f"from_utc_timestamp(timestamp_seconds({epoch_seconds}), {{}})"
    branches = " ".join(
        f"WHEN {time_zone} = '{tz}' THEN {shift_template.format(repr(tz))}"
        for tz in common_time_zones
    )
    return F.expr(
        f"unix_seconds(CASE WHEN {time_zone} IS NULL THEN NULL {branches} ELSE {shift_template.format(time_zone)} END)"
    )


def to_utc_ntz(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a `timestamp_ntz` in UTC."""
    return F.expr(f"{_EPOCH} + {epoch_seconds} * INTERVAL '1' SECOND")


def month_start(date: str = "date") -> Column:
    """Truncate a date to the first day of its month, aliased as `month`."""
    return F.expr(f"trunc({date}, 'month') AS month")


def week_start(date: str = "date") -> Column:
    """Truncate a date to the Monday on or before it, aliased as `week`."""
    return F.expr(f"trunc({date}, 'week') AS week")
