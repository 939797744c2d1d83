"""Time helpers that give UTC results whatever the session time zone is.

They use timestamps without a zone or texts that name theirs, so that a clock change of the session zone never shifts a field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall clock of an instant, as a timestamp without a zone: its calendar fields are those in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(EPOCH))


def parse_utc(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; null when it is no such time."""
    return F.concat(text, F.lit("+00:00")).try_cast("timestamp")


def format_utc(ts: Column) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss`` text in UTC."""
    return F.substring(utc_wall_clock(ts).cast("string"), 1, 19)
