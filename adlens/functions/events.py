"""When an event happened."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def event_time(column: str = "requestdate") -> Column:
    """The column as a UTC timestamp when it is exactly ``yyyy-MM-dd HH:mm:ss``, else NULL."""
    text = F.col(column)
    strict = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" UTC")), F.lit(EVENT_TIME_FORMAT + " z"))
    return F.when(strict, parsed)
