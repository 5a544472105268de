"""Date parsing. Feeds send dates as ``yyyy-MM-dd`` text; anything else becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def parse_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text to DATE, NULL when it does not parse (never an error)."""
    return F.try_to_date(F.col(text) if isinstance(text, str) else text, DATE_FORMAT)


def month_start(date: Column | str) -> Column:
    """First day of the month of a DATE (NULL stays NULL)."""
    c = F.col(date) if isinstance(date, str) else date
    return F.trunc(c, "month")
