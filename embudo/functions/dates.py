"""Column expressions for close dates written as 'day/month/year hour:minute'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from embudo.functions.text import UNICODE_SPACE_CLASS

# Day and month of one or two digits, a four-digit year from 1 on, white space,
# then an hour to 23 and a minute to 59. Nothing else may surround it.
CLOSE_DATE_PATTERN = (
    "^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}" + UNICODE_SPACE_CLASS + "+([01]?[0-9]|2[0-3]):[0-5]?[0-9]\\z"
)


def parse_close_date(col: Column | str) -> Column:
    """The calendar date of 'd/m/yyyy H:M' text naming a real date and time;
    null for anything else (missing time, seconds, ISO order, 31/02 ...).

    A regex checks the shape and the time. The day, month and year are then cast
    as one ISO date, which rejects impossible days and costs far less than a
    date-time pattern. They are cut out between the two slashes, without an array
    of parts for each of them."""
    c = F.col(col) if isinstance(col, str) else col
    day, year = F.substring_index(c, "/", 1), F.substring_index(c, "/", -1)
    month = F.substring_index(F.substring_index(c, "/", 2), "/", -1)
    return F.when(c.rlike(CLOSE_DATE_PATTERN), F.concat_ws("-", F.substring(year, 1, 4), month, day).try_cast("date"))
