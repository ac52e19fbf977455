"""Lenient parsing of payload numbers and dates that never raises.

A value that does not parse becomes NULL, so a single bad payload marks its
own row as failed instead of stopping a whole distributed job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_white_space

# An optionally signed run of ASCII digits.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def integer_text_value(text: Column) -> Column:
    """Parse the text of a JSON integer, or of a string of ASCII digits with an
    optional sign and outer white space, as a bigint. Anything else, including
    out-of-range numbers, gives NULL."""
    stripped = trim_white_space(text)
    return F.when(stripped.rlike(_INTEGER_TEXT), stripped.try_cast("bigint"))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date year-month-day, or NULL when it is no calendar date
    (February 30, month 13, year 0 ...). Years run from 1 to 9999."""
    plausible = (
        year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    )
    return F.when(
        plausible,
        F.try_make_timestamp_ntz(
            year.cast("int"), month.cast("int"), day.cast("int"),
            F.lit(0), F.lit(0), F.lit(0),
        ).cast("date"),
    )
