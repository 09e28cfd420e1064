"""Week dates: the sales data keys weeks by ``dd/MM/yyyy`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import as_column

WEEK_TEXT_FORMAT = "dd/MM/yyyy"

# Two-digit day, two-digit month, four-digit year, ASCII digits, nothing else:
# '4/1/2019', ' 04/01/2019', '2019-01-04' and '-2016' are not week dates.
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _day(year: Column, month: Column, day: Column) -> Column:
    """The DATE of three numbers in digits, or NULL if there is no such day.

    Casting year-month-day text costs a fraction of reading a text by a format.
    """
    return F.concat_ws("-", year, month, day).try_cast("date")


def parse_week_date(text: str | Column) -> Column:
    """DATE from strict day-first text; NULL for other spellings and impossible days
    such as 31/02/2019."""
    t = as_column(text)
    return F.when(t.rlike(DAY_FIRST_PATTERN), _day(F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2)))


def format_week_date(d: str | Column) -> Column:
    """The ``dd/MM/yyyy`` text of a DATE."""
    return F.date_format(as_column(d), WEEK_TEXT_FORMAT)


def restored_week(text: str | Column) -> Column:
    """Week text as ``dd/MM/yyyy`` where another spelling of a Friday can be read from it.

    Read in turn as day/month/year, month/day/year and year-month-day; the first real
    Friday counts. Text without one stays as it is.
    """
    t = F.trim(as_column(text))
    slashed, dashed = t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    first, second, year = (F.split_part(t, F.lit("/"), F.lit(place)) for place in (1, 2, 3))
    readings = [F.when(slashed, _day(year, second, first)), F.when(slashed, _day(year, first, second)),
                F.when(dashed, _day(F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2)))]
    friday = F.coalesce(*[F.when(F.dayofweek(day) == 6, day) for day in readings])
    # Most texts are right as they are and need no other reading.
    right = F.when(F.dayofweek(parse_week_date(text)) == 6, as_column(text))
    return F.coalesce(right, format_week_date(friday), as_column(text))
