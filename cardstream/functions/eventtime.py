"""Event time from the Year, Month, Day and Time text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 4-digit year, 1-2 digit month and day, two-digit 24-hour clock and minute.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"


def event_time(year: Column, month: Column, day: Column, time: Column) -> Column:
    """The transaction timestamp, or null when any part is missing or wrong.

    Impossible dates (29 February 2023, 31 April) give null, as do ``6:21``,
    ``24:00`` and empty text.  Read in the session zone, which is UTC.
    """
    date_text = F.concat(year, F.lit("-"), month, F.lit("-"), day)
    text = F.concat(date_text, F.lit(" "), time)
    valid = date_text.rlike(DATE_PATTERN) & time.rlike(TIME_PATTERN)
    return F.when(valid, F.try_to_timestamp(text, F.lit("yyyy-M-d HH:mm")))


def time_problem(year: Column, month: Column, day: Column, time: Column) -> Column:
    """Why the parts give no event time: missing_part, bad_time or bad_date."""
    return (F.when(year.isNull() | month.isNull() | day.isNull() | time.isNull(), "missing_part")
            .when(~time.rlike(TIME_PATTERN), "bad_time")
            .when(event_time(year, month, day, time).isNull(), "bad_date"))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Display date and time, and calendar parts (weekday 1 = Sunday)."""
    return {
        "transaction_date": F.date_format(ts, "dd/MM/yyyy"),
        "transaction_time": F.date_format(ts, "HH:mm:ss"),
        "transaction_year": F.year(ts),
        "transaction_month": F.month(ts),
        "transaction_day": F.dayofmonth(ts),
        "transaction_hour": F.hour(ts),
        "day_of_week": F.dayofweek(ts),
    }
