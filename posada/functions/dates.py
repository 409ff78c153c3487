"""Strict date handling for booking dates, which arrive as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A booking date is valid only when written exactly as ``yyyy-MM-dd``.
ISO_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_date(c) -> Column:
    """The date written in ``c`` if it is a real calendar date in ``yyyy-MM-dd``, else NULL.

    ``2023-02-30``, ``31/12/2024``, ``2024-5-01``, blanks and padded values give NULL
    rather than an error, so dirty rows never stop a job. The pattern fixes the
    layout; the cast then rejects impossible calendar dates.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def nights(arrival, departure) -> Column:
    """Signed number of nights between two text dates; NULL if either is invalid."""
    return F.datediff(valid_date(departure), valid_date(arrival))


def month_start(date_col) -> Column:
    """First day of the month of a date, as a date (years stay apart)."""
    return F.trunc(_col(date_col), "month")


def iso_weekday(date_col) -> Column:
    """ISO weekday, 1 for Monday to 7 for Sunday."""
    return F.weekday(_col(date_col)) + 1
