"""Reporting windows and the month calendar.

A report covers ``from_date`` to ``to_date``. Billing facts cover ``from_date``
to the last day of ``to_date``'s month; readings and status use whole calendar
months from ``from_date``'s month to ``to_date``'s month.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FROM = dt.date(2022, 7, 1)
DEFAULT_TO = dt.date(2023, 6, 30)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def _next_month(d: dt.date) -> dt.date:
    return (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


@dataclass(frozen=True)
class Window:
    """A validated reporting window; ``from_date < to_date`` always holds."""

    from_date: dt.date
    to_date: dt.date

    @classmethod
    def of(cls, from_date=None, to_date=None) -> "Window":
        f = _as_date(from_date if from_date is not None else DEFAULT_FROM)
        t = _as_date(to_date if to_date is not None else DEFAULT_TO)
        if f >= t:
            raise ValueError(f"from date {f} must be earlier than to date {t}")
        return cls(f, t)

    @property
    def first_month(self) -> dt.date:
        return _month_start(self.from_date)

    @property
    def last_month(self) -> dt.date:
        return _month_start(self.to_date)

    @property
    def month_end(self) -> dt.date:
        """Last day of ``to_date``'s month."""
        return _next_month(self.to_date) - dt.timedelta(days=1)

    @property
    def reading_start(self) -> dt.datetime:
        """00:00 of the first day of ``from_date``'s month (inclusive)."""
        return dt.datetime.combine(self.first_month, dt.time())

    @property
    def reading_end(self) -> dt.datetime:
        """00:00 of the first day after ``to_date``'s month (exclusive)."""
        return dt.datetime.combine(_next_month(self.to_date), dt.time())

    def months(self) -> list[dt.date]:
        out, m = [], self.first_month
        while m <= self.last_month:
            out.append(m)
            m = _next_month(m)
        return out

    def compact(self) -> tuple[str, str]:
        """Dates as ``yyyyMMdd`` for report file names."""
        return self.from_date.strftime("%Y%m%d"), self.to_date.strftime("%Y%m%d")


def month_calendar(spark: SparkSession, window: Window) -> DataFrame:
    """One row per reporting month: ``month_start``, ``month_end`` (dates)."""
    return spark.range(1).select(
        F.explode(
            F.sequence(
                F.lit(window.first_month), F.lit(window.last_month), F.expr("INTERVAL 1 MONTH")
            )
        ).alias("month_start")
    ).withColumn("month_end", F.last_day("month_start"))
