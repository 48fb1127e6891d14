"""Scalar column functions.

Each returns a ``Column`` built from Spark's own functions, so it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tariff code is the leading run of ASCII letters and digits of a
# tariff-and-block string such as "R12_PK".
TARIFF_CODE_PATTERN = "^[a-zA-Z0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tariff_code(tariff_block: Column | str) -> Column:
    """Leading ``[a-zA-Z0-9]+`` run of a tariff block; null when there is none."""
    return F.regexp_substr(_col(tariff_block), F.lit(TARIFF_CODE_PATTERN))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or local timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "MM")


def wh_to_kwh(wh: Column | str) -> Column:
    """Exact conversion of a whole-Wh sum to kWh with three decimals."""
    return (_col(wh).cast("decimal(38,0)") / F.lit(1000)).cast("decimal(38,3)")


def finite_point(lon: Column | str, lat: Column | str) -> Column:
    """True when both coordinates are present and not NaN."""
    lo, la = _col(lon), _col(lat)
    return lo.isNotNull() & la.isNotNull() & ~F.isnan(lo) & ~F.isnan(la)


def format_date(c: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Render a date as text, ISO by default or ``yyyyMMdd`` for file names."""
    return F.date_format(_col(c), pattern)


def wall_time_epoch_micros(ts_ntz: Column | str) -> Column:
    """Microseconds since the epoch of a local wall time read as if it were UTC.

    Computed from the calendar fields, so the result does not depend on the
    session time zone.
    """
    c = _col(ts_ntz)
    day = F.unix_date(F.to_date(c)).cast("bigint")
    seconds_of_day = F.hour(c) * 3600 + F.minute(c) * 60
    # second() drops the fraction.
    micros_of_second = (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
    return day * 86_400_000_000 + seconds_of_day.cast("bigint") * 1_000_000 + micros_of_second
