"""Column expressions shared by the operators. All are built-in Spark functions."""

from wattmap.functions.scalar import (
    finite_point,
    format_date,
    month_start,
    tariff_code,
    wall_time_epoch_micros,
    wh_to_kwh,
)

__all__ = [
    "finite_point",
    "format_date",
    "month_start",
    "tariff_code",
    "wall_time_epoch_micros",
    "wh_to_kwh",
]
