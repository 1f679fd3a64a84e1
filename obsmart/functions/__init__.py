"""Column expressions used across the warehouse; each maps Columns to a Column."""

from obsmart.functions.calendar import calendar_attributes, epoch_micros
from obsmart.functions.daylight import is_daylight
from obsmart.functions.display import (
    compass_point,
    condition_group,
    heat_class,
    local_time,
    minute_text,
    one_decimal,
    plain_number,
    signed_one_decimal,
    variable_label,
    weather_label,
)
from obsmart.functions.scores import z_score

__all__ = [
    "calendar_attributes",
    "compass_point",
    "condition_group",
    "epoch_micros",
    "heat_class",
    "is_daylight",
    "local_time",
    "minute_text",
    "one_decimal",
    "plain_number",
    "signed_one_decimal",
    "variable_label",
    "weather_label",
    "z_score",
]
