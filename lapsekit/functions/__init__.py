"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from lapsekit.functions.columns import (
    calendar_week,
    cos_hour,
    cos_month,
    crc32_text,
    event_hour,
    first_element,
    id_kind,
    parse_day,
    ratio_trend,
    round_half_up,
    share,
    valid_id,
)

__all__ = [
    "calendar_week", "cos_hour", "cos_month", "crc32_text", "event_hour",
    "first_element", "id_kind", "parse_day", "ratio_trend", "round_half_up",
    "share", "valid_id",
]
