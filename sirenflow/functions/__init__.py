"""Scalar expressions: cleaning, safe parsing, calendar parts, arithmetic."""

from sirenflow.functions.calendar import bucket, calendar_parts, day_of_week
from sirenflow.functions.numeric import elapsed_micros, elapsed_seconds, round_to, safe_ratio
from sirenflow.functions.parse import safe_int, safe_timestamp
from sirenflow.functions.text import SPACE_SEPARATORS, clean_text, is_blank

__all__ = [
    "SPACE_SEPARATORS",
    "bucket",
    "calendar_parts",
    "clean_text",
    "day_of_week",
    "elapsed_micros",
    "elapsed_seconds",
    "is_blank",
    "round_to",
    "safe_int",
    "safe_ratio",
    "safe_timestamp",
]
