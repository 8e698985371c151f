"""Reusable DataFrame operators; they take column names, not the incident schema."""
from sirenflow.operators.dedupe import keep_latest
from sirenflow.operators.filters import conform, exclude_value, where_flags
from sirenflow.operators.lookup import lookup, prepare_lookup, shuffled, sized_broadcast, unique_codes

__all__ = [
    "conform",
    "exclude_value",
    "keep_latest",
    "lookup",
    "prepare_lookup",
    "shuffled",
    "sized_broadcast",
    "unique_codes",
    "where_flags",
]
