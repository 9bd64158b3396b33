"""Column expressions shared by batch and streaming jobs.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation; only markup parsing calls Python.
"""

from cardstream.functions.eventtime import calendar_columns, event_time, time_problem
from cardstream.functions.values import (
    DEFAULT_RATE, clean_rate, is_error, parse_usd, transaction_type,
)

__all__ = [
    "DEFAULT_RATE", "calendar_columns", "clean_rate", "event_time", "is_error",
    "parse_usd", "time_problem", "transaction_type",
]
