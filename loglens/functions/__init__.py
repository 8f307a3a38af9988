"""Column expressions shared by all operators."""

from loglens.functions.parsing import (
    body_col,
    level_col,
    logger_col,
    message_col,
    strip_trailing_cr,
    time_text_col,
    tod_ms_col,
    utf16_length,
)
from loglens.functions.timeofday import (
    DAY_MS,
    fold_noon_col,
    format_hms,
    parse_time_of_day,
)

__all__ = [
    "DAY_MS",
    "body_col",
    "fold_noon_col",
    "format_hms",
    "level_col",
    "logger_col",
    "message_col",
    "parse_time_of_day",
    "strip_trailing_cr",
    "time_text_col",
    "tod_ms_col",
    "utf16_length",
]
