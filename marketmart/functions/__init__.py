"""Column expressions shared by the star builders and the indicators.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from marketmart.functions.parse import (
    TIME_PATTERN,
    money,
    plain_decimal,
    parse_timestamp,
    whole_number,
    zip_prefix,
    is_plain_decimal,
    is_valid_timestamp,
    is_whole_number,
    is_zip_prefix,
)
from marketmart.functions.calendar import (
    date_key,
    day_name,
    days_between,
    days_late,
    hours_between,
    lateness_bucket,
    month_name,
    month_start,
    time_key,
    time_of_day,
    weekday,
    LATENESS_BUCKETS,
)
from marketmart.functions.text import is_blank, word_tokens

__all__ = [
    "TIME_PATTERN", "money", "plain_decimal", "parse_timestamp",
    "whole_number", "zip_prefix", "is_plain_decimal", "is_valid_timestamp",
    "is_whole_number", "is_zip_prefix", "date_key", "day_name", "days_between",
    "days_late", "hours_between", "lateness_bucket", "month_name", "month_start",
    "time_key", "time_of_day", "weekday", "LATENESS_BUCKETS", "is_blank", "word_tokens",
]
