"""Column expressions used by the builders and reports."""

from starmart.functions.amounts import (
    MONEY,
    WIDE_MONEY,
    amount_is_readable,
    money,
    normalise_decimal_comma,
    parse_decimal_comma,
    whole_units,
)
from starmart.functions.calendar import (
    MONTH_NAMES,
    PeriodLabels,
    calendar_key,
    calendar_month,
    calendar_year,
    month_name,
    period_label,
)
from starmart.functions.codes import (
    CODE_LABEL_SEPARATOR,
    code_denotes_number,
    join_key_text,
    lost_leading_zeros,
    pad_code,
    split_code_label,
    split_hierarchy,
)
from starmart.functions.keys import hash_key

__all__ = [
    "CODE_LABEL_SEPARATOR",
    "MONEY",
    "MONTH_NAMES",
    "WIDE_MONEY",
    "PeriodLabels",
    "amount_is_readable",
    "calendar_key",
    "calendar_month",
    "calendar_year",
    "code_denotes_number",
    "hash_key",
    "join_key_text",
    "lost_leading_zeros",
    "money",
    "month_name",
    "normalise_decimal_comma",
    "pad_code",
    "parse_decimal_comma",
    "period_label",
    "split_code_label",
    "split_hierarchy",
    "whole_units",
]
