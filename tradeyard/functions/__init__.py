"""Column-level functions: every one maps Columns to a Column and stays inside Spark's codegen."""

from tradeyard.functions.cleaning import (
    blank_to_null,
    cancel_date,
    contract_date,
    is_cancelled,
    parse_amount,
    parse_decimal,
    parse_int,
    previous_month_key,
    short_date,
    trim_spaces,
    utc_date,
    ymd_key,
)

__all__ = [
    "blank_to_null", "cancel_date", "contract_date", "is_cancelled", "parse_amount",
    "parse_decimal", "parse_int", "previous_month_key", "short_date", "trim_spaces", "utc_date", "ymd_key",
]
