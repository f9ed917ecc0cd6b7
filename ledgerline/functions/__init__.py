"""Column expressions shared by the reports; all run inside Spark's generated code."""

from ledgerline.functions.dates import day_text, order_day, register_date_function
from ledgerline.functions.numbers import parse_number
from ledgerline.functions.text import field_at, legacy_field, literal_pattern, split_fields, tokens

__all__ = [
    "day_text",
    "order_day",
    "register_date_function",
    "parse_number",
    "field_at",
    "legacy_field",
    "literal_pattern",
    "split_fields",
    "tokens",
]
