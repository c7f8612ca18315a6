"""Column expressions (no Python UDFs) used by the opportunity jobs."""

from embudo.functions.dates import parse_close_date
from embudo.functions.labels import band, growth_pct, growth_status, money_text, ratio
from embudo.functions.numbers import (
    amount_value,
    count_value,
    exact_sum,
    has_number_words,
    parse_number,
    words_to_number,
)
from embudo.functions.text import null_if_token, split_words, strip_unicode_space

__all__ = [
    "amount_value", "band", "count_value", "exact_sum", "growth_pct", "growth_status",
    "has_number_words", "money_text", "null_if_token", "parse_close_date",
    "parse_number", "ratio", "split_words", "strip_unicode_space", "words_to_number",
]
