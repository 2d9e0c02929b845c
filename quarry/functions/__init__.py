"""Column expressions shared by the jobs. All run inside the JVM."""

from quarry.functions.dates import parse_strict_datetime
from quarry.functions.numbers import (is_prime, mean_half_up, parse_decimal, parse_truncated_int,
                                      ratio_half_up)
from quarry.functions.text import (ASCII_PUNCTUATION, DEFAULT_STOPWORDS, header_id,
                                   simple_lower, split_nonword, split_single_space,
                                   split_whitespace)

__all__ = [
    "ASCII_PUNCTUATION", "DEFAULT_STOPWORDS", "header_id", "is_prime", "mean_half_up",
    "parse_decimal", "parse_strict_datetime", "parse_truncated_int", "ratio_half_up",
    "simple_lower", "split_nonword", "split_single_space", "split_whitespace",
]
