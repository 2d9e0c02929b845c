"""Text column expressions: tokenisers, token filters and header detection.

Character classes are spelled out (rather than ``\\s`` or ``\\W``) so that they mean the same
thing in every engine that runs the jobs' SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, CR, LF, vertical tab and form feed.
WHITESPACE_RUN = r"[ \t\r\n\x0B\f]+"
# Runs of anything other than ASCII letters, ASCII digits and underscore.
NONWORD_RUN = r"[^A-Za-z0-9_]+"
# Python's string.punctuation: the 32 ASCII punctuation characters.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# A corpus header line: '='s, one space, decimal digits, one space, '='s, then only trailing
# whitespace. Group 1 is the document id.
HEADER_LINE = r"^=+ ([0-9]+) =+[ \t\r\n\x0B\f]*$"

# Default stopwords for the term and trigram jobs: fifteen common English function words.
DEFAULT_STOPWORDS = ("the", "of", "and", "a", "to", "in", "is", "it", "that", "was", "for",
                     "on", "with", "as", "by")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_whitespace(text: Column | str) -> Column:
    """Tokens between runs of ASCII whitespace, without empty tokens."""
    parts = F.split(_col(text), WHITESPACE_RUN)
    return F.filter(parts, lambda t: t != F.lit(""))


def split_single_space(text: Column | str) -> Column:
    """Tokens between single spaces, keeping empty tokens ('' gives one empty token)."""
    return F.split(_col(text), " ", -1)


def split_nonword(text: Column | str) -> Column:
    """Tokens between runs of characters other than ASCII letters, digits and underscore,
    without empty tokens."""
    parts = F.split(_col(text), NONWORD_RUN)
    return F.filter(parts, lambda t: t != F.lit(""))


def is_all_digits(token: Column) -> Column:
    """True for a token made only of ASCII digits."""
    return token.rlike(r"^[0-9]+$")


def is_ascii_alpha(token: Column) -> Column:
    """True for a token made only of ASCII letters."""
    return token.rlike(r"^[A-Za-z]+$")


def is_punctuation_piece(token: Column) -> Column:
    """True when the token is a substring of the ASCII punctuation string (so '' and '('
    are, while '...' and 'word,' are not)."""
    return F.lit(ASCII_PUNCTUATION).contains(token)


def simple_lower(text: Column | str) -> Column:
    """Lower-case by simple (one-to-one) Unicode case mapping.

    Spark's ``lower`` applies full case mapping, which turns a dotted capital I into two
    characters and picks a final sigma by context; both are mapped one-to-one first.
    """
    return F.lower(F.translate(_col(text), "İΣ", "iσ"))


def header_id(line: Column | str) -> Column:
    """The document id of a header line such as ``=== 12 ===``, else NULL."""
    c = _col(line)
    return F.when(c.rlike(HEADER_LINE), F.regexp_extract(c, HEADER_LINE, 1))


def stopword_array(stopwords) -> Column:
    """The stopwords as a literal array column, for membership tests in array lambdas."""
    return F.array(*[F.lit(w) for w in sorted(set(stopwords))]) if stopwords else F.array().cast(
        "array<string>")
