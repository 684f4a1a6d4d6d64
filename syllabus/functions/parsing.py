"""Parsers for the raw text columns of the listings.

The accepted forms are deliberately narrow: a run of ASCII digits with an
optional fraction. Anything else becomes NULL rather than being guessed at,
so '4,5', '4.6 out of 5', 'n/a' and full-width digits never turn into numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WHITESPACE_CLASS, col_of, simple_lower

DECIMAL = r"([0-9]+(?:\.[0-9]+)?)"
INTEGER = r"([0-9]+)"


def _number(c, pattern: str, number_type: str) -> Column:
    """What the group of ``pattern`` matches, as a number; NULL without a match."""
    return F.regexp_extract(col_of(c), pattern, 1).try_cast(number_type)


def parse_rating(c) -> Column:
    """Rating text to a double: trimmed plain decimal, else NULL."""
    return _number(c, rf"^{WHITESPACE_CLASS}*{DECIMAL}{WHITESPACE_CLASS}*\z", "double")


def parse_duration_hours(c) -> Column:
    """Hours from texts such as '12.5 total hours'; NULL for other units."""
    return F.when(simple_lower(c).contains("hour"), _number(c, rf"^{DECIMAL} ", "double"))


def parse_duration_questions(c) -> Column:
    """Question count from texts such as '120 questions'; NULL otherwise."""
    return F.when(simple_lower(c).contains("question"), _number(c, rf"^{INTEGER} ", "int"))
