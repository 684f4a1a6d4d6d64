"""Text functions built from Spark's own string expressions.

Everything here returns a Column and stays inside whole-stage code
generation, except ``nfkc_casefold_title`` which needs Unicode NFKC
normalisation that Spark SQL lacks; it runs as an Arrow-batched pandas UDF
and only on titles that contain non-ASCII characters.
"""

import unicodedata
import sys

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.types import StringType
from pyspark.sql import functions as F

from pyspark import cloudpickle

# Python code of this module runs inside executors; ship it with the task
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# White space as Python's str.isspace() defines it, written as a regular
# expression character class that Java and RE2 both accept.
WHITESPACE_CLASS = (
    r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# The two characters whose full lower-case mapping (used by the JVM) differs
# from the simple one-to-one mapping: dotted capital I and capital sigma.
_FULL_MAPPING_FROM = "İΣ"
_SIMPLE_MAPPING_TO = "iσ"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def simple_lower(c) -> Column:
    """Lower-case with the Unicode simple (one-to-one) case mapping."""
    return F.lower(F.translate(col_of(c), _FULL_MAPPING_FROM, _SIMPLE_MAPPING_TO))


def lower_title(c) -> Column:
    """``simple_lower`` for mostly ASCII text: only text with longer characters is translated."""
    ascii_only = F.octet_length(col_of(c)) == F.char_length(col_of(c))
    return F.lower(F.when(ascii_only, col_of(c)).otherwise(F.translate(col_of(c), _FULL_MAPPING_FROM, _SIMPLE_MAPPING_TO)))


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(
        col_of(c), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", ""
    )


def is_blank(c) -> Column:
    """True when a string is empty after stripping white space."""
    return col_of(c).rlike(rf"^{WHITESPACE_CLASS}*\z")


def space_tokens(c) -> Column:
    """Split lower-cased text at every single space, keeping empty tokens."""
    return F.split(simple_lower(c), " ", -1)


def is_plain_word(c) -> Column:
    """True when a token is wholly ASCII letters a-z or digits."""
    return col_of(c).rlike(r"^[a-z0-9]+\z")


def _simple_lower_py(text: str) -> str:
    return text.translate({0x130: "i", 0x3A3: "σ"}).lower()


def normalize_title_py(text):
    """Python twin of ``normalize_title`` for one string (None stays None)."""
    if text is None:
        return None
    t = _simple_lower_py(unicodedata.normalize("NFKC", text))
    return " ".join(t.split())


@F.pandas_udf(StringType())
def _nfkc_normalize_titles(titles: pd.Series) -> pd.Series:
    return titles.map(normalize_title_py)


def normalize_title_ascii(c) -> Column:
    """``normalize_title`` for ASCII text, in JVM expressions."""
    return F.trim(F.regexp_replace(F.lower(col_of(c)), rf"{WHITESPACE_CLASS}+", " "))


def is_ascii(c) -> Column:
    return col_of(c).rlike(r"^[\x00-\x7f]*\z")


def normalize_title_any(c) -> Column:
    """``normalize_title`` for any text, through the pandas UDF."""
    return _nfkc_normalize_titles(col_of(c))


def with_normalized_title(df, title_col: str, out_col: str):
    """``df`` plus ``out_col``: NFKC form, lower-cased, trimmed, white space collapsed.

    NFKC leaves ASCII unchanged, so ASCII titles (nearly all) are normalised
    with JVM expressions and only the other titles go through the pandas UDF;
    the two disjoint branches are unioned.
    """
    t = F.col(title_col)
    plain = df.where(is_ascii(t)).withColumn(out_col, normalize_title_ascii(t))
    other = df.where(~is_ascii(t)).withColumn(out_col, normalize_title_any(t))
    return plain.unionByName(other)
