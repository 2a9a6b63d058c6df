"""Text cleaning as column expressions.

Everything here stays inside the JVM (regular expressions, ``initcap``,
``lower``) except Unicode compatibility decomposition, which Spark has no
built-in for. That step is an Arrow-batched pandas UDF and is only ever applied
to *distinct* names that contain a non-ASCII character (see ``name_match_keys``).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters Python's str.isspace() accepts: ASCII white space, the information
# separators 0x1C-0x1F, NEL, no-break space, the Unicode space separators, the
# line and paragraph separators and the ideographic space.
UNICODE_SPACE_CLASS = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

_EDGE_SPACE = rf"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"
_NON_ASCII = r"[^\x{00}-\x{7f}]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (null stays null)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only, as SQL ``TRIM`` does."""
    return F.trim(col_of(c))


def title_case(c: str | Column) -> Column:
    """First letter of every run of letters upper-cased, the rest lower-cased.

    ``semi-remorque`` gives ``Semi-Remorque`` and ``3m co`` gives ``3M Co``;
    ``initcap`` alone would give ``Semi-remorque`` and ``3m Co``.
    """
    tokens = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(col_of(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(tokens, lambda t: F.initcap(t)), "")
    )


def has_non_ascii(c: str | Column) -> Column:
    return col_of(c).rlike(_NON_ASCII)


@F.pandas_udf(T.StringType())
def nfkd(names: pd.Series) -> pd.Series:
    """Unicode NFKD of each name (Arrow batch; nulls pass through)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKD", s))


def match_key_from_decomposed(c: str | Column) -> Column:
    """Finish a match key from an already decomposed name.

    Deletes non-ASCII characters, turns every character other than a letter,
    digit, underscore or white space into a space, collapses white space,
    lower-cases and strips.
    """
    ascii_only = F.regexp_replace(col_of(c), _NON_ASCII, "")
    no_punct = F.regexp_replace(ascii_only, r"[^A-Za-z0-9_\s\x{1c}-\x{1f}]", " ")
    collapsed = F.regexp_replace(no_punct, r"[\s\x{1c}-\x{1f}]+", " ")
    return F.trim(F.lower(collapsed))


def name_match_keys(names: DataFrame, name_col: str, key_col: str = "match_key") -> DataFrame:
    """Add the match key of each row's name; call it on distinct names.

    Only names with a non-ASCII character are sent to the NFKD UDF, which gets null for all others; so ``names`` is
    read once.
    """
    stripped = strip_unicode(name_col)
    decomposed = nfkd(F.when(has_non_ascii(name_col), stripped))
    return names.withColumn(key_col, match_key_from_decomposed(F.coalesce(decomposed, stripped)))


def lookup_name_key(c: str | Column) -> Column:
    """Shipment-side client match: lower-case and Unicode strip, null as ''."""
    return F.lower(strip_unicode(F.coalesce(col_of(c), F.lit(""))))


def parse_decimal_text(c: str | Column) -> Column:
    """Read text as a finite decimal number, surrounding white space ignored.

    Text that is not a number (``abc``, ``30d``, ``NaN``, ``inf``) and null give null.
    """
    text = strip_unicode(c)
    value = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text).try_cast("double")
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(None)).otherwise(value)
