"""Column expressions that turn scraped text into typed values.

Every parser is a native Spark expression, so it runs inside whole-stage
codegen. Each accepts a column that may already hold the target type, in
which case the value passes through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# Tokens accepted as boolean true and false after trimming and lower-casing.
TRUE_TOKENS = ["t", "true", "1", "yes", "y"]
FALSE_TOKENS = ["f", "false", "0", "no", "n"]

# Outer whitespace stripped from text: the 29 code points Python's
# str.isspace() accepts (ASCII controls 9-13 and 28-31, space, next line,
# no-break space, the Unicode space separators, line and paragraph separators).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_SIGNED_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+(\.0*)?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _as_text(col: Column) -> Column:
    return col.cast("string")


def strip_text(col: Column) -> Column:
    """Strip outer Unicode whitespace; an empty result becomes null.

    `btrim` with an explicit character set is a linear scan from both ends,
    unlike a regular expression anchored at the end of long comments.
    """
    stripped = F.btrim(_as_text(col), F.lit(WHITESPACE))
    return F.when(stripped != "", stripped)


def parse_price(col: Column, data_type: DataType | None = None) -> Column:
    """Keep digits, '.' and '-', then parse; anything unparsable is null.

    '$1,200.50' gives 1200.5, '(85)' gives 85.0, '10-20' and '' give null.
    Numeric input is only cast.
    """
    if isinstance(data_type, NumericType):
        return col.cast("double")
    kept = F.regexp_replace(_as_text(col), r"[^0-9.\-]", "")
    return F.when(kept.rlike(_DECIMAL), kept.try_cast("double"))


def parse_percentage(col: Column, data_type: DataType | None = None) -> Column:
    """'97%' gives 0.97, a bare number above 1 is divided by 100, '0.85' stays.

    No clamping: '150' gives 1.5. 'N/A' and other text give null.
    """
    if isinstance(data_type, NumericType):
        value = col.cast("double")
        return F.when(value > 1, value / 100).otherwise(value)
    text = strip_text(col)
    has_symbol = text.contains("%")
    bare = strip_text(F.replace(text, F.lit("%"), F.lit("")))
    value = F.when(bare.rlike(_SIGNED_DECIMAL), bare.try_cast("double"))
    return (
        F.when(has_symbol, value / 100)
        .when(value > 1, value / 100)
        .otherwise(value)
    )


def parse_boolean(col: Column, data_type: DataType | None = None) -> Column:
    """t/true/1/yes/y is true, f/false/0/no/n false, anything else null.

    A text that is a token as it stands is not stripped first.
    """
    plain, token = _as_text(col), F.lower(strip_text(col))
    return (
        F.when(plain.isin(TRUE_TOKENS), F.lit(True))
        .when(plain.isin(FALSE_TOKENS), F.lit(False))
        .when(token.isin(TRUE_TOKENS), F.lit(True))
        .when(token.isin(FALSE_TOKENS), F.lit(False))
    )


def parse_date(col: Column, data_type: DataType | None = None) -> Column:
    """An ISO yyyy-mm-dd text naming a real day becomes a date, else null.

    A text that is a date as it stands is not stripped first.
    """
    if data_type is not None and data_type.typeName() in ("date", "timestamp"):
        return col.cast("date")
    plain, text = _as_text(col), strip_text(col)
    return F.when(plain.rlike(_ISO_DATE), plain.try_cast("date")).when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_long(col: Column, data_type: DataType | None = None) -> Column:
    """Whole numbers, optionally written with a trailing '.0', become bigint.

    Strings go straight to long, never through a double, so 19-digit ids
    keep every digit. Fractions such as '3.5' give null.
    """
    if data_type is not None and data_type.typeName() in ("long", "integer", "short", "byte"):
        return col.cast("long")
    if isinstance(data_type, NumericType):
        value = col.cast("double")
        return F.when(value == F.floor(value), value.cast("long"))
    text = strip_text(col)
    whole = F.regexp_replace(text, r"\.0*$", "")
    return F.when(text.rlike(_INTEGER), whole.try_cast("long"))


def parse_double(col: Column, data_type: DataType | None = None) -> Column:
    """Numbers become double; text that is not a plain number gives null."""
    if isinstance(data_type, NumericType):
        return col.cast("double")
    text = strip_text(col)
    return F.when(text.rlike(_SIGNED_DECIMAL), text.try_cast("double"))


def parse_text(col: Column, data_type: DataType | None = None) -> Column:
    """Outer whitespace stripped, empty as null; inner text untouched."""
    if data_type is not None and not isinstance(data_type, StringType):
        return col
    return strip_text(col)
