"""String expressions for manually entered cells and credentials."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_filled(column: str) -> Column:
    """Check whether a string is non-null and non-empty.

    The result is never null. Whitespace-only strings count as non-empty.
    """
    return F.col(column).isNotNull() & (F.col(column) != "")


def trim_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_strict_int(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer; null if invalid or out of range.

    A plain cast is too lenient: it also accepts whitespace-padded numbers.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def strict_concat(left: str, separator: str, right: str) -> Column:
    """Concatenate two columns with a separator; null if either is null, unlike ``concat_ws``."""
    return F.concat(left, F.lit(separator), right)
