"""Text cleaning as JVM-side column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode White_Space property: U+0009..U+000D,
# U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000. Trimming removes exactly these from both ends.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_white_space(col: Column) -> Column:
    """Strip leading and trailing Unicode white space; inner text is kept.

    Spark's plain ``trim`` removes only the ASCII space, so tabs, newlines,
    no-break and ideographic spaces would survive it.
    """
    return F.btrim(col, F.lit(WHITE_SPACE))


def blank_to_null(col: Column) -> Column:
    """Map the empty string to NULL."""
    return F.nullif(col, F.lit(""))


def ascii_letter_count(col: Column) -> Column:
    """Number of characters A-Z and a-z; NULL stays NULL.

    Accented and other non-ASCII letters, digits, marks and white space
    count zero.
    """
    return F.length(F.regexp_replace(col, "[^A-Za-z]", "")).cast("bigint")
