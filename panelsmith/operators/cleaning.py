"""Text cleaning of raw comic rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import ascii_letter_count, blank_to_null, trim_white_space
from ..schemas import TEXT_COLUMNS


def clean_text(df: DataFrame) -> DataFrame:
    """Trim the seven text columns; a blank becomes NULL in all of them but
    ``title``, where it stays the empty string."""
    cleaned = {"title": trim_white_space(F.col("title"))}
    for name in TEXT_COLUMNS:
        if name != "title":
            cleaned[name] = blank_to_null(trim_white_space(F.col(name)))
    return df.withColumns(cleaned)


def with_letter_count(df: DataFrame, title: str = "title") -> DataFrame:
    """Add ``title_letter_count``, the number of ASCII letters in the title."""
    return df.withColumn("title_letter_count", ascii_letter_count(F.col(title)))


# Reference SQL (DuckDB) over ``raw_comics``.

_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def trim_sql(column: str) -> str:
    """SQL that strips Unicode white space from both ends of ``column``."""
    return f"regexp_replace({column}, '^{_WS}+|{_WS}+$', '', 'g')"


def letter_count_sql(column: str) -> str:
    """SQL that counts the ASCII letters of ``column``."""
    return f"CAST(length(regexp_replace({column}, '[^A-Za-z]', '', 'g')) AS BIGINT)"


CLEAN_TEXT_SQL = f"""
SELECT comic_id, fetched_at,
  {trim_sql('title')} AS title,
  NULLIF({trim_sql('safe_title')}, '') AS safe_title,
  NULLIF({trim_sql('alt')}, '') AS alt,
  NULLIF({trim_sql('img_url')}, '') AS img_url,
  NULLIF({trim_sql('transcript')}, '') AS transcript,
  NULLIF({trim_sql('news')}, '') AS news,
  NULLIF({trim_sql('link')}, '') AS link
FROM raw_comics
"""

LETTER_COUNT_SQL = f"""
SELECT comic_id, fetched_at, title, {letter_count_sql('title')} AS title_letter_count
FROM raw_comics
"""
