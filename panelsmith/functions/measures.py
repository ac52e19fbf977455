"""The fact table's measures and the report's rounding rules.

Views and review scores are pseudo-random but stable: they depend only on the
comic id, through a salted FarmHash fingerprint, so every rebuild gives the
same numbers. The cost is a fixed price per ASCII letter of the title.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .fingerprint import fingerprint64

# Salts appended to the decimal id before hashing, and the bucket counts:
# views fall in 0..10000 and review scores in 1.00..10.00 (901 steps of 0.01).
VIEWS_SALT = "_views"
VIEWS_BUCKETS = 10001
REVIEW_SALT = "_review"
REVIEW_BUCKETS = 901

# Price of one ASCII letter of the title, in euros.
EUROS_PER_LETTER = 5


def salted_key(comic_id: Column, salt: str) -> Column:
    """Decimal text of the id followed by the salt; NULL id gives NULL."""
    return F.concat(comic_id.cast("string"), F.lit(salt))


def seeded_bucket(comic_id: Column, salt: str, buckets: int) -> Column:
    """|fingerprint mod buckets|, with the remainder taking the sign of the
    fingerprint (truncated division), so the result lies in 0..buckets-1."""
    return F.abs(fingerprint64(salted_key(comic_id, salt)) % F.lit(buckets).cast("bigint"))


def seeded_views(comic_id: Column) -> Column:
    """Stable view count in 0..10000."""
    return seeded_bucket(comic_id, VIEWS_SALT, VIEWS_BUCKETS).cast("bigint")


def seeded_review_score(comic_id: Column) -> Column:
    """Stable review score in 1.00..10.00, two decimals, as a double."""
    bucket = seeded_bucket(comic_id, REVIEW_SALT, REVIEW_BUCKETS)
    return ((bucket + F.lit(100)) / F.lit(100.0)).cast("double")


def letter_cost(letter_count: Column) -> Column:
    """Cost in euros of a title with that many letters; NULL stays NULL."""
    return (letter_count * F.lit(EUROS_PER_LETTER)).cast("bigint")


def views_per_euro(views: Column, cost_eur: Column) -> Column:
    """views / cost rounded to 2 decimals, halves away from zero; NULL when the
    cost is 0 or either side is NULL.

    Both sides are integers, so a true half lies at least 1/(200*cost) from any
    other double and Spark's decimal HALF_UP rounding of the quotient is exact.
    """
    return F.round(F.try_divide(views.cast("double"), cost_eur.cast("double")), 2)


def exact_sum(col: Column) -> Column:
    """Sum a measure exactly, as a decimal, so that means can be rounded
    without binary floating-point error. A double is taken at its shortest
    decimal form (3.99 stays 3.99)."""
    return F.sum(col.cast("decimal(38,6)"))


def exact_count(col: Column) -> Column:
    """Number of values that ``exact_sum`` adds: neither NULL nor NaN."""
    return F.count(F.nanvl(col.cast("double"), F.lit(None).cast("double")))


def rounded_ratio(total: Column, count: Column, places: int = 2) -> Column:
    """total / count rounded to ``places`` decimals with halves away from
    zero, as a double; NULL when count is 0 or total is NULL.

    The rounding is done in exact integer arithmetic on the decimal total:
    floor((2 * 10**places * |total| + count) / (2 * count)) with the sign of
    total, then scaled back.
    """
    scale = 10**places
    t = total.cast("decimal(38,6)")
    n = count.cast("decimal(38,0)")
    q = F.call_function("div", F.abs(t) * F.lit(2 * scale) + n, n * F.lit(2))
    return F.when(count > 0, (F.signum(t) * q / F.lit(float(scale))).cast("double"))


def rounded_total(total: Column, places: int = 2) -> Column:
    """A decimal total rounded to ``places`` decimals, halves away from zero,
    as a double."""
    return F.round(total.cast("decimal(38,6)"), places).cast("double")
