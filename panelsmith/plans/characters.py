"""Who speaks in the comics, read from their transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import exact_count, exact_sum, rounded_ratio, seeded_views
from ..functions.text import trim_white_space
from ..operators.dedup import latest_per_key

KEY = "comic_id"
# What marks a transcript line as a description, not speech.
_DESCRIPTIONS = ["[", "(", "{"]


def spoken_lines(comics: DataFrame) -> DataFrame:
    """``comics`` with a row per spoken transcript line and its ``character``.

    A line is spoken if it is no description and has a name before its first
    colon. Names are trimmed, with A-Z in lower case."""
    lines = comics.withColumn("_line", F.explode(F.split("transcript", "\n"))).drop("transcript")
    lines = lines.withColumn("_line", trim_white_space(F.col("_line")))
    described = F.substring("_line", 1, 1).isin(_DESCRIPTIONS)
    name = trim_white_space(F.substring_index("_line", ":", 1))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    spoken = lines.where(F.contains("_line", F.lit(":")) & ~described).withColumn("character", F.translate(name, upper, upper.lower()))
    return spoken.where("character <> ''").drop("_line")


def character_report(raw: DataFrame) -> DataFrame:
    """Per character of the latest transcripts: ``comics`` it speaks in, spoken
    ``lines``, ``partners`` (other characters that speak in one of these comics),
    first and last publication date and mean views of these comics.

    Lines are counted per comic before anything else is joined. Comics with the
    same cast are reduced to one before their characters are paired.
    """
    latest = latest_per_key(
        raw.select(KEY, "fetched_at", "published_date", "transcript"),
        KEY, [F.col("fetched_at").desc_nulls_last()], ["published_date", "transcript"],
    )
    roles = spoken_lines(latest).groupBy(KEY, "published_date", "character").agg(F.count(F.lit(1)).alias("lines"))
    casts = roles.groupBy(KEY).agg(F.array_sort(F.collect_set("character")).alias("cast")).select("cast").distinct()
    pairs = casts.select("cast", F.explode("cast").alias("character")).select("character", F.explode("cast").alias("partner")).distinct()
    partners = pairs.groupBy("character").agg((F.count("partner") - 1).alias("partners"))
    views = seeded_views(F.col(KEY))
    figures = roles.withColumn("views", views).groupBy("character").agg(
        F.count(F.lit(1)).alias("comics"),
        F.sum("lines").alias("lines"),
        F.min("published_date").alias("first_published"),
        F.max("published_date").alias("last_published"),
        rounded_ratio(exact_sum(F.col("views")), exact_count(F.col("views"))).alias("avg_views"),
    )
    return figures.join(partners, "character").select(
        "character", "comics", "lines", "partners", "first_published", "last_published", "avg_views"
    )
