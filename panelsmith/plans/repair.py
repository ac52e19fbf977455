"""Derive raw's columns again from the payload text that each row keeps."""

from __future__ import annotations

import ast
import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .. import schemas
from ..sources import feed as feedsrc
from ..sources import tables

# Executors get the function below with the job, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The columns that a payload determines, in table order.
DERIVED = [name for name in schemas.RAW_COLUMNS if name not in ("fetched_at", "source_url", "raw_json")]


def _json_of_literal(text: str | None) -> str | None:
    """The JSON text of an object written as a Python dict literal; None if the
    text is anything else."""
    try:
        value = ast.literal_eval(text) if text else None
        return json.dumps(value, allow_nan=False) if isinstance(value, dict) else None
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None


@F.pandas_udf(StringType())
def _literals_as_json(texts: pd.Series) -> pd.Series:
    return texts.map(_json_of_literal)


def compare_with_payload(raw: DataFrame) -> DataFrame:
    """Raw rows with ``status`` ('unreadable', 'same' or 'changed'), the names of
    the ``changed_columns`` in table order, and the columns as derived from the
    payload as ``derived``.

    The payload is a JSON object or a Python dict literal, and counts as
    unreadable where a landed one would be rejected. Only texts that are no JSON
    object go through Python.
    """
    is_json = feedsrc.payload(F.col("raw_json")).isNotNull()
    other = _literals_as_json(F.when(~F.coalesce(is_json, F.lit(False)), F.col("raw_json")))
    attempts = raw.select(
        F.struct(*schemas.RAW_COLUMNS).alias("stored"), F.coalesce(other, "raw_json").alias("body"),
        F.lit(200).alias("http_status"), "fetched_at", "source_url",
    )
    rows = feedsrc.raw_rows(feedsrc.classify(attempts), "stored", "outcome")
    readable = F.col("outcome") == feedsrc.OK
    differing = F.filter(
        F.array(*[F.when(readable & ~F.col(name).eqNullSafe(F.col("stored")[name]), F.lit(name)) for name in DERIVED]),
        lambda name: name.isNotNull(),
    )
    rows = rows.select("stored.*", differing.alias("changed_columns"), readable.alias("_readable"), F.struct(*DERIVED).alias("derived"))
    status = F.when(~F.col("_readable"), "unreadable").when(F.size("changed_columns") > 0, "changed").otherwise("same")
    return rows.withColumn("status", status).drop("_readable")


def repair_raw(raw: DataFrame, target: str | tables.SwitchedTable) -> DataFrame:
    """Write raw with the columns of changed rows taken from their payloads to
    ``target``, and report every row: comic_id, fetched_at and source_url as
    stored, status and changed_columns.

    All rows stay: unreadable ones and equal ones as they are. A second run finds
    nothing changed. ``target`` is a ``SwitchedTable``, which may be the one that
    ``raw`` was read from, or another path: a run that stops early leaves the old
    rows as they were.
    """
    compared = compare_with_payload(raw).checkpoint()
    changed = F.col("status") == "changed"
    repaired = compared.select(
        *[F.when(changed, F.col("derived")[c]).otherwise(F.col(c)).alias(c) if c in DERIVED else c for c in schemas.RAW_COLUMNS]
    )
    tables.replace_table(repaired, target)
    return compared.select("comic_id", "fetched_at", "source_url", "status", "changed_columns")
