"""Feed monitoring: outcome counts over time and unexpected payload keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources import feed as feedsrc
from . import ingest


def fetch_outcome_summary(feed: DataFrame) -> DataFrame:
    """Attempts per UTC day of fetched_at, kind ('head' for polls of the
    latest endpoint, else 'comic') and outcome; repeated landings count
    once."""
    c = feedsrc.attempt_outcomes(feed)
    # Calendar day in UTC, from epoch microseconds, whatever the session zone.
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_micros(F.col("fetched_at")) / F.lit(86_400_000_000.0)).cast("int")
    )
    kind = F.when(F.col("requested_id").isNull(), F.lit("head")).otherwise(F.lit("comic"))
    return (
        c.groupBy(utc_day.alias("fetch_date"), kind.alias("kind"), "outcome")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )


def unknown_payload_keys(feed: DataFrame) -> DataFrame:
    """Top-level keys outside the eleven known ones, in attempts with status
    200 whose body is one JSON object: ``key_name``, ``attempts`` (attempts
    whose body has it) and ``first_seen`` (earliest fetched_at)."""
    ok = feedsrc.parse_bodies(feed.where(F.col("http_status") == 200))
    well_formed = F.col("payload").isNotNull() & F.col("keys").isNotNull()
    known = F.array(*[F.lit(k) for k in feedsrc.PAYLOAD_KEYS])
    extra = ok.where(well_formed).select(
        "fetch_id",
        "fetched_at",
        F.explode(F.array_distinct(F.array_except(F.col("keys"), known))).alias("key_name"),
    )
    # Copies of an attempt carry the same keys; count each attempt once.
    return extra.dropDuplicates(["fetch_id", "key_name"]).groupBy("key_name").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("fetched_at").alias("first_seen")
    )


def quarantine_by_reason(quarantine: DataFrame) -> DataFrame:
    """Distinct quarantined attempts per outcome and kind of request ('head' or
    'comic'), from the table that the quarantine stream writes."""
    kind = F.when(F.col("requested_id").isNull(), F.lit("head")).otherwise(F.lit("comic"))
    attempts = quarantine.select("fetch_id", "outcome", kind.alias("kind")).distinct()
    return attempts.groupBy("outcome", "kind").agg(F.count("fetch_id").alias("attempts"))


# Reference SQL (DuckDB) over ``feed_fetches``.

def _monitoring_sql():
    from ..sources.feed import CLASSIFIED_ATTEMPTS_SQL, PAYLOAD_KEYS

    known = "[" + ", ".join(f"'{k}'" for k in PAYLOAD_KEYS) + "]"
    summary = f"""
WITH {CLASSIFIED_ATTEMPTS_SQL}
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000) AS INTEGER) AS DATE)
         AS fetch_date,
       CASE WHEN requested_id IS NULL THEN 'head' ELSE 'comic' END AS kind,
       outcome, count(*) AS attempts
FROM classified GROUP BY ALL
"""
    unknown = f"""
WITH {CLASSIFIED_ATTEMPTS_SQL},
extra AS (
  SELECT fetch_id, fetched_at, unnest(list_distinct(list_filter(keys, lambda k: NOT list_contains({known}, k))))
    AS key_name
  FROM classified WHERE is_object
)
SELECT key_name, count(*) AS attempts, min(fetched_at) AS first_seen FROM extra GROUP BY key_name
"""
    return summary, unknown


FETCH_OUTCOME_SUMMARY_SQL, UNKNOWN_PAYLOAD_KEYS_SQL = _monitoring_sql()


def persistent_failures(feed: DataFrame) -> DataFrame:
    """Requested comic ids with at least one landed attempt and none valid:
    ``comic_id``, ``attempts``, ``first_fetched_at``, ``last_fetched_at`` and
    ``last_outcome`` (of the latest attempt: greatest fetched_at, then
    fetch_id). Attempts are reduced per id map-side, so an id retried very
    often costs one partial row per task."""
    outcomes = feedsrc.attempt_outcomes(feed.where(F.col("requested_id").isNotNull()))
    per_id = outcomes.groupBy("requested_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == feedsrc.OK).alias("valid"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("outcome", F.struct("fetched_at", "fetch_id")).alias("last_outcome"),
    )
    return per_id.where(F.col("valid") == 0).select(
        F.col("requested_id").alias("comic_id"), "attempts", "first_fetched_at",
        "last_fetched_at", "last_outcome",
    )


# An attempt counts as landing late when it reaches storage more than this
# many seconds after it was sent.
LATE_AFTER_SECONDS = 3600


def landing_delay_summary(feed: DataFrame) -> DataFrame:
    """Per UTC day of landed_at: ``attempts`` (distinct fetch_id),
    ``late_attempts`` (landed more than an hour after the fetch) and
    ``max_delay_seconds``."""
    attempts = feedsrc.distinct_attempts(feed.select("fetch_id", "fetched_at", "landed_at"))
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)
    landed_day = F.date_from_unix_date(
        F.floor(F.unix_micros(F.col("landed_at")) / F.lit(86_400_000_000.0)).cast("int")
    )
    return attempts.groupBy(landed_day.alias("landed_date")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(delay > F.lit(LATE_AFTER_SECONDS)).alias("late_attempts"),
        F.max(delay).alias("max_delay_seconds"),
    )


def _more_monitoring_sql():
    from ..sources.feed import CLASSIFIED_ATTEMPTS_SQL

    failures = f"""
WITH {CLASSIFIED_ATTEMPTS_SQL}
SELECT requested_id AS comic_id, count(*) AS attempts, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at, arg_max(outcome, (fetched_at, fetch_id)) AS last_outcome
FROM classified WHERE requested_id IS NOT NULL
GROUP BY requested_id HAVING count(*) FILTER (WHERE outcome = 'ok') = 0
"""
    delays = f"""
WITH a AS (SELECT DISTINCT ON (fetch_id) fetch_id, fetched_at, landed_at FROM feed_fetches),
d AS (SELECT *, (epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0 AS delay FROM a)
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(landed_at) / 86400000000) AS INTEGER) AS DATE)
         AS landed_date,
       count(*) AS attempts, count(*) FILTER (WHERE delay > {LATE_AFTER_SECONDS}) AS late_attempts,
       max(delay) AS max_delay_seconds
FROM d GROUP BY ALL
"""
    return failures, delays


PERSISTENT_FAILURES_SQL, LANDING_DELAY_SUMMARY_SQL = _more_monitoring_sql()


def retry_outcomes(feed: DataFrame) -> DataFrame:
    """How the first, second and each further try for a comic ends:
    ``attempts``, ``succeeded``, ``given_up`` (failed without a later attempt)
    and ``avg_wait_hours`` since the try before.

    Tries are counted from an id's first attempt, and again after each valid
    one. Windows run over outcome rows without bodies and keep only running
    counts in memory."""
    order = ["fetched_at", "fetch_id"]
    tries = feedsrc.attempt_outcomes(feed.where(F.col("requested_id").isNotNull())).select(
        "requested_id", *order, (F.col("outcome") == feedsrc.OK).alias("valid")
    )
    per_id = Window.partitionBy("requested_id").orderBy(*order)
    earlier = per_id.rowsBetween(Window.unboundedPreceding, -1)
    tries = tries.withColumns(
        {
            "successes": F.coalesce(F.sum(F.col("valid").cast("int")).over(earlier), F.lit(0)),
            "wait": F.unix_micros("fetched_at") - F.unix_micros(F.lag("fetched_at").over(per_id)),
            "last": F.lead("fetch_id").over(per_id).isNull(),
        }
    )
    since_success = Window.partitionBy("requested_id", "successes").orderBy(*order)
    tries = tries.withColumn("try_number", F.row_number().over(since_success).cast("bigint"))
    return tries.groupBy("try_number").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("valid").alias("succeeded"),
        F.count_if(~F.col("valid") & F.col("last")).alias("given_up"),
        (F.sum(F.when(F.col("try_number") > 1, F.col("wait"))) / F.count_if(F.col("try_number") > 1) / F.lit(3.6e9)).alias("avg_wait_hours"),
    )


def missing_from_reports(feed: DataFrame, raw: DataFrame, dim: DataFrame, fact: DataFrame, head: int) -> DataFrame:
    """Every id from 1 to ``head`` that the joined reports lack, with the first
    ``missing_step`` ('fact', 'dimension', 'load' or 'fetch') and the outcome of
    its latest attempt (``last_outcome``, 'not_fetched' without one).

    Each step looks only at the ids that the step before left open, so bodies
    are parsed for attempts but joined for few ids."""
    reported = dim.select("comic_id").join(fact.select("comic_id").distinct(), "comic_id", "left_semi")
    missing = ingest.missing_ids(reported, head)
    status = ingest.fetch_status(missing, feed.where(F.col("requested_id").between(1, head)))
    found = status.select(F.col("wanted_id").alias("comic_id"), F.when(F.col("fetched"), F.col("outcome")).otherwise(ingest.NOT_FETCHED).alias("last_outcome"))
    landed = feedsrc.valid_comic_attempts(feed).select(F.col("num").alias("comic_id"))
    step = F.lit("fetch")
    for name, source in (("load", landed), ("dimension", raw), ("fact", dim)):
        held = source.select("comic_id").where(F.col("comic_id").between(1, head)).distinct()
        found = found.join(held.withColumn(f"_{name}", F.lit(True)), "comic_id", "left")
        step = F.when(F.col(f"_{name}"), name).otherwise(step)
    return found.select("comic_id", step.alias("missing_step"), "last_outcome")


def _tracing_sql():
    from ..sources.feed import CLASSIFIED_ATTEMPTS_SQL, FEED_HEAD_SQL

    retries = f"""
WITH {CLASSIFIED_ATTEMPTS_SQL},
t AS (
  SELECT requested_id, fetched_at, fetch_id, outcome = 'ok' AS valid,
    coalesce(sum((outcome = 'ok')::INT) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS successes,
    epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w) AS wait, lead(fetch_id) OVER w IS NULL AS last
  FROM classified WHERE requested_id IS NOT NULL
  WINDOW w AS (PARTITION BY requested_id ORDER BY fetched_at, fetch_id)
), n AS (
  SELECT *, row_number() OVER (PARTITION BY requested_id, successes ORDER BY fetched_at, fetch_id) AS try_number FROM t
)
SELECT try_number, count(*) AS attempts, count(*) FILTER (WHERE valid) AS succeeded,
  count(*) FILTER (WHERE NOT valid AND last) AS given_up,
  avg(wait) FILTER (WHERE try_number > 1) / 3.6e9 AS avg_wait_hours
FROM n GROUP BY try_number
"""
    missing = f"""
WITH {CLASSIFIED_ATTEMPTS_SQL}, head AS ({FEED_HEAD_SQL}),
ids AS (SELECT CAST(i AS BIGINT) AS comic_id FROM head, range(1, head.latest_api_comic_id + 1) r(i)),
latest AS (
  SELECT requested_id, arg_max(outcome, (fetched_at, fetch_id)) AS outcome
  FROM classified WHERE requested_id IS NOT NULL GROUP BY requested_id
)
SELECT comic_id,
  CASE WHEN comic_id IN (SELECT d.comic_id FROM comic_dim d WHERE d.comic_id IS NOT NULL) THEN 'fact'
       WHEN comic_id IN (SELECT r.comic_id FROM raw_comics r WHERE r.comic_id IS NOT NULL) THEN 'dimension'
       WHEN comic_id IN (SELECT num_v FROM classified WHERE outcome = 'ok' AND requested_id IS NOT NULL) THEN 'load'
       ELSE 'fetch' END AS missing_step,
  coalesce(latest.outcome, 'not_fetched') AS last_outcome
FROM ids LEFT JOIN latest ON requested_id = comic_id
WHERE NOT (comic_id IN (SELECT d.comic_id FROM comic_dim d WHERE d.comic_id IS NOT NULL)
       AND comic_id IN (SELECT f.comic_id FROM comic_metrics f WHERE f.comic_id IS NOT NULL))
"""
    return retries, missing


RETRY_OUTCOMES_SQL, MISSING_FROM_REPORTS_SQL = _tracing_sql()
