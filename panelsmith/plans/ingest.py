"""Loading the landed feed into the append-only raw table.

Two loaders share the same building blocks:

* the strict incremental load fetches every id above the loaded mark up to
  the feed head, and appends all of them in one write or nothing at all;
* the lenient backfill fills every id in 1..head that raw lacks, holes below
  the mark included, and reports the ids it has to skip.

The fetch of an id is its latest landed attempt. Only the mark and the head,
two numbers, reach the Spark driver; everything else stays distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators.dedup import latest_per_key
from ..sources import feed as feedsrc
from ..sources import tables

# Ids of one bitmap, as Spark's bitmap functions number them.
BITMAP_IDS = 32_768

NOT_FETCHED = "not_fetched"


class FeedHeadUnavailable(RuntimeError):
    """No poll of the latest-comic endpoint gave a usable id."""


def high_water_mark(raw: DataFrame) -> DataFrame:
    """``latest_loaded``: the largest comic_id in raw, 0 for an empty table."""
    return raw.agg(F.coalesce(F.max("comic_id"), F.lit(0)).cast("bigint").alias("latest_loaded"))


def loaded_mark(raw: DataFrame) -> int:
    return int(high_water_mark(raw).first()["latest_loaded"])


def latest_feed_id(feed: DataFrame, head_url: str = feedsrc.HEAD_URL) -> int:
    """The feed head as a number; raises ``FeedHeadUnavailable`` when no poll
    counts."""
    newest = feedsrc.newest_polled_id(feed, head_url).first()["latest_api_comic_id"]
    if newest is None:
        raise FeedHeadUnavailable("no successful poll of the latest-comic endpoint")
    return int(newest)


def id_range(spark: SparkSession, first: int, last: int) -> DataFrame:
    """``comic_id`` for every integer in first..last (empty when last < first)."""
    if last < first:
        return spark.createDataFrame([], "comic_id bigint")
    return spark.range(first, last + 1).select(F.col("id").alias("comic_id"))


def pending_ids(spark: SparkSession, mark: int, head: int) -> DataFrame:
    """Ids the strict load must fetch: mark < id <= head."""
    return id_range(spark, mark + 1, head)


def missing_ids(raw: DataFrame, head: int) -> DataFrame:
    """Every id in 1..head that equals no comic_id of raw.

    Loaded ids are bits of one bitmap per 32,768 ids. Bitmaps are combined where
    raw is read, so only they are shuffled: 4 KB for each range, however often
    its ids repeat. The missing ids are the bits that are not set.
    """
    spark = raw.sparkSession
    if head < 1:
        return spark.createDataFrame([], "comic_id bigint")
    loaded = (
        raw.select("comic_id")
        .where(F.col("comic_id").between(1, head))
        .groupBy(F.bitmap_bucket_number("comic_id").alias("range"))
        .agg(F.hex(F.bitmap_construct_agg(F.bitmap_bit_position("comic_id"))).alias("bits"))
    )
    ranges = spark.range(1, (head - 1) // BITMAP_IDS + 2).select(F.col("id").alias("range"))
    # Each hexadecimal digit stands for four ids, the lower four of a byte last.
    digits = F.split(F.coalesce("bits", F.lit("0" * (BITMAP_IDS // 4))), "")
    open_digits = ranges.join(loaded, "range", "left").select("range", F.posexplode(digits).alias("place", "digit")).where("digit <> 'F'")
    first = (F.col("range") - 1) * BITMAP_IDS + F.col("place").bitwiseXOR(F.lit(1)) * 4 + 1
    unset = F.filter(
        F.array(*[F.when(F.conv("digit", 16, 10).cast("int").bitwiseAND(F.lit(1 << bit)) == 0, first + bit) for bit in range(4)]),
        lambda comic_id: comic_id <= head,
    )
    return open_digits.select(F.explode(unset).alias("comic_id"))


def fetch_status(ids: DataFrame, feed: DataFrame) -> DataFrame:
    """Each id with its fetch, the latest attempt requesting it (greatest
    fetched_at, then fetch_id), classified. Ids never requested get
    ``fetched = false``.

    The feed is first narrowed to attempts for the wanted ids (a semi join,
    broadcast by adaptive execution when the id set turns out small), so the
    latest-attempt window and the JSON parsing see only those attempts.
    """
    wanted = feed.join(
        ids.select(F.col("comic_id").alias("requested_id")), "requested_id", "left_semi"
    )
    latest = feedsrc.latest_attempt_per_id(wanted)
    joined = ids.join(latest, ids["comic_id"] == latest["requested_id"], "left").select(
        ids["comic_id"].alias("wanted_id"), *[latest[c] for c in latest.columns]
    )
    return feedsrc.classify(joined).withColumn("fetched", F.col("fetch_id").isNotNull())


def loaded_under_other_ids(raw: DataFrame, attempts: DataFrame) -> DataFrame:
    """``source_url`` and ``fetched_at`` of the attempts that raw holds under
    another id than the one requested.

    Only raw rows from the time of ``attempts`` are read, and only the few whose
    URL names another id, or none, are shuffled."""
    low, high = attempts.agg(F.unix_micros(F.min("fetched_at")), F.unix_micros(F.max("fetched_at"))).first()
    span = [F.timestamp_micros(F.lit(end).cast("bigint")) for end in (low, high)]
    named = feedsrc.requested_id_of(F.col("source_url"))
    return (
        raw.select("comic_id", "source_url", "fetched_at")
        .where(F.col("fetched_at").between(*span) & ~named.eqNullSafe(F.col("comic_id")))
        .select("source_url", "fetched_at")
        .distinct()
    )


def not_yet_loaded(status: DataFrame, raw: DataFrame, attempts: DataFrame) -> DataFrame:
    """``status`` without the attempts that raw already holds.

    A payload can carry another id than the one requested. Its request then
    stays missing in raw, and would be loaded again by every run."""
    loaded = loaded_under_other_ids(raw, attempts)
    return status.join(loaded, ["source_url", "fetched_at"], "left_anti").select(*status.columns)


def _reject_reason():
    return F.when(~F.col("fetched"), F.lit(NOT_FETCHED)).otherwise(F.col("outcome"))


def _is_loadable():
    return F.col("fetched") & (F.col("outcome") == feedsrc.OK)


# ----------------------------------------------------------------------------
# Lenient backfill


def backfill_plan(raw: DataFrame, feed: DataFrame, head: int) -> DataFrame:
    """Fetch status of every missing id whose latest attempt raw does not
    hold."""
    attempts = feed.where(F.col("requested_id").between(1, head))
    return not_yet_loaded(fetch_status(missing_ids(raw, head), attempts), raw, attempts)


def backfill_rows(status: DataFrame) -> DataFrame:
    """Raw rows of the missing ids whose fetch is valid. comic_id is the
    payload's num; source_url names the request."""
    return feedsrc.raw_rows(status.where(_is_loadable()))


def backfill_rejects(status: DataFrame) -> DataFrame:
    """``(comic_id, error)`` for every missing id the backfill skips:
    'not_fetched', or the outcome of its latest attempt."""
    return status.where(~_is_loadable()).select(
        F.col("wanted_id").alias("comic_id"), _reject_reason().alias("error")
    )


REJECTS_SCHEMA = T.StructType(
    [T.StructField("comic_id", T.LongType()), T.StructField("error", T.StringType())]
)


@dataclass
class BackfillResult:
    latest_loaded_before_run: int
    latest_api_comic_id: int
    rows_loaded: int
    appended: DataFrame
    rejects: DataFrame

    def summary(self, spark: SparkSession) -> DataFrame:
        return load_summary_row(
            spark, self.latest_loaded_before_run, self.latest_api_comic_id, self.rows_loaded
        )


def load_summary_row(spark: SparkSession, mark: int, head: int, rows: int) -> DataFrame:
    return spark.createDataFrame(
        [(mark, head, rows)],
        "latest_loaded_before_run bigint, latest_api_comic_id bigint, rows_loaded bigint",
    )


def backfill_load(
    spark: SparkSession,
    raw_path: str,
    feed: DataFrame,
    rejects_path: str,
    head_url: str = feedsrc.HEAD_URL,
) -> BackfillResult:
    """Append every missing id whose latest fetch is valid to raw in one
    write, and write the skipped ids with their reasons as a table.

    Loaded ids are never fetched again, so a rerun on the extended raw table
    appends nothing.
    """
    raw = tables.raw_before_load(spark, raw_path)
    mark = loaded_mark(raw)
    head = latest_feed_id(feed, head_url)
    status = backfill_plan(raw, feed, head).checkpoint(eager=True)
    rows = backfill_rows(status)
    loaded = tables.append_rows(rows, raw_path)
    tables.replace_table(backfill_rejects(status), rejects_path)
    return BackfillResult(
        mark, head, loaded, rows, tables.read_table(spark, rejects_path, REJECTS_SCHEMA)
    )


# ----------------------------------------------------------------------------
# Strict incremental load

LOADED = "loaded"
FAILED = "failed"

LOAD_REPORT_SCHEMA = (
    "outcome string, failed_comic_id bigint, latest_loaded_before_run bigint, "
    "latest_api_comic_id bigint, rows_loaded bigint"
)


@dataclass
class IncrementalResult:
    outcome: str
    failed_comic_id: int | None
    latest_loaded_before_run: int
    latest_api_comic_id: int
    rows_loaded: int

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [
                (
                    self.outcome,
                    self.failed_comic_id,
                    self.latest_loaded_before_run,
                    self.latest_api_comic_id,
                    self.rows_loaded,
                )
            ],
            LOAD_REPORT_SCHEMA,
        )


def incremental_load(
    spark: SparkSession,
    raw_path: str,
    feed: DataFrame,
    head_url: str = feedsrc.HEAD_URL,
) -> IncrementalResult:
    """Strict load of the ids above the loaded mark, up to the feed head.

    The fetch status of all pending ids is evaluated once and stored with
    ``checkpoint()``; when any pending id has no fetch or an invalid one the
    run fails naming the smallest such id and writes nothing. Otherwise all
    pending rows are appended in one write. Ids below the mark, holes
    included, are never fetched again.
    """
    raw = tables.raw_before_load(spark, raw_path)
    mark = loaded_mark(raw)
    head = latest_feed_id(feed, head_url)
    if head <= mark:
        return IncrementalResult(LOADED, None, mark, head, 0)
    relevant = feed.where(F.col("requested_id").between(mark + 1, head))
    status = fetch_status(pending_ids(spark, mark, head), relevant)
    status = not_yet_loaded(status, raw, relevant).checkpoint(eager=True)
    first_bad = status.where(~_is_loadable()).agg(F.min("wanted_id").alias("id")).first()["id"]
    if first_bad is not None:
        return IncrementalResult(FAILED, int(first_bad), mark, head, 0)
    loaded = tables.append_rows(feedsrc.raw_rows(status), raw_path)
    return IncrementalResult(LOADED, None, mark, head, loaded)


# ----------------------------------------------------------------------------
# Plain append and upsert


def append_raw(spark: SparkSession, raw_path: str, batch: DataFrame) -> DataFrame:
    """Append one batch to raw in a single write; ``rows_appended``. Nothing
    is deduplicated against earlier rows, and an empty batch writes
    nothing."""
    rows = tables.append_rows(batch.select(*schemas.RAW_COLUMNS), raw_path)
    return spark.createDataFrame([(rows,)], "rows_appended bigint")


def compact_raw(spark: SparkSession, raw_path: str | tables.SwitchedTable) -> DataFrame:
    """Rewrite raw with each distinct row once, in few files; ``rows_before``
    and ``rows_after``.

    Readers of a ``SwitchedTable`` see the old rows until all new ones are
    written. With a path, the distinct rows are first written to a folder beside the table, which is
    emptied after the rewrite. If a run ends in between, the next one starts by
    appending the rows that raw has lost, so rows loaded since then stay too.
    No loader may run at the same time.
    """
    report = "rows_before bigint, rows_after bigint"
    if isinstance(raw_path, tables.SwitchedTable):
        raw = raw_path.read(spark)
        return spark.createDataFrame([(raw.count(), tables.replace_table(raw.distinct(), raw_path))], report)
    staged = f"{raw_path.rstrip('/')}_compacted"
    if tables.path_exists(spark, f"{staged}/_SUCCESS"):
        tables.append_rows(tables.read_raw(spark, staged).subtract(tables.raw_before_load(spark, raw_path)), raw_path)
    raw = tables.raw_before_load(spark, raw_path)
    before = raw.count()
    raw.distinct().write.mode("overwrite").parquet(staged)
    after = tables.replace_table(tables.read_raw(spark, staged), raw_path)
    spark.createDataFrame([], schemas.RAW).write.mode("overwrite").parquet(staged)
    return spark.createDataFrame([(before, after)], report)


def latest_versions(candidates: DataFrame) -> DataFrame:
    """One row per comic_id: greatest fetched_at, then attempts before raw
    rows, then greater fetch_id, then content order for raw rows that tie."""
    w = Window.partitionBy("comic_id").orderBy(
        F.col("fetched_at").desc_nulls_last(),
        F.col("_is_attempt").desc(),
        F.col("_fetch_id").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in schemas.RAW_COLUMNS if c not in ("comic_id", "fetched_at")],
    )
    return (
        candidates.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


# Ids per partition of the latest-version table; an upsert reads and writes only
# the partitions its input touches.
VERSION_BUCKET_WIDTH = 1 << 16

# Tasks, and so files, that one bucket is written by.
FILES_PER_BUCKET = 4

# A bucket is written anew once it has more rows per comic, or more files, than this.
ROWS_PER_COMIC, MOST_FILES = 2, 8 * FILES_PER_BUCKET

VERSION_COLUMNS = schemas.RAW_COLUMNS + ["_is_attempt", "_fetch_id"]

# ``_version`` counts a comic's stored rows: the greatest is the latest.
STORED_VERSIONS = T.StructType([
    *schemas.RAW.fields,
    T.StructField("_is_attempt", T.IntegerType()),
    T.StructField("_fetch_id", T.LongType()),
    T.StructField("_version", T.LongType()),
    T.StructField("bucket", T.LongType()),
])


def version_bucket(width: int = VERSION_BUCKET_WIDTH) -> Column:
    return F.call_function("div", F.col("comic_id"), F.lit(width).cast("bigint")).alias("bucket")


def in_buckets(buckets: list[int | None]) -> Column:
    """Whether a row lies in one of ``buckets``; prunes partitions."""
    known = F.col("bucket").isin([bucket for bucket in buckets if bucket is not None])
    return known | (F.col("bucket").isNull() & F.lit(None in buckets))


def raw_candidates(raw: DataFrame) -> DataFrame:
    """Raw rows as upsert candidates (not attempts, no fetch_id)."""
    return raw.select(
        *schemas.RAW_COLUMNS,
        F.lit(0).alias("_is_attempt"),
        F.lit(None).cast("bigint").alias("_fetch_id"),
    )


def attempt_candidates(feed: DataFrame) -> DataFrame:
    """Raw rows of valid comic attempts as upsert candidates."""
    return feedsrc.raw_rows(
        feedsrc.valid_comic_attempts(feed),
        F.lit(1).alias("_is_attempt"),
        F.col("fetch_id").alias("_fetch_id"),
    )


def _staged_merge(versions_path: str) -> str:
    return f"{versions_path.rstrip('/')}_merge"


def stored_versions(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the latest-version table or its staging folder as they are
    stored, superseded ones included."""
    return spark.read.schema(STORED_VERSIONS).parquet(path)


def newest_rows(stored: DataFrame) -> DataFrame:
    """The row of each comic with the greatest ``_version``."""
    return latest_per_key(stored, "comic_id", [F.col("_version").desc_nulls_last()])


def _beside_stored(spark: SparkSession, versions_path: str, buckets: list[int | None]) -> DataFrame:
    """The staged rows with ``_rank``, by which versions of a comic are compared,
    and ``_held``, the number and rank of the comic's latest stored row. Of the
    stored rows only these columns are read."""
    rank = F.struct("fetched_at", "_is_attempt", "_fetch_id")
    stored = stored_versions(spark, versions_path).where(in_buckets(buckets))
    held = stored.groupBy(F.col("comic_id").alias("_id")).agg(
        F.max(F.struct(F.coalesce("_version", F.lit(0)).alias("number"), rank.alias("rank"))).alias("_held")
    )
    staged = stored_versions(spark, _staged_merge(versions_path)).withColumn("_rank", rank)
    return staged.join(held, F.col("comic_id").eqNullSafe(F.col("_id")), "left").drop("_id")


def _add_staged(spark: SparkSession, versions_path: str, bucket_width: int) -> list[int | None]:
    """Append the staged rows that are newer than the stored ones of their
    comics; return the buckets of all staged rows."""
    staged = stored_versions(spark, _staged_merge(versions_path))
    touched = [r["bucket"] for r in staged.select("bucket").distinct().collect()]
    if touched:
        newer = _beside_stored(spark, versions_path, touched).where("_held is null or _rank > _held.rank")
        numbered = newer.withColumn("_version", F.coalesce(F.col("_held.number") + 1, "_version", F.lit(0)))
        write_versions(numbered.drop("_rank", "_held"), versions_path, bucket_width, "append")
    return touched


def finish_merge(spark: SparkSession, versions_path: str, bucket_width: int = VERSION_BUCKET_WIDTH) -> None:
    """Add what the table lacks of the rows staged last, in case a run ended
    while they were being written. Nothing changes if they had been written."""
    if tables.path_exists(spark, f"{_staged_merge(versions_path)}/_SUCCESS"):
        _add_staged(spark, versions_path, bucket_width)


def merge_versions(
    spark: SparkSession,
    versions_path: str,
    arrived: DataFrame,
    bucket_width: int = VERSION_BUCKET_WIDTH,
) -> list[int | None] | None:
    """Upsert candidate rows into the latest-version table; return the buckets
    of the candidates, or None for a first build, which writes all.

    The table is partitioned by id bucket. The best candidate of every comic
    goes to a staging folder beside the table, which the next merge reuses, and
    from there into the table if it is newer than the comic's stored rows, so a
    merge writes in proportion to what arrived. Superseded rows stay until
    :func:`fold_versions` drops them. Before the first build there is nothing to
    compare with, and the rows are written directly. Only the numbers of the
    touched buckets, one per 65,536 ids, reach the driver.
    """
    best = latest_versions(arrived.withColumn("bucket", version_bucket(bucket_width))).withColumn("_version", F.lit(0).cast("bigint"))
    if not tables.path_exists(spark, versions_path):
        write_versions(best, versions_path, bucket_width)
        return None
    best.write.mode("overwrite").parquet(_staged_merge(versions_path))
    return _add_staged(spark, versions_path, bucket_width)


def merged_rows(spark: SparkSession, versions_path: str, buckets: list[int | None]) -> DataFrame:
    """Rows of the last merge that are now their comics' latest versions, also
    if the table had them before."""
    latest = _beside_stored(spark, versions_path, buckets).where("_rank = _held.rank")
    return latest.withColumn("_version", F.col("_held.number")).drop("_rank", "_held")


def fold_versions(
    spark: SparkSession, versions_path: str, buckets: list[int | None], bucket_width: int = VERSION_BUCKET_WIDTH
) -> list[int | None]:
    """Write those of ``buckets`` anew, without superseded rows, that hold many
    of them or many files; return these buckets."""
    stored = stored_versions(spark, versions_path).where(in_buckets(buckets))
    files = F.size(F.collect_set("_metadata.file_path"))
    per_comic = stored.groupBy("bucket", "comic_id").agg(F.count("*").alias("n")).groupBy("bucket").agg((F.sum("n") / F.count("*")).alias("n"))
    crowded = per_comic.where(F.col("n") > ROWS_PER_COMIC).select("bucket")
    crowded = crowded.union(stored.groupBy("bucket").agg(files.alias("n")).where(F.col("n") > MOST_FILES).select("bucket"))
    found = [r["bucket"] for r in crowded.distinct().collect()]
    if found:
        newest_rows(stored.where(in_buckets(found))).write.mode("overwrite").parquet(_staged_merge(versions_path))
        write_versions(stored_versions(spark, _staged_merge(versions_path)), versions_path, bucket_width)
    return found


def write_versions(
    rows: DataFrame, versions_path: str, bucket_width: int = VERSION_BUCKET_WIDTH, mode: str = "overwrite"
) -> None:
    """Overwrite the bucket partitions present in ``rows``, or append to them. A
    bucket's rows go to a few tasks by id range, so the number of files does not
    grow with that of shuffle partitions."""
    span = F.call_function("div", F.col("comic_id"), F.lit(max(1, bucket_width // FILES_PER_BUCKET)).cast("bigint"))
    rows.repartition("bucket", span).write.mode(mode).option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("bucket").parquet(versions_path)


def read_versions(spark: SparkSession, versions_path: str) -> DataFrame:
    """The latest-version table: one row per comic, the fifteen raw columns."""
    if not tables.path_exists(spark, versions_path):
        return spark.createDataFrame([], schemas.RAW)
    return newest_rows(stored_versions(spark, versions_path)).select(*schemas.RAW_COLUMNS)


def merge_latest_versions(
    spark: SparkSession, versions_path: str, raw: DataFrame, feed: DataFrame
) -> DataFrame:
    """Upsert raw rows and valid landed payloads into the latest-version
    table at ``versions_path`` (one row per comic_id) and return its rows.

    The stored rows take part in the merge with their ranking, so merging the
    same input again changes nothing.
    """
    candidates = raw_candidates(raw).unionByName(attempt_candidates(feed))
    finish_merge(spark, versions_path)
    if touched := merge_versions(spark, versions_path, candidates):
        fold_versions(spark, versions_path, touched)
    return read_versions(spark, versions_path)


# Reference SQL (DuckDB) over ``raw_comics`` and ``feed_fetches``.

def _ingest_sql():
    from ..sources.feed import CLASSIFIED_ATTEMPTS_SQL, FEED_HEAD_SQL, RAW_ROW_COLUMNS_SQL

    head = f"head AS ({FEED_HEAD_SQL})"
    mark = "mark AS (SELECT CAST(coalesce(max(comic_id), 0) AS BIGINT) AS latest_loaded FROM raw_comics)"
    missing = (
        "missing AS (SELECT CAST(i AS BIGINT) AS comic_id "
        "FROM head, range(1, head.latest_api_comic_id + 1) r(i) "
        "WHERE NOT EXISTS (SELECT 1 FROM raw_comics w WHERE w.comic_id = r.i))"
    )
    latest = (
        "latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY requested_id "
        "ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM classified "
        "WHERE requested_id IS NOT NULL) WHERE rn = 1)"
    )
    status = (
        "status AS (SELECT m.comic_id AS wanted_id, l.* FROM missing m "
        "LEFT JOIN latest l ON l.requested_id = m.comic_id)"
    )
    out = {}
    out["high_water_mark"] = f"WITH {mark} SELECT latest_loaded FROM mark"
    out["pending_ids"] = (
        f"WITH {mark}, {head} SELECT CAST(i AS BIGINT) AS comic_id "
        "FROM mark, head, range(mark.latest_loaded + 1, head.latest_api_comic_id + 1) r(i)"
    )
    out["missing_ids"] = f"WITH {head}, {missing} SELECT comic_id FROM missing"
    base = f"WITH {CLASSIFIED_ATTEMPTS_SQL}, {head}, {missing}, {latest}, {status}"
    out["backfill_rejects"] = (
        f"{base} SELECT wanted_id AS comic_id, "
        "CASE WHEN fetch_id IS NULL THEN 'not_fetched' ELSE outcome END AS error "
        "FROM status WHERE fetch_id IS NULL OR outcome <> 'ok'"
    )
    out["backfill_load"] = (
        f"{base} SELECT {RAW_ROW_COLUMNS_SQL} FROM status "
        "WHERE fetch_id IS NOT NULL AND outcome = 'ok'"
    )
    out["load_summary"] = (
        f"{base}, {mark} SELECT mark.latest_loaded AS latest_loaded_before_run, "
        "head.latest_api_comic_id, "
        "(SELECT CAST(count(*) AS BIGINT) FROM status WHERE fetch_id IS NOT NULL AND outcome = 'ok') "
        "AS rows_loaded FROM mark, head"
    )
    pending = (
        "pending AS (SELECT CAST(i AS BIGINT) AS comic_id FROM mark, head, "
        "range(mark.latest_loaded + 1, head.latest_api_comic_id + 1) r(i))"
    )
    pstatus = (
        "pstatus AS (SELECT p.comic_id AS wanted_id, l.* FROM pending p "
        "LEFT JOIN latest l ON l.requested_id = p.comic_id)"
    )
    out["incremental_load"] = (
        f"WITH {CLASSIFIED_ATTEMPTS_SQL}, {head}, {mark}, {pending}, {latest}, {pstatus}, "
        "bad AS (SELECT min(wanted_id) AS id FROM pstatus WHERE fetch_id IS NULL OR outcome <> 'ok') "
        "SELECT CASE WHEN bad.id IS NULL THEN 'loaded' ELSE 'failed' END AS outcome, "
        "bad.id AS failed_comic_id, mark.latest_loaded AS latest_loaded_before_run, "
        "head.latest_api_comic_id, "
        "CASE WHEN bad.id IS NULL THEN (SELECT CAST(count(*) AS BIGINT) FROM pstatus) ELSE 0 END "
        "AS rows_loaded FROM bad, mark, head"
    )
    return out


_SQL = _ingest_sql()
HIGH_WATER_MARK_SQL = _SQL["high_water_mark"]
PENDING_IDS_SQL = _SQL["pending_ids"]
MISSING_IDS_SQL = _SQL["missing_ids"]
BACKFILL_REJECTS_SQL = _SQL["backfill_rejects"]
BACKFILL_LOAD_SQL = _SQL["backfill_load"]
LOAD_SUMMARY_SQL = _SQL["load_summary"]
INCREMENTAL_LOAD_SQL = _SQL["incremental_load"]


def _upsert_sql():
    from ..sources.feed import CLASSIFIED_ATTEMPTS_SQL, PAYLOAD_TO_RAW_SQL, RAW_ROW_COLUMNS_SQL

    append = f"SELECT CAST(count(*) AS BIGINT) AS rows_appended FROM ({PAYLOAD_TO_RAW_SQL})"
    content = ", ".join(
        f"{c} NULLS FIRST" for c in schemas.RAW_COLUMNS if c not in ("comic_id", "fetched_at")
    )
    merge = f"""
WITH {CLASSIFIED_ATTEMPTS_SQL},
candidates AS (
  SELECT *, 0 AS is_attempt, CAST(NULL AS BIGINT) AS attempt_id FROM raw_comics
  UNION ALL
  SELECT {RAW_ROW_COLUMNS_SQL}, 1 AS is_attempt, fetch_id AS attempt_id
  FROM classified WHERE outcome = 'ok' AND requested_id IS NOT NULL
)
SELECT {", ".join(schemas.RAW_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY comic_id
    ORDER BY fetched_at DESC NULLS LAST, is_attempt DESC, attempt_id DESC NULLS LAST, {content}
  ) AS rn FROM candidates
) WHERE rn = 1
"""
    return append, merge


APPEND_RAW_SQL, MERGE_LATEST_VERSIONS_SQL = _upsert_sql()
