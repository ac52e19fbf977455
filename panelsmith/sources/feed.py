"""The landed comic feed: one row per HTTP fetch attempt as it reached storage.

Each attempt is classified by the first failure that applies, and valid comic
payloads are shaped into rows of the raw table. All parsing is JVM-side
(``from_json``, ``json_object_keys``) and never raises on a bad payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import calendar_date, integer_text_value

# The eleven top-level keys of a comic payload.
PAYLOAD_KEYS = [
    "num", "month", "day", "year", "title", "safe_title",
    "alt", "img", "transcript", "news", "link",
]

# URL of the endpoint that announces the newest comic.
HEAD_URL = "https://feed.example.invalid/info.0.json"

# Attempt outcomes, in the order they are tested.
NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
BAD_JSON = "bad_json"
MISSING_KEY = "missing_key"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"
OK = "ok"

# The payload is parsed inside a wrapper object, so that any text after the
# payload's closing brace makes the whole parse fail: the body must be exactly
# one JSON object. Every field is read as text; JSON numbers keep their digits.
_WRAPPER_SCHEMA = "p struct<" + ", ".join(f"`{k}` string" for k in PAYLOAD_KEYS) + ">"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def requested_id_of(source_url: Column) -> Column:
    """The comic id that a URL asks for; NULL if it names none, as the latest
    endpoint's."""
    return F.regexp_extract(source_url, r"/([0-9]+)/info\.0\.json\z", 1).try_cast("bigint")


def payload(body: Column) -> Column:
    """The payload's eleven keys as text; NULL unless the body is exactly one
    JSON object."""
    wrapped = F.concat(F.lit('{"p":'), body, F.lit("}"))
    parsed = F.from_json(wrapped, _WRAPPER_SCHEMA, _JSON_OPTIONS)["p"]
    # The wrapper alone would accept text that closes it early and goes on.
    single = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    return F.when(single, parsed)


def payload_keys(body: Column) -> Column:
    """Top-level key names of the body, JSON-null values included."""
    return F.json_object_keys(body)


def parse_bodies(attempts: DataFrame) -> DataFrame:
    """Add ``payload`` (the eleven keys as text, NULL unless the body is one
    JSON object) and ``keys`` (top-level key names) to every attempt.

    Each body is parsed once, by a generator over a one-element array. A
    filter on values derived from the parse cannot move below a generator's
    output, so it reads the parsed columns; pushed below a plain projection
    instead, it would repeat the parse for every reference to the payload.
    """
    parsed = F.struct(
        payload(F.col("body")).alias("payload"), payload_keys(F.col("body")).alias("keys")
    )
    return attempts.select("*", F.inline(F.array(parsed)))


def classify(attempts: DataFrame) -> DataFrame:
    """Add the parsed payload and its outcome to every attempt.

    Added columns: ``outcome``; ``num``, ``month_v``, ``day_v``, ``year_v``
    (integer values or NULL); ``published_date``; ``payload`` (the struct of
    the eleven keys as text); ``keys`` (top-level key names).
    """
    df = parse_bodies(attempts)
    df = df.withColumns(
        {
            "num": integer_text_value(F.col("payload.num")),
            "month_v": integer_text_value(F.col("payload.month")),
            "day_v": integer_text_value(F.col("payload.day")),
            "year_v": integer_text_value(F.col("payload.year")),
        }
    )
    df = df.withColumn(
        "published_date", calendar_date(F.col("year_v"), F.col("month_v"), F.col("day_v"))
    )
    missing = F.size(F.array_except(F.array(*[F.lit(k) for k in PAYLOAD_KEYS]), F.col("keys"))) > 0
    bad_number = (
        F.col("num").isNull() | F.col("month_v").isNull()
        | F.col("day_v").isNull() | F.col("year_v").isNull()
    )
    outcome = (
        F.when(F.col("http_status").isNull(), F.lit(NO_RESPONSE))
        .when(F.col("http_status") != 200, F.lit(HTTP_ERROR))
        .when(F.col("payload").isNull() | F.col("keys").isNull(), F.lit(BAD_JSON))
        .when(missing, F.lit(MISSING_KEY))
        .when(bad_number, F.lit(BAD_NUMBER))
        .when(F.col("published_date").isNull(), F.lit(BAD_DATE))
        .otherwise(F.lit(OK))
    )
    return df.withColumn("outcome", outcome)


def distinct_attempts(feed: DataFrame) -> DataFrame:
    """One row per fetch_id: rows that share a fetch_id are copies of one
    attempt that landed more than once, equal in every column."""
    return feed.distinct()


def attempt_outcomes(feed: DataFrame) -> DataFrame:
    """Classify every distinct attempt: ``fetch_id, requested_id, source_url,
    fetched_at, outcome, comic_id``. comic_id is the payload's num when the
    payload is well formed (outcome 'ok' or 'bad_date').

    Copies of an attempt are equal in every column, so they classify alike:
    attempts are classified where they are read and only the small outcome
    rows are shuffled to drop the copies; bodies never cross the network.
    """
    c = classify(feed).select(
        "fetch_id",
        "requested_id",
        "source_url",
        "fetched_at",
        "outcome",
        F.when(F.col("outcome").isin(OK, BAD_DATE), F.col("num")).alias("comic_id"),
    )
    return distinct_attempts(c)


def raw_rows(classified: DataFrame, *extra: Column) -> DataFrame:
    """Shape classified attempts into the raw table's fifteen columns, then
    any ``extra`` columns. Text is kept exactly as in the payload (JSON null
    gives NULL) and ``raw_json`` is the body as it landed."""
    return classified.select(
        F.col("num").alias("comic_id"),
        F.col("month_v").alias("month"),
        F.col("day_v").alias("day"),
        F.col("year_v").alias("year"),
        F.col("payload.title").alias("title"),
        F.col("payload.safe_title").alias("safe_title"),
        F.col("payload.alt").alias("alt"),
        F.col("payload.img").alias("img_url"),
        F.col("payload.transcript").alias("transcript"),
        F.col("payload.news").alias("news"),
        F.col("payload.link").alias("link"),
        "published_date",
        "fetched_at",
        "source_url",
        F.col("body").alias("raw_json"),
        *extra,
    )


def valid_comic_attempts(feed: DataFrame) -> DataFrame:
    """Comic attempts (requested_id set) whose outcome is 'ok', with their
    classification columns; copies of an attempt are not yet dropped."""
    comics = feed.where(F.col("requested_id").isNotNull())
    return classify(comics).where(F.col("outcome") == OK)


def valid_comic_rows(feed: DataFrame, *extra: Column) -> DataFrame:
    """Raw rows of the valid comic attempts, one per fetch_id, with the
    attempt's id as ``_fetch_id`` and any ``extra`` columns.

    Attempts are classified and shaped where they are read; only the
    resulting raw rows are shuffled to drop landed copies, never the invalid
    bodies or the parsed payload next to its text.
    """
    rows = raw_rows(valid_comic_attempts(feed), F.col("fetch_id").alias("_fetch_id"), *extra)
    return distinct_attempts(rows)


def payload_to_raw(feed: DataFrame) -> DataFrame:
    """Raw rows of every valid comic attempt, one per distinct fetch_id."""
    return valid_comic_rows(feed).drop("_fetch_id")


def head_polls(feed: DataFrame, head_url: str = HEAD_URL) -> DataFrame:
    """Polls of the latest-comic endpoint."""
    return feed.where(F.col("requested_id").isNull() & (F.col("source_url") == head_url))


def counted_polls(feed: DataFrame, head_url: str = HEAD_URL) -> DataFrame:
    """``fetched_at`` and ``num`` of the head polls that returned status 200
    with one JSON object; num is NULL when it is no integer. Copies of a poll
    stay."""
    polls = parse_bodies(head_polls(feed, head_url).where(F.col("http_status") == 200))
    num = F.when(F.col("payload").isNotNull() & F.col("keys").isNotNull(), integer_text_value(F.col("payload.num")))
    return polls.select("fetched_at", num.alias("num"))


def newest_polled_id(feed: DataFrame, head_url: str = HEAD_URL) -> DataFrame:
    """``latest_api_comic_id``: the largest num among the counted head polls;
    NULL when no poll counts. Copies of a poll change nothing."""
    return counted_polls(feed, head_url).agg(F.max("num").alias("latest_api_comic_id"))


def feed_head(feed: DataFrame, head_url: str = HEAD_URL) -> DataFrame:
    """The newest comic id that the feed announces. Reading the result fails
    when no poll counts."""
    missing = F.raise_error(F.lit("no successful poll of the latest-comic endpoint")).cast("bigint")
    return newest_polled_id(feed, head_url).select(
        F.coalesce("latest_api_comic_id", missing).alias("latest_api_comic_id")
    )


def latest_attempt_per_id(feed: DataFrame) -> DataFrame:
    """The latest attempt of every requested id: greatest fetched_at, then
    greatest fetch_id. Planned as a top-1 window, which Spark limits per key
    on the map side before the shuffle, so a much-retried id stays cheap."""
    w = Window.partitionBy("requested_id").orderBy(
        F.col("fetched_at").desc(), F.col("fetch_id").desc()
    )
    return (
        feed.where(F.col("requested_id").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )



# Reference SQL (DuckDB) over the landed table ``feed_fetches``, stating the
# classification independently of the Spark code above.

# A regular-expression class of the Unicode White_Space code points.
WHITE_SPACE_CLASS_SQL = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _sql_int_value(key: str) -> str:
    text = f"json_extract_string(body, '$.{key}')"
    return (
        f"CASE WHEN NOT is_object THEN NULL "
        f"WHEN json_type(body, '$.{key}') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({text} AS BIGINT) "
        f"WHEN json_type(body, '$.{key}') = 'VARCHAR' AND regexp_full_match({text}, "
        f"'{WHITE_SPACE_CLASS_SQL}*[+-]?[0-9]+{WHITE_SPACE_CLASS_SQL}*') "
        f"THEN TRY_CAST(regexp_replace({text}, '{WHITE_SPACE_CLASS_SQL}+', '', 'g') AS BIGINT) END"
    )


_KEY_LIST_SQL = "[" + ", ".join(f"'{k}'" for k in PAYLOAD_KEYS) + "]"

CLASSIFIED_ATTEMPTS_SQL = f"""
attempts AS (
  SELECT DISTINCT ON (fetch_id) * FROM feed_fetches ORDER BY fetch_id
),
shaped AS (
  SELECT *,
    CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT'
         ELSE FALSE END AS is_object
  FROM attempts
),
keyed AS (
  SELECT *, CASE WHEN is_object THEN json_keys(body) END AS keys,
    {_sql_int_value('num')} AS num_v,
    {_sql_int_value('month')} AS month_v,
    {_sql_int_value('day')} AS day_v,
    {_sql_int_value('year')} AS year_v
  FROM shaped
),
dated AS (
  SELECT *,
    CASE WHEN year_v BETWEEN 1 AND 9999 AND month_v BETWEEN 1 AND 12 AND day_v BETWEEN 1 AND 31
         THEN CAST(try_strptime(printf('%04d-%02d-%02d', year_v, month_v, day_v), '%Y-%m-%d') AS DATE)
    END AS published_date
  FROM keyed
),
classified AS (
  SELECT *,
    CASE WHEN http_status IS NULL THEN 'no_response'
         WHEN http_status <> 200 THEN 'http_error'
         WHEN NOT is_object THEN 'bad_json'
         WHEN len(list_filter({_KEY_LIST_SQL}, lambda k: NOT list_contains(keys, k))) > 0 THEN 'missing_key'
         WHEN num_v IS NULL OR month_v IS NULL OR day_v IS NULL OR year_v IS NULL THEN 'bad_number'
         WHEN published_date IS NULL THEN 'bad_date'
         ELSE 'ok' END AS outcome
  FROM dated
)"""

FEED_FETCH_SQL = f"""
WITH {CLASSIFIED_ATTEMPTS_SQL}
SELECT fetch_id, requested_id, source_url, fetched_at, outcome,
       CASE WHEN outcome IN ('ok', 'bad_date') THEN num_v END AS comic_id
FROM classified
"""

RAW_ROW_COLUMNS_SQL = """
  num_v AS comic_id, month_v AS month, day_v AS day, year_v AS year,
  json_extract_string(body, '$.title') AS title,
  json_extract_string(body, '$.safe_title') AS safe_title,
  json_extract_string(body, '$.alt') AS alt,
  json_extract_string(body, '$.img') AS img_url,
  json_extract_string(body, '$.transcript') AS transcript,
  json_extract_string(body, '$.news') AS news,
  json_extract_string(body, '$.link') AS link,
  published_date, fetched_at, source_url, body AS raw_json"""

PAYLOAD_TO_RAW_SQL = f"""
WITH {CLASSIFIED_ATTEMPTS_SQL}
SELECT {RAW_ROW_COLUMNS_SQL}
FROM classified
WHERE outcome = 'ok' AND requested_id IS NOT NULL
"""

FEED_HEAD_SQL = f"""
WITH polls AS (
  SELECT body,
    CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT'
         ELSE FALSE END AS is_object
  FROM feed_fetches
  WHERE requested_id IS NULL AND source_url = '{HEAD_URL}'
), nums AS (
  SELECT {_sql_int_value('num')} AS num_v FROM polls
)
SELECT max(num_v) AS latest_api_comic_id FROM nums HAVING max(num_v) IS NOT NULL
"""
