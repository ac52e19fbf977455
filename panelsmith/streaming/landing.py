"""Land a live feed as it grows: one stream that requests each comic once."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..sources import live_feed


def landed_attempts(spark: SparkSession, landing_path: str) -> DataFrame:
    """All attempts that :func:`start_landing_stream` has landed; none before
    its first micro-batch."""
    try:
        return spark.read.schema(schemas.FEED_FETCHES).parquet(landing_path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schemas.FEED_FETCHES)


def start_landing_stream(
    spark: SparkSession, base_url: str, landing_path: str, checkpoint: str, interval: str | None = None, **options: object
) -> StreamingQuery:
    """Request every comic that the feed at ``base_url`` announces and append
    the attempts to ``landing_path``, which no other job may write to.

    Without ``interval`` (such as "30 minutes") the stream ends once it has
    landed what the feed announces now. Started again with the same checkpoint
    it goes on above the last landed id, also after a crash: the file sink lists
    each micro-batch's files once. Ids that the feed failed to serve are landed
    as failed attempts and are left to the backfill. Further options are those
    of the format ``comic_feed``.
    """
    live_feed.register(spark)
    landed = landed_attempts(spark, landing_path).agg(F.max("requested_id")).first()[0]
    if landed is not None:
        options["landed"] = landed
    attempts = spark.readStream.format(live_feed.FORMAT).options(url=base_url, **options).load()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = attempts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start(landing_path)
