"""Sessionization of failed calls in the live weather stream into outage episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.dates import epoch_seconds, hours_interval
from furrow.schemas import LONG, TEXT, TIMESTAMP, struct
from furrow.sources.tables import Tables
from furrow.sources.versioned_table import VersionedTable
from furrow.streaming.jobs import IncrementalJob
from furrow.streaming.replay import build_response_replay_source, replay
from furrow.streaming.seen_rows import DeduplicationStore
from furrow.workspace import new_scratch_path

_FEED_DISTRICT_KEY = ("feed", "district")
_EPISODE_SCHEMA = struct(
    feed=TEXT,
    district=TEXT,
    first_failure_at=TIMESTAMP,
    last_failure_at=TIMESTAMP,
    failures=LONG,
    rate_limited=LONG,
)


class FeedOutages(IncrementalJob):
    """Groups failed calls into outage episodes, using ``quiet_hours`` as the session gap.

    Open episodes appear in the table from their first failure, and micro-batches may arrive in any order.
    """

    def __init__(self, spark: SparkSession, output_dir: str, quiet_hours: int = 6):
        super().__init__(spark, output_dir)
        self.quiet_hours = quiet_hours
        self._seen = DeduplicationStore(
            spark, f"{output_dir}/counted", "response_id", "fetched_at"
        )
        last_failure_date = F.col("last_failure_at").cast("date")
        self._episodes = VersionedTable(
            spark, f"{output_dir}/episodes", _EPISODE_SCHEMA, last_failure_date
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(~F.col("status_code").eqNullSafe(200)).drop("payload")

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        failures_df = self._seen.admit(batch_df, epoch_id)
        (lookback_date,) = failures_df.agg(
            (F.min("fetched_at") - hours_interval(self.quiet_hours))
            .cast("date")
            .cast("string")
        ).first()
        affected_partitions = [
            day
            for day in self._episodes.folders(epoch_id - 1)
            if lookback_date and day >= lookback_date
        ]
        intervals_df = self._episodes.read(
            affected_partitions, epoch_id - 1
        ).unionByName(self._bursts(failures_df))
        self._episodes.replace(
            self._join_up(intervals_df), emptied=affected_partitions, version=epoch_id
        )

    def _bursts(self, failures_df: DataFrame) -> DataFrame:
        """Pre-aggregate failures to a few rows a day. Those in the same ``quiet_hours`` bucket always share an episode."""
        time_bucket = F.floor(
            epoch_seconds(F.col("fetched_at")) / (self.quiet_hours * 3600)
        )
        return (
            failures_df.groupBy(*_FEED_DISTRICT_KEY, time_bucket)
            .agg(
                F.min("fetched_at").alias("first_failure_at"),
                F.max("fetched_at").alias("last_failure_at"),
                F.count("*").alias("failures"),
                F.count_if(F.col("status_code") == 429).alias("rate_limited"),
            )
            .select(*_EPISODE_SCHEMA.names)
        )

    def _join_up(self, intervals_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy(*_FEED_DISTRICT_KEY).orderBy(
            "first_failure_at"
        )
        previous_end = F.max("last_failure_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_episode = F.col("first_failure_at") - previous_end > hours_interval(
            self.quiet_hours
        )
        return (
            intervals_df.withColumn("starts_episode", starts_episode)
            .withColumn("episode", F.count_if("starts_episode").over(window_spec))
            .groupBy(*_FEED_DISTRICT_KEY, "episode")
            .agg(
                F.min("first_failure_at").alias("first_failure_at"),
                F.max("last_failure_at").alias("last_failure_at"),
                F.sum("failures").alias("failures"),
                F.sum("rate_limited").alias("rate_limited"),
            )
        )

    def result(self) -> DataFrame:
        return self._episodes.read()


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outage episodes for each weather service and district.

    A call has failed if its status is not 200. An episode lasts until six hours pass without a failure,
    so a service that responds intermittently still counts as down. Episodes that are still open are
    included.
    """
    return replay(
        FeedOutages(spark, new_scratch_path(spark, "stream")),
        build_response_replay_source(Tables(spark, data_dir)),
    )
