"""A watermark that does not advance while a stream is processing a backlog.

Spark advances a watermark after every micro-batch, based on the maximum event time seen. Because it
processes files in arrival order, one early file with recent events would make the rest of a backlog
look late. This watermark is driven by small marker files instead, and the job writes the next marker
only after all available files have been processed.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.sources import filesystem


class ManagedWatermark:
    """A watermark that trails the event time of the latest marker in ``folder`` by ``delay_hours``."""

    def __init__(self, spark: SparkSession, folder: str, delay_hours: int):
        self.spark = spark
        self.folder = folder
        self.delay = f"{delay_hours} HOURS"
        self._markers = f"{folder}/marker-*.json"

    def reached(self) -> Column:
        """Return the latest marker's event time as a literal column, or null if there is no marker yet."""
        return F.timestamp_micros(F.lit(self._newest().get("micros")).cast("long"))

    def has_passed(self, timestamp: Column) -> Column:
        """Return whether the current watermark is at or past ``timestamp``."""
        return F.coalesce(
            timestamp + F.expr(f"INTERVAL {self.delay}") <= self.reached(), F.lit(False)
        )

    def advance(self, event_time_micros: int | None) -> bool:
        """Mark the backlog as processed up to this event time and return whether the watermark advanced."""
        latest_marker = self._newest()
        if event_time_micros is None or (
            latest_marker and event_time_micros <= latest_marker["micros"]
        ):
            return False
        sequence_number = latest_marker.get("number", 0) + 1
        content = json.dumps(
            {"number": sequence_number, "micros": event_time_micros}
        ).encode()
        filesystem.create_file(
            self.spark, f"{self.folder}/marker-{sequence_number:010d}.json", content
        )
        return True

    def govern(self, stream_df: DataFrame, event_time_col: str) -> DataFrame:
        """Apply this watermark to ``stream_df`` on ``event_time_col``."""
        markers_df = self.spark.readStream.schema("micros BIGINT").json(self._markers)
        marker_times_df = markers_df.select(
            F.timestamp_micros("micros").alias(event_time_col)
        )
        # Spark does not push event-time filters below the watermark, so markers advance it without adding rows.
        watermark_df = marker_times_df.withWatermark(event_time_col, self.delay).filter(
            F.col(event_time_col).isNull()
        )
        return watermark_df.unionByName(stream_df, allowMissingColumns=True)

    def _newest(self) -> dict:
        path = filesystem.find_last_match(self.spark, self._markers)
        return json.loads(filesystem.read_text(self.spark, path)) if path else {}
