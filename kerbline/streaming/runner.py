"""Start streaming queries with a checkpoint, a trigger and state store settings."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline.session import temporary_settings
from kerbline.sources.files import Location
from kerbline.sources.tables import Table

_DEFAULTS = {
    # Merge session windows before the shuffle to avoid skew from a high-volume vehicle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # State grows with batch size, so keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class Runner:
    """Starts streaming queries, each with its own checkpoint under ``checkpoints``.

    With a trigger ``interval`` such as "10 minutes", queries run until stopped. Without one, they
    process the available data and terminate, resuming from the checkpoint on the next run.

    State is stored in RocksDB unless the session is configured otherwise. ``state_partitions`` sets
    the number of state partitions and defaults to the session's shuffle partition count.
    """

    checkpoints: Location
    interval: str | None = None
    state_partitions: int | None = None
    queries: list[StreamingQuery] = field(default_factory=list, init=False)

    def append(self, df: DataFrame, table: Table) -> None:
        """Append a stream to a table, exactly once. The checkpoint is named after the table."""
        writer = df.selectExpr(*table.columns).writeStream.format("parquet")
        self._start(table.name, writer.option("path", table.location.path))

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID. It must be idempotent for retries."""
        self._start(name, df.writeStream.outputMode(mode).foreachBatch(handler))

    def wait(self) -> None:
        """Wait for all started queries to terminate. If one fails, stop the others and raise."""
        try:
            while self.queries:
                self.queries = [
                    query for query in self.queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        while self.queries:
            self.queries.pop().stop()

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        spark = self.checkpoints.spark
        checkpoint = (self.checkpoints / name).path
        settings = {key: spark.conf.get(key, value) for key, value in _DEFAULTS.items()}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session configuration when it starts.
        with temporary_settings(spark, settings):
            self.queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint)
            )
