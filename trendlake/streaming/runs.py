"""Start streaming queries with an exactly-once append sink or a custom ``foreachBatch`` writer."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendlake.catalog import Table, register_table
from trendlake.session import scoped_settings
from trendlake.sinks.tables import append_once
from trendlake.storage import Folder

# State is unbounded without a watermark, so keep it on disk unless the session overrides this.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings. A query restarted with the same ``progress_folder`` resumes.

    Without an ``interval`` such as ``"1 minute"``, the query processes the available data and stops.
    """

    progress_folder: str
    interval: str | None = None

    def append_to(self, df: DataFrame, table: Table) -> StreamingQuery:
        """Append each row to ``table`` exactly once, and register new partitions.

        The table consists of plain data files, so it can be compacted normally between runs.
        ``progress_folder`` must be on the same filesystem as the table.
        """
        register_table(df.sparkSession, table, df.schema)
        return self.for_each_batch(df, partial(self.append_batch, table))

    def append_batch(self, table: Table, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, so a replay after a restart adds no duplicates."""
        commit_path = f"{self.progress_folder}/appended/{table.name}/{batch_id}"
        append_once(batch_df, table, Folder(batch_df.sparkSession, commit_path))

    def for_each_batch(
        self, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent."""

        def write_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful streaming disables AQE, but the writes need it to handle skewed keys.
            with scoped_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                write_batch(batch_df, batch_id)

        writer = df.writeStream.outputMode("update").foreachBatch(write_with_aqe)
        return self._start(df.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_SETTINGS.items()
        }
        with scoped_settings(spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.progress_folder
            )
