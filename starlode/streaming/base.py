"""Base class with the micro-batch processing shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starlode import scratch
from starlode.sources.store import Change, TableStore


class StreamingJob(ABC):
    """Applies each micro-batch of a stream to a table store exactly once.

    A batch's changes are committed atomically with its batch ID, so a batch that Spark replays
    after a restart is detected and skipped. The checkpoint is stored inside the store's folder to
    keep the two in sync. To resume, restart the job with the same path.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = TableStore(spark, path)

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. By default, process all available input and then stop."""
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.path}/checkpoint")
            .foreachBatch(self._apply)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def changes(self, batch: DataFrame, batch_id: int) -> Mapping[str, Change]:
        """Return the table changes for one materialized micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the latest commit."""

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with scratch.scope(self.spark):
            # Even a replayed batch must be computed, so that stateful operators commit their state.
            # Switch to the job's session here, as AQE may be disabled in the streaming session.
            rows = scratch.materialize(batch, reader=self.spark)
            if batch_id > self.store.properties.get("batch_id", -1):
                self.store.commit(self.changes(rows, batch_id), batch_id=batch_id)
