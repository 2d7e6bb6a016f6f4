"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waypost.storage.folders import read_existing
from waypost.storage.scratch import scratch_scope

# State store defaults, applied only where the session has not set a value.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that transform a stream and write it with `foreachBatch`.

    On restart, Spark replays the uncommitted micro-batch with the same rows and batch id.
    `store` must therefore be idempotent to guarantee exactly-once processing.
    """

    output_mode = "append"

    # Whether `transform` uses a stateful operator.
    has_state = False

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output of all micro-batches processed so far."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. `trigger` takes the arguments of `DataStreamWriter.trigger`."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._take_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with _temporary_conf_defaults(self.spark, _STATE_CONF):
            return writer.start(checkpointLocation=f"{self.root}/checkpoint")

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    @scratch_scope()
    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.has_state:
            self.store(batch_df, batch_id)
            return
        # State is committed only when the batch is fully evaluated, so force evaluation even if `store` is a no-op.
        batch_df.persist()
        try:
            batch_df.write.format("noop").mode("append").save()
            self.store(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    def _read_folder(self, name: str, schema: str) -> DataFrame:
        """Read a directory under the root with `schema`, or return an empty DataFrame if it is not written yet."""
        return read_existing(self.spark, schema, [f"{self.root}/{name}"])


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, conf: dict[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys within the block. A query copies the config when it starts."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
