"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nightshelf.storage.scratch import working_tables


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint in one folder.

    Spark replays the last micro-batch after a crash, so `process` must be idempotent.
    """

    input_schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def read_inbox(self, input_path: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the Parquet files arriving in `input_path` as a stream, using `input_schema`."""
        reader = self.spark.readStream.schema(self.input_schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_path)

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query. By default it stops after processing all available data."""
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(working_tables()(self.process))
            .start()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""
