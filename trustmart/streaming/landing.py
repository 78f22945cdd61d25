"""Read a landing folder as a stream and write its micro-batches to tables exactly once."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trustmart.sources.files import Folder
from trustmart.sources.inputs import SCHEMAS
from trustmart.sources.warehouse import Warehouse

_LAYER = "streams"
_UNLIMITED_FILE_AGE = f"{2**62}ms"


@dataclass(frozen=True)
class LandingZone:
    """A folder that receives fully written Parquet files and is scanned recursively.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If unset, the stream processes the available files
    and stops, which suits scheduled runs. ``files_per_batch`` splits a backlog into several micro-batches.
    """

    folder: str
    every: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the folder as a stream, using the declared schema of an input table."""
        # By default Spark would skip a late-arriving file that is a week older than the newest one.
        reader = spark.readStream.schema(SCHEMAS[table]).options(
            recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def writer(
        self, df: DataFrame, warehouse: Warehouse, job_name: str
    ) -> DataStreamWriter:
        """Return a stream writer that checkpoints to the warehouse, so that the job resumes where it stopped."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return df.writeStream.option(
            "checkpointLocation", warehouse.path(_LAYER, job_name)
        ).trigger(**trigger)

    def follow(
        self,
        df: DataFrame,
        warehouse: Warehouse,
        job_name: str,
        process_batch: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and a batch id that is stable across restarts.

        The id includes a stream id stored with the checkpoint. Spark numbers batches from 0 again after a
        checkpoint is lost, and those must not be mistaken for batches that are already committed.
        """
        checkpoint = Folder(warehouse.spark, warehouse.path(_LAYER, job_name))
        if not checkpoint.exists("stream_id.json"):
            checkpoint.create_json("stream_id.json", uuid.uuid4().hex)
        stream_id = checkpoint.read_json("stream_id.json")
        writer = self.writer(df, warehouse, job_name)
        return writer.foreachBatch(
            lambda batch_df, epoch_id: process_batch(
                batch_df, f"{stream_id}-{epoch_id}"
            )
        ).start()


def await_all(streams: Sequence[StreamingQuery]) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([stream.awaitTermination(timeout=5) for stream in streams]):
            pass
    finally:
        for stream in streams:
            stream.stop()
