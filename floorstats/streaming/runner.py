"""Run streaming jobs and replay static tables as streams."""

import math
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from floorstats.rules import SCAN_KINDS
from floorstats.sources import schemas
from floorstats.sources.inputs import Inputs, combine_scans, file_stream_options
from floorstats.sources.scratch import scratch_folder, temporary_spools

_FILES_PER_REPLAYED_BATCH = 4


@dataclass(frozen=True)
class StreamJob:
    """A streaming source with its micro-batch handler and checkpoint location.

    ``upkeep`` runs maintenance that is due even without new input, such as a date rollover.
    """

    source: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    checkpoint: str
    upkeep: Callable[[], None] = lambda: None

    def start(self, trigger: Mapping[str, object] | None = None) -> StreamingQuery:
        """Start or resume the query in the background, without running ``upkeep``.

        The default trigger interval is one minute.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_spools():
                self.apply_batch(batch_df, batch_id)

        writer = self.source.writeStream.foreachBatch(process_batch)
        writer = writer.trigger(**(trigger or {"processingTime": "1 minute"}))
        return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self) -> None:
        """Process all input that has arrived since the last run, run ``upkeep``, and stop."""
        self.start({"availableNow": True}).awaitTermination()
        with temporary_spools():
            self.upkeep()

    def keep_up(self, poll_interval_seconds: float = 60) -> None:
        """Call ``catch_up`` in a polling loop until the process is stopped."""
        while True:
            self.catch_up()
            time.sleep(poll_interval_seconds)


def read_table_stream(
    spark: SparkSession, table: str, path: str, files_per_batch: int
) -> DataFrame:
    """Stream an input table from the Parquet files arriving in a directory."""
    reader = spark.readStream.schema(schemas.INPUTS[table]).options(
        **file_stream_options(files_per_batch)
    )
    return reader.parquet(path)


def replay(inputs: Inputs, table: str, n_batches: int) -> DataFrame:
    """Replay a static table as a stream of about ``n_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first copied into
    smaller files, since a file cannot be split across micro-batches.
    """
    spark, df = inputs.spark, inputs[table]
    if len(df.inputFiles()) < max(n_batches, 2):
        inputs = Inputs(spark, scratch_folder(spark, "replay"))
        rows_per_file = math.ceil(df.count() / (n_batches * _FILES_PER_REPLAYED_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(inputs.path(table))
    files_per_batch = math.ceil(len(inputs[table].inputFiles()) / n_batches)
    return read_table_stream(spark, table, inputs.path(table), files_per_batch)


def replay_scans(inputs: Inputs, n_batches: int) -> DataFrame:
    """Replay both scan tables as one stream with a ``kind`` column."""
    return combine_scans(
        {kind: replay(inputs, f"{kind}_moves", n_batches) for kind in SCAN_KINDS}
    )
