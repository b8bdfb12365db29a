"""Run streaming queries that write to output tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearthlog.session import apply_session_defaults
from hearthlog.sources import scratch
from hearthlog.sources.inputs import stream_input
from hearthlog.sources.outputs import Outputs

BatchUpdate = Callable[[DataFrame, Outputs, str], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream.

    By default the query processes all available data and stops, which suits scheduled runs. With an `interval` such as
    `"5 minutes"` it keeps running on a processing-time trigger.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def follow(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_input(
            apply_session_defaults(spark), data_dir, name, self.files_per_batch
        )


AVAILABLE_NOW = Pace()


def run(
    stream: DataFrame,
    name: str,
    outputs: Outputs,
    process_batch: BatchUpdate,
    pace: Pace = AVAILABLE_NOW,
    output_mode: str = "append",
) -> None:
    """Call `process_batch(batch, outputs, tag)` for each micro-batch.

    On restart, Spark replays the unfinished batch with the same tag. Tables skip a tag they have already committed, so
    each batch is applied exactly once.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch.temporary(batch.sparkSession):
            process_batch(
                batch, Outputs(batch.sparkSession, outputs.folder), f"batch-{batch_id}"
            )

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{outputs.folder}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
