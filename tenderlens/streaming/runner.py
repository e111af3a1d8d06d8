"""Run streaming queries with the available-now trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tenderlens.storage.folders import Folder
from tenderlens.storage.workspace import scratch

BatchHandler = Callable[[DataFrame, int], None]


def run_available_now(
    stream: DataFrame, root: Folder, batch_handler: BatchHandler
) -> None:
    """Call `batch_handler` with each available micro-batch and its ID, then stop.

    Progress is checkpointed in `<root>/checkpoint`. On restart, Spark replays an interrupted batch
    with the same ID and rows, so committing versions by batch ID gives exactly-once semantics.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(root.spark):
            batch_handler(batch_df, batch_id)

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", (root / "checkpoint").path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
