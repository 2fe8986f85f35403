"""Run a streaming query into a table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pantrylens.sources.folders import Folder
from pantrylens.sources.scratch import Scratch


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise it stops after processing
    all available input.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    folder: Folder,
    config: Pace,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run the query, calling ``write_batch`` with each micro-batch's new and updated rows and its batch ID.

    After a restart, Spark can replay the last batch with the same ID, so ``write_batch`` must skip IDs it has
    already committed. Each batch is first materialized to a scratch table, so streaming state is updated
    exactly once no matter how many times ``write_batch`` reads the rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(folder.spark) as scratch:
            write_batch(scratch.keep(batch_df), batch_id)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", (folder / "checkpoint").path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
