"""Run streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from dockcast.sources.tables import Table


def run_available_now(
    stream: DataFrame, target: Table, process_batch: Callable[[DataFrame], object]
) -> None:
    """Call ``process_batch`` on each micro-batch of data that arrived since the last run, then stop.

    The checkpoint is stored with the target table, so a restart resumes after the last completed batch and replays
    at most one. Handlers merge by key, so replays are idempotent. Their state is the stored table itself: late rows
    are never dropped, and no watermark is needed to bound state in executor memory.
    """
    (
        stream.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", target.create().progress_folder())
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
