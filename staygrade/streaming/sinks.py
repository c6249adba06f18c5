"""Streaming sinks that neither lose nor duplicate output across restarts.

Each query stores its checkpoint next to its output. Without ``trigger_interval`` it processes the
available data and stops, for scheduled jobs; with an interval like ``"1 minute"`` it keeps running.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staygrade.sources.keyed_tables import upsert


def get_checkpoint_path(path: str) -> str:
    return f"{path}.checkpoint"


def _start_query(
    writer: DataStreamWriter, path: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", get_checkpoint_path(path))
        .trigger(**trigger)
        .start()
    )


def append_to(df: DataFrame, path: str, trigger_interval: str | None) -> StreamingQuery:
    """Append to a Parquet table. Spark's commit log hides the files of an uncommitted batch."""
    return _start_query(
        df.writeStream.format("parquet").option("path", path), path, trigger_interval
    )


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    path: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. The last one may be replayed after a restart."""
    return _start_query(
        df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        path,
        trigger_interval,
    )


def upsert_into(
    aggregated_df: DataFrame,
    path: str,
    keys: Sequence[str],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Keep a keyed table in sync with a streaming aggregate, upserting only the changed rows."""
    return for_each_batch(
        aggregated_df,
        lambda batch_df, _: upsert(batch_df, path, keys),
        path,
        trigger_interval,
        "update",
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    queries = list(queries)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
