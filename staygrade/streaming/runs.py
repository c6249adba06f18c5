"""Streaming queries over the logs of in-progress training runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from staygrade.functions.metrics import residual
from staygrade.operators.dedup import deduplicate_stream
from staygrade.operators.early_stopping import (
    PATIENCE,
    patience_verdicts,
    usable_rounds,
)
from staygrade.operators.evaluation import SUMMARY_METRICS
from staygrade.operators.projections import drop_missing
from staygrade.sources.keyed_tables import read_keyed, upsert
from staygrade.streaming.sinks import for_each_batch, upsert_into


def update_run_metrics(
    predictions_df: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain error metrics per run and split, deduplicating predictions without a watermark."""
    valid_df = drop_missing(predictions_df, ["y_true", "y_pred"])
    metrics_df = (
        deduplicate_stream(
            valid_df.select("run_id", "id", "split", "y_true", "y_pred"),
            ["run_id", "id"],
        )
        .groupBy("run_id", "split")
        .agg(
            count("*").alias("n_rows"),
            *(metric().alias(name) for name, metric in SUMMARY_METRICS.items()),
            F.max(F.abs(residual())).alias("max_abs_error"),
        )
    )
    return upsert_into(metrics_df, path, ["run_id", "split"], trigger_interval)


def update_early_stop_signals(
    log_df: DataFrame,
    output_dir: str,
    patience: int = PATIENCE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each run's early-stopping decision in the ``verdicts`` table.

    A late-arriving round can change a decision, so the history is stored in ``rounds`` and each
    batch recomputes the affected runs. Both writes are upserts, so batch replays are idempotent.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert(batch_df.distinct(), f"{output_dir}/rounds", ["run_id", "round_no"])
        rounds_df = read_keyed(batch_df.sparkSession, f"{output_dir}/rounds")
        affected_df = rounds_df.join(
            batch_df.select("run_id").distinct(), "run_id", "semi"
        )
        upsert(
            patience_verdicts(affected_df, patience),
            f"{output_dir}/verdicts",
            ["run_id"],
        )

    return for_each_batch(
        usable_rounds(log_df), process_batch, f"{output_dir}/verdicts", trigger_interval
    )
