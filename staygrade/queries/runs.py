"""Metrics, diagnostics and reports for previous training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit

from staygrade.functions.metrics import residual
from staygrade.models.search import PARAMETERS
from staygrade.operators import evaluation
from staygrade.operators.early_stopping import patience_verdicts, usable_rounds
from staygrade.operators.sketches import approx_quantiles
from staygrade.plans import run_reports
from staygrade.queries.inputs import (
    PRESENT_SQL,
    WITHOUT_NAN_SQL,
    render_sql_for_columns,
)
from staygrade.sources.keyed_tables import read_keyed, upsert
from staygrade.sources.scratch import new_scratch_path
from staygrade.sources.tables import read_table

RUN_AND_SPLIT = ("run_id", "split")
RESIDUAL_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _read_predictions(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    return run_reports.usable_predictions(
        read_table(spark, data_dir, "run_predictions"), split
    )


USABLE_PREDICTIONS_SQL = f"""(
    SELECT DISTINCT run_id, id, split, y_true, y_pred, y_true - y_pred AS error
    FROM run_predictions WHERE {render_sql_for_columns(PRESENT_SQL, ["y_true", "y_pred"], " AND ")})"""
USABLE_ROUNDS_SQL = f"""(
    SELECT DISTINCT run_id, round_no, val_rmse
    FROM run_rounds WHERE {render_sql_for_columns(PRESENT_SQL, ["val_rmse"])})"""
_TEST_ROWS = f"(FROM {USABLE_PREDICTIONS_SQL} WHERE split = 'test')"
_BIN = "if(hi = lo, 0, least(floor(({} - lo) / (hi - lo) * 20), 19))::INTEGER"


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R-squared for each run and split."""
    return evaluation.regression_metrics(
        _read_predictions(spark, data_dir), RUN_AND_SPLIT
    )


REGRESSION_METRICS_SQL = f"""
    SELECT run_id, split, count(*) AS n_rows, avg(error * error) AS mse, sqrt(mse) AS rmse,
           avg(abs(error)) AS mae,
           if(min(y_true) = max(y_true), (mae = 0)::DOUBLE, 1 - mse / var_pop(y_true)) AS r2
    FROM {USABLE_PREDICTIONS_SQL} GROUP BY run_id, split"""


def prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max actual and predicted ratings, for axis limits and range checks."""
    return evaluation.value_range(_read_predictions(spark, data_dir), RUN_AND_SPLIT)


PREDICTION_RANGE_SQL = f"""
    SELECT run_id, split, min(y_true) AS actual_min, max(y_true) AS actual_max,
           min(y_pred) AS predicted_min, max(y_pred) AS predicted_max,
           min(least(y_true, y_pred)) AS joint_min, max(greatest(y_true, y_pred)) AS joint_max
    FROM {USABLE_PREDICTIONS_SQL} GROUP BY run_id, split"""


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first ten test predictions with the actual ratings."""
    return evaluation.preview_predictions(
        _read_predictions(spark, data_dir, "test"), ["run_id"]
    )


PREDICTION_PREVIEW_SQL = f"""
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY id)::INTEGER AS position, id,
           y_true AS actual, y_pred AS predicted, error AS difference
    FROM {_TEST_ROWS} QUALIFY position <= 10"""


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's test residuals, binned by predicted rating."""
    return evaluation.residual_profile(
        _read_predictions(spark, data_dir, "test"), ["run_id"]
    )


RESIDUAL_PROFILE_SQL = f"""
    SELECT run_id, {render_sql_for_columns(_BIN, ["y_pred"])} AS bin, count(*) AS n_rows,
           avg(y_pred) AS mean_predicted, avg(error) AS mean_residual,
           stddev_pop(error) AS sd_residual
    FROM (SELECT *, min(y_pred) OVER run AS lo, max(y_pred) OVER run AS hi
          FROM {_TEST_ROWS} WINDOW run AS (PARTITION BY run_id))
    GROUP BY ALL"""


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of actual versus predicted test ratings for each run."""
    return evaluation.actual_vs_predicted(
        _read_predictions(spark, data_dir, "test"), ["run_id"]
    )


ACTUAL_VS_PREDICTED_SQL = f"""
    SELECT run_id, {render_sql_for_columns(_BIN, ["y_true"])} AS actual_bin,
           {render_sql_for_columns(_BIN, ["y_pred"])} AS predicted_bin, count(*) AS n_rows, lo, hi
    FROM (SELECT *, min(least(y_true, y_pred)) OVER run AS lo,
                 max(greatest(y_true, y_pred)) OVER run AS hi
          FROM {_TEST_ROWS} WINDOW run AS (PARTITION BY run_id))
    GROUP BY ALL"""


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate residual quantiles per run and split, to show the tails that averages hide."""
    residuals = _read_predictions(spark, data_dir).withColumn("residual", residual())
    probabilities = [percent / 100 for percent in RESIDUAL_PERCENTS]
    percents = lit(list(RESIDUAL_PERCENTS)).alias("percent")
    quantile_points = inline(arrays_zip(percents, col("quantiles").alias("residual")))
    quantiles_df = approx_quantiles(residuals, RUN_AND_SPLIT, "residual", probabilities)
    return quantiles_df.select(*RUN_AND_SPLIT, quantile_points, "n_rows")


def early_stop_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best round and the round at which early stopping would have ended it."""
    rounds = usable_rounds(read_table(spark, data_dir, "run_rounds")).distinct()
    return patience_verdicts(rounds).selectExpr(
        "run_id",
        "best_round",
        "best_val_rmse",
        "coalesce(stop_round, last_round) AS stop_round",
        "stop_round IS NOT NULL AS stopped",
    )


EARLY_STOP_ROUNDS_SQL = f"""
    SELECT run_id, best.round_no AS best_round, best.val_rmse AS best_val_rmse,
           round_no AS stop_round, round_no - best.round_no >= 20 AS stopped
    FROM (SELECT *, min(struct_pack(val_rmse, round_no))
                    OVER (PARTITION BY run_id ORDER BY round_no) AS best
          FROM {USABLE_ROUNDS_SQL})
    QUALIFY 1 = row_number() OVER (PARTITION BY run_id
                                   ORDER BY stopped DESC, if(stopped, round_no, -round_no))"""


def rank_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each version's boosted trials by their lowest validation RMSE."""
    return run_reports.rank_trials(
        *_read_tables(spark, data_dir, "model_runs", "run_rounds")
    )


RANK_TRIALS_SQL = f"""
    SELECT run_id, version,
           row_number() OVER (PARTITION BY version ORDER BY val_rmse NULLS LAST, run_id)::INTEGER
           AS rank, val_rmse, round_no
    FROM model_runs
    LEFT JOIN (FROM {USABLE_ROUNDS_SQL}
               QUALIFY 1 = row_number() OVER (PARTITION BY run_id ORDER BY val_rmse, round_no))
    USING (run_id)
    WHERE model = 'boosted'"""


def trial_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one row per run into the trial table and read it back."""
    tables = _read_tables(
        spark, data_dir, "model_runs", "run_predictions", "run_rounds"
    )
    path = new_scratch_path(spark, "trial-table")
    upsert(run_reports.trial_table(*tables), path, ["run_id"])
    return read_keyed(spark, path)


TRIAL_TABLE_SQL = f"""
    WITH measured AS ({REGRESSION_METRICS_SQL})
    SELECT run_id, version,
           if(model = 'linear', version || '_linear_regression',
              printf('n%d_lr%.3f_d%d_sub%.2f_col%.2f_g%.2f_a%.2f_l%.2f',
                     {render_sql_for_columns("{}", PARAMETERS)})) AS run_name,
           {render_sql_for_columns("{}", PARAMETERS)}, {render_sql_for_columns("train.{} AS train_{}", evaluation.SUMMARY_METRICS)},
           {render_sql_for_columns("test.{} AS test_{}", evaluation.SUMMARY_METRICS)}, best_round AS best_iteration
    FROM (SELECT run_id, version, model, {render_sql_for_columns(WITHOUT_NAN_SQL, PARAMETERS)} FROM model_runs)
    LEFT JOIN (FROM measured WHERE split = 'train') AS train USING (run_id)
    LEFT JOIN (FROM measured WHERE split = 'test') AS test USING (run_id)
    LEFT JOIN ({EARLY_STOP_ROUNDS_SQL}) USING (run_id)"""


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's test errors by city and room type."""
    tables = _read_tables(spark, data_dir, "run_predictions", "listings_prepared")
    return run_reports.error_by_segment(*tables)


ERROR_BY_SEGMENT_SQL = f"""
    SELECT run_id, coalesce(city, '(missing)') AS city,
           coalesce(room_type, '(missing)') AS room_type, count(*) AS n_rows, avg(error) AS bias,
           avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
    FROM {_TEST_ROWS} LEFT JOIN listings_prepared USING (id) GROUP BY ALL"""


def trials_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each boosted trial with its version's linear baseline on the same test listings."""
    tables = _read_tables(spark, data_dir, "model_runs", "run_predictions")
    return run_reports.trials_against_baseline(*tables)


TRIALS_AGAINST_BASELINE_SQL = f"""
    WITH test AS {_TEST_ROWS},
    pairs AS (SELECT run_id, min(if(model = 'linear', run_id, NULL)) OVER (PARTITION BY version)
                     AS baseline_run_id FROM model_runs QUALIFY model = 'boosted')
    SELECT own.run_id, baseline_run_id, count(*) AS n_rows, sqrt(avg(own.error ^ 2)) AS rmse,
           sqrt(avg(base.error ^ 2)) AS baseline_rmse,
           count(*) FILTER (abs(own.error) < abs(base.error)) AS n_better,
           count(*) FILTER (abs(own.error) > abs(base.error)) AS n_worse
    FROM pairs JOIN test AS own USING (run_id)
    JOIN test AS base ON base.run_id = baseline_run_id AND base.id = own.id
    GROUP BY ALL"""


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's predictions and residuals to CSV and read them back."""
    output_dir = new_scratch_path(spark, "predictions")
    runs, predictions = _read_tables(spark, data_dir, "model_runs", "run_predictions")
    run_reports.export_predictions(runs, predictions, output_dir)
    exported_df = run_reports.read_export(spark, output_dir)
    return exported_df.select(
        "run_id", "id", "version", "split", "y_true", "y_pred", "residual"
    )


EXPORT_PREDICTIONS_SQL = f"""
    SELECT DISTINCT run_id, id, coalesce(version, 'unknown') AS version, split,
           {render_sql_for_columns(WITHOUT_NAN_SQL, ["y_true", "y_pred", "residual"])}
    FROM (SELECT *, y_true - y_pred AS residual FROM run_predictions)
    LEFT JOIN model_runs USING (run_id)"""


def export_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's train and test metrics to CSV and read them back."""
    output_dir = new_scratch_path(spark, "metrics")
    run_reports.export_metrics(
        read_table(spark, data_dir, "run_predictions"), output_dir
    )
    return run_reports.read_export(spark, output_dir).select(
        "run_id", "metric", *evaluation.SPLITS
    )


EXPORT_METRICS_SUMMARY_SQL = f"""
    SELECT run_id, metric, max(value) FILTER (split = 'train') AS train,
           max(value) FILTER (split = 'test') AS test
    FROM ({REGRESSION_METRICS_SQL}) UNPIVOT (value FOR metric IN (rmse, mae, r2)) GROUP BY ALL"""
