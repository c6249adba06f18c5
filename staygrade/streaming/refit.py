"""Incrementally refit the linear model from separate feature and label streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staygrade.functions.columns import column
from staygrade.listings import RATING
from staygrade.models.linear import LinearModel
from staygrade.models.moments import Moments, compute_moments
from staygrade.operators.joins import join_labels
from staygrade.operators.projections import union_tagged
from staygrade.plans.model_store import RatingModel
from staygrade.sources import editions
from staygrade.sources.keyed_tables import read_keyed, upsert
from staygrade.sources.scratch import materialize, scratch_scope
from staygrade.streaming.sinks import for_each_batch


def refit_linear(
    features_df: DataFrame,
    labels_df: DataFrame,
    model_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish the exact least-squares fit of all labelled rows after each batch that adds any.

    Unmatched feature and label rows are buffered in a keyed table, with no timeout, and deleted
    once matched; ids are unique on each side. Cumulative moments are saved with the model, so no
    labelled row is read twice. The model and the table each record their last batch id, which
    makes replaying a batch after a restart idempotent.
    """
    spark = features_df.sparkSession
    features = [name for name in features_df.columns if name != "id"]
    columns = [*features, RATING]
    unmatched_path = _unmatched_rows_path(model_path)

    def update_model(labelled_df: DataFrame, batch_id: int) -> None:
        model_version = editions.find_latest(spark, model_path)
        if (
            _includes_batch(model_version, batch_id)
            or (moments := compute_moments(labelled_df, columns)) is None
        ):
            return
        if model_version:
            moments = (
                Moments.unpack(columns, model_version.details["moments"]) + moments
            )
        model = RatingModel(LinearModel.from_moments(moments, features, RATING))
        model.save(
            spark, model_path, batch_id=batch_id, moments=moments.pack().tolist()
        )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buffer_version = editions.find_latest(spark, unmatched_path)
        if _includes_batch(buffer_version, batch_id):
            return
        incoming_df = materialize(batch_df)
        buffered_matches_df = incoming_df.limit(0)
        if buffer_version:
            buffered_df = read_keyed(batch_df.sparkSession, unmatched_path)
            buffered_matches_df = materialize(
                buffered_df.join(incoming_df.select("id"), "id", "semi")
            )
        combined_df = incoming_df.unionByName(buffered_matches_df)
        labelled_df = join_labels(
            combined_df.filter("side = 'x'").select("id", *map(column, features)),
            combined_df.filter("side = 'y'").select("id", RATING),
        )
        update_model(labelled_df, batch_id)
        unmatched_df = incoming_df.join(labelled_df.select("id"), "id", "anti")
        upsert(
            unmatched_df,
            unmatched_path,
            ["id"],
            removed=buffered_matches_df,
            batch_id=batch_id,
        )

    return for_each_batch(
        union_tagged({"x": features_df, "y": labels_df}, "side"),
        process_batch,
        model_path,
        trigger_interval,
    )


def read_unmatched_rows(spark: SparkSession, model_path: str) -> DataFrame:
    """Read the rows that ``refit_linear`` has not matched yet; ``side`` is ``x`` or ``y``."""
    return read_keyed(spark, _unmatched_rows_path(model_path))


def _unmatched_rows_path(model_path: str) -> str:
    return f"{model_path}.waiting"


def _includes_batch(version: editions.Edition | None, batch_id: int) -> bool:
    return version is not None and version.details["batch_id"] >= batch_id
