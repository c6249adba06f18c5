"""Measure feature drift between new listings and a linear model's training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, try_divide

from staygrade.operators.ordering import running_total
from staygrade.operators.projections import long_form, union_tagged
from staygrade.plans.model_store import RatingModel
from staygrade.session import create_local_df
from staygrade.sources.scratch import materialize


def feature_drift(
    model: RatingModel, train_df: DataFrame, raw_feed_df: DataFrame
) -> DataFrame:
    """Compute per-feature drift between a linear model's training features and new raw listings.

    ``distance`` is the exact two-sample Kolmogorov-Smirnov statistic. ``shift`` is the change in
    the mean in training standard deviations, and ``effect`` is the resulting change in the mean
    prediction. Indicator features are labelled with their original value. These metrics are null
    if the feed is empty.
    """
    linear = model.regressor
    encoder = model.featurizer.encoder
    datasets = {"train": train_df, "feed": model.featurize(raw_feed_df)}
    values_df = union_tagged(
        {side: long_form(df, linear.features) for side, df in datasets.items()}, "side"
    )
    count_exprs = (count_if(col("side") == side).alias(side) for side in datasets)
    counts_df = materialize(values_df.groupBy("column_name", "value").agg(*count_exprs))
    n_train = linear.scaler.n_rows
    n_feed = counts_df.agg(F.sum("feed")).first()[0] // len(linear.features)

    feed_share = try_divide(col("feed"), lit(n_feed))
    share_diff = col("train") / n_train - feed_share
    metrics_df = (
        running_total(counts_df, share_diff, by=["column_name"], order_by=["value"])
        .groupBy("column_name")
        .agg(
            F.sum(col("value") * feed_share).alias("feed_mean"),
            F.max(F.abs("running")).alias("distance"),
        )
    )

    labels = {ind.name: ind.label for ind in encoder.indicators} if encoder else {}
    params = zip(
        linear.features, linear.scaler.means, linear.scaler.scales, linear.coefficients
    )
    params_df = create_local_df(
        train_df.sparkSession,
        [
            (name, labels.get(name, name), n_train, n_feed, *rest)
            for name, *rest in params
        ],
        "column_name string, feature string, n_train long, n_feed long,"
        " train_mean double, scale double, coefficient double",
    )
    return metrics_df.join(broadcast(params_df), "column_name").selectExpr(
        *("feature", "n_train", "n_feed", "train_mean", "feed_mean", "distance"),
        "(feed_mean - train_mean) / scale AS shift",
        "shift * coefficient AS effect",
    )
