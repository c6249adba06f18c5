"""Read and write a version's five datasets: train/test features and labels, and the full table."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from staygrade.functions.columns import quoted
from staygrade.functions.metrics import residual
from staygrade.listings import RATING, VERSION
from staygrade.operators.evaluation import SPLITS
from staygrade.operators.joins import join_labels
from staygrade.operators.projections import union_tagged
from staygrade.session import ensure_huge_method_limit, run_in_parallel
from staygrade.sources import csv_files, editions, filesystem
from staygrade.sources.plain_files import write_plain_csv
from staygrade.sources.scratch import materialize
from staygrade.sources.tables import read_table, table_path


def version_path(folder: str, name: str) -> str:
    """Return the path of a named output, validating the name to prevent path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"{name!r} is not a usable version name")
    return f"{folder}/{name}"


def write_datasets(
    edition: editions.Edition,
    version: str,
    df: DataFrame,
    features: Sequence[str],
    file_format: str = "csv",
) -> list[str]:
    """Write a DataFrame with a ``split`` column as the five datasets and return their names.

    Every dataset keeps ``id`` as the join key for features and labels, since row order is not
    preserved.
    """
    x_columns = ["id", *map(quoted, features)]
    y_columns = ["id", RATING]
    datasets = {f"{version}_processed": df.selectExpr(*x_columns, RATING)}
    for split in SPLITS:
        split_df = df.filter(col("split") == split)
        datasets[f"{version}_X_{split}"] = split_df.selectExpr(*x_columns)
        datasets[f"{version}_y_{split}"] = split_df.selectExpr(*y_columns)
    edition.write_all(datasets, file_format)
    return list(datasets)


def write_plain_datasets(
    edition: editions.Edition, version: str, df: DataFrame, headers: Mapping[str, str]
) -> None:
    """Write each of the five datasets as a single CSV file, naming features by ``headers``.

    Only the processed table keeps ``id``; X and y files are aligned by row position.
    The manifest lists the file names under ``plain_files``.
    """
    all_headers = {"id": "id", **headers, RATING: RATING}
    ordered_headers = {
        name: all_headers[name] for name in ("id", *df.columns) if name in all_headers
    }
    files = {f"{version}_processed.csv": (df, ordered_headers)}
    for split in SPLITS:
        split_df = df.filter(col("split") == split)
        files[f"{version}_X_{split}.csv"] = split_df, headers
        files[f"{version}_y_{split}.csv"] = split_df, {RATING: RATING}
    write_tasks = (
        partial(write_plain_csv, *files[name], "id", edition.path(name))
        for name in files
    )
    run_in_parallel(edition.spark, *write_tasks)
    edition.details.update(plain_files=list(files), features=list(headers))


@dataclass(frozen=True)
class SplitData:
    """Features and labels keyed by split, with provenance metadata."""

    x: dict[str, DataFrame]
    y: dict[str, DataFrame]
    # Source fingerprint. Changes whenever the data is replaced, so stale results are not reused.
    origin: Any = None
    # Featurizer config that maps raw listings to these features, if a preparation job published them.
    featurizer: dict | None = None
    # Whether ``id`` is the row position, because the source files have no ids.
    by_position: bool = False

    def __post_init__(self) -> None:
        if mismatched := set(self.x["train"].columns) ^ set(self.x["test"].columns):
            raise ValueError(
                f"train and test features differ in {', '.join(sorted(mismatched))}"
            )

    @property
    def features(self) -> list[str]:
        return [name for name in self.x["train"].columns if name != "id"]

    def pairs(self, split: str) -> DataFrame:
        return join_labels(self.x[split], self.y[split])

    def all_pairs(self) -> DataFrame:
        """Union the labeled rows of both splits, tagged with a ``split`` column."""
        return union_tagged({split: self.pairs(split) for split in SPLITS}, "split")

    def score(self, split: str, predict: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return ``id``, ``y_true``, ``y_pred`` and ``residual`` for a split.

        Predicting before joining the labels keeps the feature columns out of the join.
        """
        joined_df = join_labels(
            predict(self.x[split]).select("id", "y_pred"), self.y[split]
        )
        scored_df = joined_df.select("id", col(RATING).alias("y_true"), "y_pred")
        return scored_df.withColumn("residual", residual())


def load_split(spark: SparkSession, data_dir: str, version: str = VERSION) -> SplitData:
    """Load the train/test split of a published version.

    ``data_dir`` may instead directly contain the four CSV files read by ``load_plain_files``, or
    the Parquet tables ``x_train``, ``y_train``, ``x_test`` and ``y_test``. Those tables are treated
    as a single version, regardless of the version name.
    """
    ensure_huge_method_limit(spark)
    if any(
        filesystem.exists(spark, path)
        for path in _plain_paths(data_dir, version).values()
    ):
        return load_plain_files(spark, data_dir, version)
    if filesystem.exists(spark, table_path(data_dir, "x_train")):
        names = [f"{kind}_{split}" for kind in "xy" for split in SPLITS]
        tables = run_in_parallel(
            spark, *(partial(read_table, spark, data_dir, name) for name in names)
        )
        signatures = [
            filesystem.signature(spark, table_path(data_dir, name)) for name in names
        ]
        return SplitData(
            dict(zip(SPLITS, tables[:2])), dict(zip(SPLITS, tables[2:])), signatures
        )
    edition = editions.require_latest(spark, version_path(data_dir, version))
    if "plain_files" in edition.details:
        data = load_plain_files(spark, edition.folder, version)
        x = {
            split: df.toDF("id", *edition.details["features"])
            for split, df in data.x.items()
        }
        return replace(
            data, x=x, origin=edition.folder, featurizer=edition.details["featurizer"]
        )
    x, y = (
        {split: edition.read(f"{version}_{kind}_{split}") for split in SPLITS}
        for kind in "Xy"
    )
    return SplitData(x, y, edition.folder, edition.details.get("featurizer"))


def load_plain_files(
    spark: SparkSession, folder: str, version: str = VERSION
) -> SplitData:
    """Load ``<version>_X_train.csv``, ``_y_train``, ``_X_test`` and ``_y_test``.

    The files have headers but no ids: X and y are aligned by record number, which becomes ``id``.
    Each y file has a single column, the rating. Raises if a file is missing or the X and y record
    counts differ.
    """
    paths = _plain_paths(folder, version)
    signatures = [filesystem.signature(spark, path) for path in paths.values()]

    def read_with_ids(path: str) -> DataFrame:
        df = csv_files.read_csv(spark, path, default=DoubleType())
        return materialize(df.drop("file", "id").withColumnRenamed("record_no", "id"))

    tables = dict(
        zip(
            paths,
            run_in_parallel(
                spark, *(partial(read_with_ids, path) for path in paths.values())
            ),
        )
    )
    for split in SPLITS:
        if len(tables["y", split].columns) != 2:
            raise ValueError(f"{paths['y', split]} must have one column")
        x_count, y_count = (tables[kind, split].count() for kind in "Xy")
        if x_count != y_count:
            raise ValueError(
                f"{paths['X', split]} has {x_count} records, but its labels are {y_count}"
            )
    x = {split: tables["X", split] for split in SPLITS}
    y = {split: tables["y", split].toDF("id", RATING) for split in SPLITS}
    return SplitData(x, y, signatures, by_position=True)


def _plain_paths(folder: str, version: str) -> dict[tuple[str, str], str]:
    return {
        (kind, split): version_path(folder, f"{version}_{kind}_{split}.csv")
        for kind in "Xy"
        for split in SPLITS
    }
