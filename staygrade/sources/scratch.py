"""Store intermediate results in a shared scratch directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from staygrade.sources.filesystem import NewCheckpoint, NewFolder

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staygrade-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root, for outputs with no explicit destination."""
    return NewFolder(spark, get_scratch_root(spark), prefix).path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    The copy is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application
    exit. Using Parquet rather than a checkpoint allows column pruning and gives the planner
    accurate size statistics.
    """
    spark = df.sparkSession
    staging_dir = NewFolder(spark, get_scratch_root(spark), "stage")
    df.write.parquet(staging_dir.path)
    if (scope := _SCOPE.get()) is None:
        staging_dir.discard_at_exit()
    else:
        scope.callback(staging_dir.discard)
    return spark.read.schema(df.schema).parquet(staging_dir.path)


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy when the block exits. Suits large temporary data."""
    staging_dir = NewFolder(df.sparkSession, get_scratch_root(df.sparkSession), "stage")
    try:
        df.write.parquet(staging_dir.path)
        yield df.sparkSession.read.schema(df.schema).parquet(staging_dir.path)
    finally:
        staging_dir.discard()


def checkpoint(spark: SparkSession, rdd: RDD) -> NewCheckpoint:
    """Mark an RDD for checkpointing: its next job saves it and truncates its lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))
    return NewCheckpoint(spark, rdd)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the data materialized in a block when it exits. Intended for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield
