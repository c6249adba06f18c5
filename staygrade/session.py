"""SparkSession defaults and helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # By default, listing a batch of exports launches one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # The JVM won't JIT-compile larger methods, which codegen emits for rows of a hundred features.
    HUGE_METHOD_LIMIT_KEY: "8000",
    # Streaming queries retain one state key per row indefinitely, so store their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a call site for every Column makes wide projections three times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class ResourceLimit(NamedTuple):
    """A limit on data collected into one process. Exceeding it is an error; nothing is truncated.

    The limit is read from the session config so that all jobs in a run use the same value.
    """

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))

    def exceeded(self, spark: SparkSession, description: str) -> ValueError:
        return ValueError(
            f"{description} exceeded {self.setting}, which is {self.of(spark)}"
        )


# Maximum features in a prepared table or a linear fit, which holds a features-by-features matrix.
MAX_FEATURES = ResourceLimit("spark.staygrade.maxFeatures", 2048)
# Maximum features in a sparse linear fit, which sends one value per feature to every task.
MAX_SPARSE_FEATURES = ResourceLimit("spark.staygrade.maxSparseFeatures", 1 << 22)
# Maximum groups (splits, folds or cities), each of which needs a features-by-features matrix.
MAX_GROUPS = ResourceLimit("spark.staygrade.maxGroups", 100)
# Maximum size of one boosting round's trees, or of the part of a model that tasks hold at a time.
MAX_MODEL_BYTES = ResourceLimit("spark.staygrade.maxModelBytes", 128 << 20)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. On a cluster, let spark-submit set ``master``."""
    builder = SparkSession.builder.appName("staygrade").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_huge_method_limit(spark: SparkSession) -> None:
    """Set ``HUGE_METHOD_LIMIT_KEY`` on an externally created session, unless it is already set.

    Without it, the JVM interprets the code generated for wide rows. The setting persists for the
    rest of the session.
    """
    if spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(HUGE_METHOD_LIMIT_KEY, DEFAULT_SPARK_CONF[HUGE_METHOD_LIMIT_KEY])


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model coefficients, via Arrow to avoid Python tasks."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


@contextmanager
def in_background(
    spark: SparkSession, threads: int
) -> Iterator[Callable[[Callable], Future]]:
    """Yield a function that submits a Spark action to a background thread pool.

    Waits for all actions on exit, even if the block raises, so none keeps writing after a failure.
    """
    futures = []
    with ThreadPoolExecutor(threads) as pool:

        def submit(action: Callable[[], Any]) -> Future:
            thread_target = inheritable_thread_target(spark)(action)
            futures.append(pool.submit(copy_context().run, thread_target))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with in_background(spark, max(len(actions), 1)) as submit:
        futures = list(map(submit, actions))
    return [future.result() for future in futures]
