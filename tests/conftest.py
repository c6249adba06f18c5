import os
import re
import uuid
from pathlib import Path

import pytest

from staygrade.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        # Unix socket paths are limited to about 100 characters.
        "spark.python.unix.domain.socket.dir": "/tmp",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Allow tests to override the shared checkpoint directory.
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(setting):
    """Disable AQE coalescing so small shuffles span several partitions, as they would at scale."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def steps_of(spark, setting, monkeypatch):
    """Return a function that lists the physical operators of a query's writes and collects.

    Automatic broadcast joins are disabled.
    """
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    df_class, plans = type(spark.range(0)), []

    def capture_plan(action):
        def wrapper(df):
            mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
                "formatted"
            )
            plans.append(df._jdf.queryExecution().explainString(mode))
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "collect", capture_plan(df_class.collect))

    def get_plan_operators(query, data_dir):
        query(spark, data_dir).collect()
        return re.findall(
            r"^\(\d+\) (\w+)(.*?)\n\n", "\n".join(plans), re.MULTILINE | re.DOTALL
        )

    return get_plan_operators


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount ``tmp_path`` at a ViewFS URI that only the Hadoop FileSystem API can open."""
    mount_table = uuid.uuid4().hex
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./shared"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/shared"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
