"""Run a pipeline of corpus stages that resumes after the last completed stage if interrupted."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from staygrade.sources import editions, filesystem
from staygrade.sources.scratch import scratch_scope
from staygrade.sources.tables import read_table, table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

RESULT = "result"


def publish_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str,
    *,
    other_tables: Sequence[str] = (),
) -> dict[str, editions.Edition]:
    """Apply the stages to ``documents``, and publish each stage's ``RESULT`` under its name.

    Each edition's details record ``rows_in`` and ``rows_out``; empty input gives empty editions. A
    stage is skipped if its latest edition was built from the same input, so a rerun resumes. All
    stages rerun when ``documents`` or one of the ``other_tables`` that they read is replaced.
    Code changes are not detected: rename a changed stage to rerun it and all downstream stages.

    A stage's intermediate tables are deleted as soon as it finishes.
    """
    if len(dict(stages)) < len(stages):
        raise ValueError("every stage needs a name of its own")
    input_version = [
        filesystem.signature(spark, table_path(data_dir, table))
        for table in ["documents", *other_tables]
    ]
    docs = read_table(spark, data_dir, "documents")
    published = {}
    for name, stage in stages:
        path = f"{out_dir}/{name}"
        settings = {"input": input_version}
        if not (edition := editions.find_latest_with_settings(spark, path, settings)):
            with scratch_scope(), editions.publish(
                spark, path, settings=settings
            ) as edition:
                edition.write(RESULT, stage(spark, docs, data_dir))
                edition.details.update(
                    rows_in=docs.count(), rows_out=edition.read(RESULT).count()
                )
        published[name] = edition
        docs = edition.read(RESULT)
        input_version = edition.name
    return published
