"""Validate raw listings and quarantine rows that would fail strict type conversion."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, inline, when

from staygrade.operators.projections import require_columns, union_tagged
from staygrade.plans import cleaning
from staygrade.sources import editions
from staygrade.sources.tables import validate_listing_schema


def validate(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    output_dir: str,
    strict: bool = False,
) -> editions.Edition:
    """Validate named sources in a single pass. Rows are identified by ``row_key``.

    The edition's ``rows`` table is partitioned into ``status=accepted`` and ``status=quarantined``
    and lists each row's parse errors in ``reasons``. The ``problems`` table has one row per
    unparseable value. In strict mode, a fatal parse error fails the job and nothing is published.
    """
    for name, df in sources.items():
        require_columns(df.columns, ["row_key"], name)
    listings_df = union_tagged(
        {name: validate_listing_schema(df, name) for name, df in sources.items()},
        "source",
    )
    if strict:
        listings_df = cleaning.fail_on_unparseable(listings_df)
    has_fatal_error = array_contains("reasons.fatal", True)
    listings_df = listings_df.withColumn("reasons", cleaning.find_parse_errors())
    listings_df = listings_df.withColumn(
        "status", when(has_fatal_error, "quarantined").otherwise("accepted")
    )
    with editions.publish(spark, output_dir) as edition:
        edition.write("rows", listings_df, by=("status",))
        errors_df = edition.read("rows").select("source", "row_key", inline("reasons"))
        edition.write("problems", errors_df)
    return edition
