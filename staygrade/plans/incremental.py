"""Incrementally update stored listing tables from batches of the delivery feed."""

import math
from collections.abc import Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from staygrade.listings import LISTING_COLUMNS
from staygrade.operators.dedup import keep_first, keep_latest, row_digest
from staygrade.operators.ordering import row_positions, join_positions
from staygrade.operators.projections import nan_to_null
from staygrade.plans import cleaning
from staygrade.session import run_in_parallel
from staygrade.sources import editions
from staygrade.sources.keyed_tables import read_keyed, upsert

LISTING_KEY = ("city", "listing_id")
CAPTURE_ORDER = ("captured_at", "delivery_id")
RECORD_COLUMNS = ("city", *LISTING_COLUMNS)


def batch_by_arrival(feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a backlog of deliveries into batches of roughly equal size, oldest first."""
    probabilities = [i / n_batches for i in range(1, n_batches)]
    bounds = [
        -math.inf,
        *feed.approxQuantile("delivery_id", probabilities, 0.01),
        math.inf,
    ]
    delivery_id = col("delivery_id").cast("double")
    return [
        feed.filter((delivery_id > low) & (delivery_id <= high))
        for low, high in pairwise(bounds)
    ]


class CurrentListings:
    """Table of the latest record for each listing. A merge writes only changed listings."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._listings = f"{folder}/listings"
        self._quarantine = f"{folder}/quarantine"

    def start(self, cities: Mapping[str, DataFrame]) -> None:
        """Initialize an empty table with the last row for each listing in its city file."""
        if editions.find_latest(self.spark, self._listings):
            return
        records = cleaning.union_cities(cities).select(
            *RECORD_COLUMNS,
            lit(None).cast("timestamp_ntz").alias("captured_at"),
            lit(None).cast("long").alias("delivery_id"),
            "row_no",
        )
        self._set_aside(records)
        latest = keep_latest(
            records.filter("listing_id IS NOT NULL"), LISTING_KEY, ["row_no"]
        )
        upsert(
            latest.drop("row_no").withColumn("status", lit("kept")),
            self._listings,
            LISTING_KEY,
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert the latest capture of each listing, replacing the entire row.

        Stale captures and retries are ignored, so batches can arrive out of order or be replayed.
        """
        captured_at = col("captured_at").cast("timestamp_ntz")
        incoming = nan_to_null(feed).select(*RECORD_COLUMNS, captured_at, "delivery_id")
        matched = self.read().join(
            incoming.select(*LISTING_KEY).distinct(), list(LISTING_KEY), "semi"
        )
        existing = matched.select(
            *LISTING_KEY,
            struct(*CAPTURE_ORDER).alias("stored"),
            col("status").alias("was"),
        )
        latest = keep_latest(
            incoming.filter("listing_id IS NOT NULL"), LISTING_KEY, CAPTURE_ORDER
        )
        # Rows from the initial load have nulls in both ordering columns, so they sort first.
        is_newer = col("stored").isNull() | (struct(*CAPTURE_ORDER) > col("stored"))
        status = when(col("was").isin("kept", "updated"), "updated").otherwise(
            "inserted"
        )
        changes = latest.join(existing, list(LISTING_KEY), "left").filter(is_newer)
        changes = changes.withColumn("status", status).drop("stored", "was")
        run_in_parallel(
            self.spark,
            partial(
                self._set_aside, incoming.withColumn("row_no", lit(None).cast("long"))
            ),
            partial(upsert, changes, self._listings, LISTING_KEY),
        )

    def read(self) -> DataFrame:
        """Return the listings, each with a ``status`` of kept, updated or inserted."""
        return read_keyed(self.spark, self._listings)

    def quarantined(self) -> DataFrame:
        """Return the file rows and deliveries quarantined for a null ``listing_id``."""
        return read_keyed(self.spark, self._quarantine)

    def _set_aside(self, df: DataFrame) -> None:
        missing_id_df = df.filter("listing_id IS NULL").distinct()
        upsert(missing_id_df, self._quarantine, ["city", "row_no", "delivery_id"])


class DistinctListings:
    """Append-only table of distinct listing records with stable ids.

    Each edition appends ``rows`` and tracks the ``deliveries`` it assigned ids to, whether or not
    they were appended. Each row stores the SHA-256 of its record, so an append only has to scan
    that column of the table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def start(self, cities: Mapping[str, DataFrame]) -> None:
        """Initialize an empty table with the deduplicated city rows."""
        if editions.find_latest(self.spark, self.folder):
            return
        raw = cleaning.union_cities(cities)
        ids = row_positions(raw, cleaning.ROW_ORDER)
        records = join_positions(cleaning.drop_repeats(raw), ids)
        records = records.drop(*cleaning.ROW_ORDER).withColumn(
            "delivery_id", lit(None).cast("long")
        )
        self._add(
            _with_digest(records), records.select("delivery_id").limit(0), ids.count()
        )

    def append(self, feed: DataFrame) -> None:
        """Assign ids to new deliveries and append the records not already in the table."""
        existing = self.read()
        next_id = editions.require_latest(self.spark, self.folder).details["next_id"]
        processed = editions.read_all(self.spark, self.folder, "deliveries")
        unprocessed = (
            feed.select("delivery_id").distinct().join(processed, "delivery_id", "anti")
        )
        ids = row_positions(unprocessed, ["delivery_id"]).withColumn(
            "id", col("id") + next_id
        )

        incoming = nan_to_null(feed).select(*RECORD_COLUMNS, "delivery_id")
        deduplicated = _with_digest(
            join_positions(keep_first(incoming, ["delivery_id"]), ids)
        )
        new_records = deduplicated.join(
            existing.select("digest").distinct(), "digest", "anti"
        )
        aligned = existing.limit(0).unionByName(new_records, allowMissingColumns=True)
        self._add(aligned, ids.select("delivery_id"), next_id + ids.count())

    def read(self) -> DataFrame:
        """Return all records. ``delivery_id`` is null for those loaded from the city files."""
        return editions.read_all(self.spark, self.folder, "rows")

    def _add(self, records: DataFrame, delivery_ids: DataFrame, next_id: int) -> None:
        with editions.publish(
            self.spark, self.folder, appends=True, next_id=next_id
        ) as edition:
            edition.write_all({"rows": records, "deliveries": delivery_ids})


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("digest", row_digest(df, RECORD_COLUMNS))
