"""Publish a group of outputs atomically as immutable, versioned snapshots called *editions*.

Each run writes a new numbered edition under the output path and commits it by writing a manifest
last. Readers use the latest edition with a manifest, so they never see a partial write. Older
editions are not deleted, so in-progress scans are unaffected. No directory is renamed, which suits
object stores. Concurrent writers to the same output are not supported.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staygrade.session import run_in_parallel
from staygrade.sources import filesystem

MANIFEST = "manifest.json"
_EDITION_NAME = re.compile(r"([0-9]{10})-[0-9a-f]+")
# Standard CSV: escape quotes by doubling and preserve whitespace. Other formats ignore these options.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class Edition:
    """A directory of named tables, with a manifest of schemas and JSON metadata (``details``)."""

    spark: SparkSession
    folder: str
    tables: dict[str, dict]
    details: dict[str, Any]

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        by: tuple[str, ...] = (),
    ) -> None:
        """Write a table to this edition, partitioned by the ``by`` columns."""
        writer = df.write.format(file_format).options(**_CSV_OPTIONS)
        (writer.partitionBy(*by) if by else writer).save(self.path(name))
        self.tables[name] = {"format": file_format, "schema": df.schema.jsonValue()}

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Write several tables in parallel."""
        write_tasks = (
            partial(self.write, name, df, file_format) for name, df in tables.items()
        )
        run_in_parallel(self.spark, *write_tasks)

    def read(self, name: str) -> DataFrame:
        """Read a table with its stored schema, failing on malformed CSV records."""
        reader = self.spark.read.format(self.tables[name]["format"]).schema(
            self.schema(name)
        )
        return reader.options(**_CSV_OPTIONS, mode="FAILFAST").load(self.path(name))

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    def sibling(self, name: str) -> Self:
        """Load another committed edition of the same output."""
        folder = f"{self.folder.rpartition('/')[0]}/{name}"
        return type(self)(
            self.spark,
            folder,
            **filesystem.read_json(self.spark, f"{folder}/{MANIFEST}"),
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])


def _list_edition_names(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in filesystem.list_child_names(spark, path)
        if _EDITION_NAME.fullmatch(name)
    ]


@contextmanager
def publish(spark: SparkSession, path: str, **details: Any) -> Iterator[Edition]:
    """Yield a new edition and commit it only if the block exits without an error.

    With ``appends=True`` it appends to the earlier editions instead of replacing them.
    """
    names = _list_edition_names(spark, path)
    sequence_number = int(_EDITION_NAME.fullmatch(names[-1])[1]) + 1 if names else 1
    folder = filesystem.NewFolder(spark, path, f"{sequence_number:010d}")
    edition = Edition(spark, folder.path, {}, details)
    if details.get("appends"):
        # Merge edition lists of equal size, like carries in a binary counter, so that listing
        # n editions reads at most log2(n) + 1 manifests.
        merged_names = [edition.name]
        previous = find_latest(spark, path)
        while previous and len(previous.details["listed"]) <= len(merged_names):
            merged_names = merged_names + previous.details["listed"]
            previous = _previous_append_edition(previous)
        details.update(listed=merged_names, listed_before=previous and previous.name)
    try:
        yield edition
    except Exception:
        folder.discard()
        raise
    manifest = {"tables": edition.tables, "details": edition.details}
    filesystem.write_json(spark, edition.path(MANIFEST), manifest)


def publish_details(spark: SparkSession, path: str, **details: Any) -> Edition:
    """Publish a metadata-only edition."""
    with publish(spark, path, **details) as edition:
        return edition


def iter_editions(spark: SparkSession, path: str) -> Iterator[Edition]:
    """Yield the committed editions of an output, newest first."""
    for name in reversed(_list_edition_names(spark, path)):
        manifest_path = f"{path}/{name}/{MANIFEST}"
        if filesystem.exists(spark, manifest_path):
            yield Edition(
                spark, f"{path}/{name}", **filesystem.read_json(spark, manifest_path)
            )


def find_latest(spark: SparkSession, path: str) -> Edition | None:
    """Return the latest committed edition, or ``None`` if there is none."""
    return next(iter_editions(spark, path), None)


def find_latest_with_settings(
    spark: SparkSession, path: str, settings: dict
) -> Edition | None:
    """Return the latest edition if its ``settings`` match, so callers can skip recomputing it."""
    edition = find_latest(spark, path)
    return edition if edition and edition.details.get("settings") == settings else None


def require_latest(spark: SparkSession, path: str) -> Edition:
    """Return the latest committed edition, or raise ``FileNotFoundError``."""
    edition = find_latest(spark, path)
    if edition is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return edition


def _previous_append_edition(edition: Edition) -> Edition | None:
    name = edition.details["listed_before"]
    return edition.sibling(name) if name else None


def _appended_names(edition: Edition | None) -> Iterator[str]:
    while edition:
        yield from edition.details["listed"]
        edition = _previous_append_edition(edition)


def read_all(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table across all editions, which must be published with ``appends=True``."""
    latest = require_latest(spark, path)
    table_paths = (
        f"{path}/{edition_name}/{name}" for edition_name in _appended_names(latest)
    )
    return spark.read.schema(latest.schema(name)).parquet(*table_paths)


def list_superseded(spark: SparkSession, path: str) -> list[str]:
    """List directories no new reader will open: superseded editions and orphans of killed runs.

    Retention is up to the data owner; the library does not delete them.
    """
    latest = require_latest(spark, path)
    is_append = latest.details.get("appends")
    active_names = set(
        _appended_names(latest) if is_append else latest.details.get("layers", ())
    )
    names = _list_edition_names(spark, path)
    return [
        f"{path}/{name}"
        for name in names
        if name < latest.name and name not in active_names
    ]
