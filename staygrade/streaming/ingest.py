"""Ingest CSV exports from a landing directory, processing each file exactly once."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from staygrade.session import create_local_df
from staygrade.sources import editions, exports, filesystem
from staygrade.sources.keyed_tables import read_keyed, upsert
from staygrade.sources.scratch import scratch_scope
from staygrade.streaming.sinks import get_checkpoint_path, for_each_batch

logger = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_TABLES = ("records", "quarantine", "unreadable")
_COUNT_COLUMNS = ("n_records", "n_loaded", "n_rejected", "n_short")


def ingest_exports(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Append typed records from new exports, quarantine malformed records, and log every file.

    Files must arrive in the landing directory atomically, for example by a rename. A file whose
    path does not encode a city and file id is skipped with a warning.

    The stream carries only file paths. Each micro-batch passes them to the batch reader, which can
    split one large file across many tasks.
    """
    filesystem.require_path(spark, landing_dir)
    source_path = filesystem.escape_glob(landing_dir)
    loads_path = f"{output_dir}/loads"

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        source_files_df = _read_batch_file_paths(
            spark, get_checkpoint_path(loads_path), batch_id
        )
        log_df = _build_empty_file_log(
            source_files_df.filter(exports.is_export_path(col("file")))
        )
        # Safe to collect: a batch has at most files_per_batch paths.
        is_export_by_path = dict(
            batch_df.select("path", exports.is_export_path(col("path"))).collect()
        )
        if invalid_paths := [
            path for path, is_export in is_export_by_path.items() if not is_export
        ]:
            logger.warning(
                "skipped files that do not lie at %s: %s",
                exports.EXPORT_GLOB,
                invalid_paths,
            )
        if valid_paths := [
            path for path, is_export in is_export_by_path.items() if is_export
        ]:
            parsed = exports.read_export_files(spark, valid_paths)
            log_df = parsed.log.unionByName(log_df.join(parsed.log, "file_id", "anti"))
            settings = {"batch_id": batch_id}
            if not editions.find_latest_with_settings(spark, loads_path, settings):
                with editions.publish(
                    spark, loads_path, appends=True, settings=settings
                ) as edition:
                    edition.write_all({name: getattr(parsed, name) for name in _TABLES})
        upsert(log_df, f"{output_dir}/log", ["file_id"])

    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    stream_df = reader.option("pathGlobFilter", exports.EXPORT_NAMES).load(source_path)
    return for_each_batch(stream_df.select("path"), process_batch, loads_path, every)


def _read_batch_file_paths(
    spark: SparkSession, checkpoint_path: str, batch_id: int
) -> DataFrame:
    """Read a micro-batch's ``file`` URIs from the file source's metadata log.

    Zero-byte files produce no rows, so this log is the only way to find them without listing the
    whole directory.
    """
    log_path = f"{checkpoint_path}/sources/0/{batch_id}"
    log_path = log_path if filesystem.exists(spark, log_path) else f"{log_path}.compact"
    entries_df = spark.read.schema("path string, batchId long").json(
        filesystem.escape_glob(log_path)
    )
    return entries_df.filter(col("batchId") == batch_id).selectExpr("path AS file")


def _build_empty_file_log(files_df: DataFrame) -> DataFrame:
    return exports.with_export_keys(files_df).withColumns(
        dict.fromkeys(_COUNT_COLUMNS, lit(0).cast("long"))
    )


def read_loaded(
    spark: SparkSession, output_dir: str, table: str = "records"
) -> DataFrame:
    """Read the ``records``, ``quarantine`` or ``unreadable`` table across all loads so far."""
    return editions.read_all(spark, f"{output_dir}/loads", table)


def read_load_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per file, with its total, loaded, rejected and short record counts."""
    if editions.find_latest(spark, f"{output_dir}/log") is None:
        return _build_empty_file_log(create_local_df(spark, [], "file string"))
    return read_keyed(spark, f"{output_dir}/log")
