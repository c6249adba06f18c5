"""Small-file I/O and directory listings through Spark's Hadoop FileSystem API."""

import json
import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import Any

from pyspark import RDD
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def require_path(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve an existing path against the default file system and any mount table."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of several per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def signature(spark: SparkSession, path: str) -> list:
    """Return the path, size, file count and modification time, used to detect a replaced input."""
    require_path(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return [path, summary.getLength(), summary.getFileCount(), modified_at]


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, json.dumps(value).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by writing a temporary file and renaming it."""
    fs, target = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(temp_path, target):
        raise OSError(f"could not create {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class NewFolder:
    """A new, uniquely named directory. The library deletes only these and its own checkpoints."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:16]}"
        self._spark = spark
        self._system, self._location = _get_fs_and_path(spark, self.path)

    def hand_over(self, folder: str, suffix: str) -> None:
        """Move the files ending in ``suffix`` into ``folder``, each one atomically."""
        _, target = _get_fs_and_path(self._spark, folder)
        for status in self._system.listStatus(self._location):
            source = status.getPath()
            if source.getName().endswith(suffix) and not self._system.rename(
                source, target
            ):
                raise OSError(f"could not move {source.getName()} to {folder}")

    def join(self, names: Sequence[str], path: str) -> None:
        """Concatenate the named files in this directory into a new file, created atomically."""
        fs, (_, target) = self._system, _get_fs_and_path(self._spark, path)
        temp_path, *files = (
            _get_fs_and_path(self._spark, f"{self.path}/{name}")[1]
            for name in ["all", *names]
        )
        files = [file for file in files if fs.getFileStatus(file).getLen()]
        hadoop = self._spark._jvm.org.apache.hadoop
        if fs.hasPathCapability(temp_path, "fs.capability.paths.concat"):
            sources = self._spark.sparkContext._gateway.new_array(
                hadoop.fs.Path, len(files)
            )
            sources[:] = files
            fs.create(temp_path, False).close()
            fs.concat(temp_path, sources)
        else:
            with closing(fs.create(temp_path, False)) as output_stream:
                for file in files:
                    with closing(fs.open(file)) as input_stream:
                        hadoop.io.IOUtils.copyBytes(
                            input_stream, output_stream, 1 << 16
                        )
        if fs.exists(target) or not fs.rename(temp_path, target):
            raise OSError(f"could not create {path}")

    def discard(self) -> None:
        self._system.delete(self._location, True)

    def discard_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        self._system.deleteOnExit(self._location)


class NewCheckpoint:
    """An RDD's first checkpoint, written to a new directory by the next job on that RDD."""

    def __init__(self, spark: SparkSession, rdd: RDD) -> None:
        if rdd.isCheckpointed():
            raise ValueError("the RDD already has a checkpoint")
        self._spark, self._rdd = spark, rdd
        rdd.checkpoint()

    @property
    def written(self) -> bool:
        return self._rdd.isCheckpointed()

    def discard(self) -> None:
        if self.written:
            fs, hadoop_path = _get_fs_and_path(
                self._spark, self._rdd.getCheckpointFile()
            )
            fs.delete(hadoop_path, True)
