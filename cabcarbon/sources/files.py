"""Directory listings and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabcarbon.session import TASK_BYTES, tune_partitions_by_size

_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")
_FOOTER_BATCH_SIZE = 1000
_FOOTER_THREADS = 32
_LARGE_FILE_BYTES = 2 * TASK_BYTES
_SCHEMA_CONVERTER = (
    "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter"
)


class Folder:
    """A folder on the session's Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._java_class = partial(getattr, spark._jvm)
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._root = self._hadoop_path(self.path)
        self._system = self._root.getFileSystem(self._settings)

    @property
    def name(self) -> str:
        """The last component of the folder's fully qualified path."""
        return self._system.makeQualified(self._root).getName()

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's non-hidden entries."""
        if not self._system.exists(self._root):
            return []
        return self._visible_paths(self._system.listStatus(self._root))

    def inside(self, names: Sequence[str]) -> list[str]:
        """List the entries' children as sorted relative paths. A file yields its own path."""
        return self._visible_paths(self._list(names)) if names else []

    def relative(self, paths: Iterable[str]) -> list[str]:
        """Convert fully qualified Hadoop paths to sorted paths relative to this folder."""
        root = f"{self._system.makeQualified(self._root).toString().rstrip('/')}/"
        return sorted(path.removeprefix(root) for path in paths)

    def fingerprint(self) -> str | None:
        """Hash a file's size and modification time, or a folder's entry names and total size."""
        if not self._system.exists(self._root):
            return None
        status = self._system.getFileStatus(self._root)
        metadata = status.getModificationTime() if status.isFile() else self.names()
        size = self._system.getContentSummary(self._root).getLength()
        return hashlib.sha256(json.dumps([metadata, size]).encode()).hexdigest()

    def read_parquet(self, names: Sequence[str], schema: StructType) -> DataFrame:
        """Read only the named entries, including the partition columns from their paths."""
        paths = [
            _GLOB_METACHARACTERS.sub(r"\\\g<0>", f"{self.path}/{name}")
            for name in names
        ]
        options = {"basePath": self.path} if paths else {}
        return tune_partitions_by_size(
            self._spark.read.schema(schema).options(**options).parquet(*paths)
        )

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        target_path = self._child(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def parquet_layouts(self, files: Sequence[str]) -> dict[StructType, list[str]]:
        """Group Parquet files by their Spark schema.

        Reads only the footers, in parallel and skipping row group metadata. Spark's schema
        inference would need one job per file.
        """
        reader = self._java_class("org.apache.parquet.hadoop.ParquetFileReader")
        session_state = self._spark._jsparkSession.sessionState()
        converter = self._java_class(_SCHEMA_CONVERTER)(session_state.conf())
        self._settings.setIfUnset(
            "parquet.metadata.read.parallelism", str(_FOOTER_THREADS)
        )
        files_by_schema: dict[str, list[str]] = {}
        for start in range(0, len(files), _FOOTER_BATCH_SIZE):
            batch = files[start : start + _FOOTER_BATCH_SIZE]
            statuses = self._as_java_list(self._list(batch))
            footers = reader.readAllFootersInParallel(self._settings, statuses, True)
            for index, name in enumerate(batch):
                parquet_schema = (
                    footers.get(index)
                    .getParquetMetadata()
                    .getFileMetaData()
                    .getSchema()
                )
                files_by_schema.setdefault(
                    converter.convert(parquet_schema).json(), []
                ).append(name)
        return {
            StructType.fromJson(json.loads(schema_json)): names
            for schema_json, names in files_by_schema.items()
        }

    # Each Py4J call is a round trip, so path lists are passed to and from the JVM as one string.

    def _list(self, names: Iterable[str]) -> Any:
        string_utils = self._java_class("org.apache.hadoop.util.StringUtils")
        joined_paths = "\n".join(f"{self.path}/{name}" for name in names)
        return self._system.listStatus(
            string_utils.stringToPath(string_utils.getStrings(joined_paths, "\n"))
        )

    def _as_java_list(self, array: Any) -> Any:
        scala_seq = self._java_class("scala.Predef").genericWrapArray(array)
        return (
            self._java_class("scala.jdk.CollectionConverters")
            .SeqHasAsJava(scala_seq)
            .asJava()
        )

    def _visible_paths(self, statuses: Any) -> list[str]:
        """Return paths relative to this folder, excluding those that Spark treats as hidden."""
        hadoop_paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        string_utils = self._java_class("org.apache.hadoop.util.StringUtils")
        paths = string_utils.join("\n", self._as_java_list(hadoop_paths)).split("\n")
        visible_paths = (
            path for path in paths if path and path.rpartition("/")[2][0] not in "_."
        )
        return self.relative(visible_paths)

    def _child(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")


def reads_large_files(df: DataFrame) -> bool:
    """Return whether any input file is large enough that one row group could overload a task."""
    jvm = df.sparkSession._jvm
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")
    java_uri = getattr(jvm, "java.net.URI")
    hadoop_conf = df.sparkSession._jsparkSession.sessionState().newHadoopConf()
    paths = (hadoop_path(java_uri(name)) for name in df.inputFiles())
    sizes = (
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
    return any(size > _LARGE_FILE_BYTES for size in sizes)


@contextmanager
def new_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique output path, deleting any partial output if the block raises."""
    folder = Folder(spark, f"{prefix}w{uuid.uuid4().hex}")
    try:
        yield folder.path
    except Exception:
        folder._system.delete(folder._root, True)
        raise


class Journal:
    """A single-writer log of numbered JSON records. The latest record is the current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def __len__(self) -> int:
        """Count records by binary search; a streaming journal is too long to list every batch."""

        def is_missing(index: int) -> bool:
            return not self._folder.has(_record_file_name(index))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
        )

    def last(self) -> dict[str, Any] | None:
        length = len(self)
        return self._folder.read_json(_record_file_name(length - 1)) if length else None

    def append(self, record: dict[str, Any]) -> None:
        self._folder.write_json(_record_file_name(len(self)), record)


def _record_file_name(index: int) -> str:
    return f"{index:010d}.json"
