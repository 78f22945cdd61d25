"""Read and write small metadata files on Spark's configured file system. Files are never deleted or overwritten."""

import json
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

BYTES_PER_TASK = 8 << 20


class Folder:
    """A directory on a Hadoop-compatible file system. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same directory in every process."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted names of the entries in a subdirectory."""
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._locate(name))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file. The file must not already exist."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=2, default=str).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.path}/{name}")


def stored_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input directories of ``df``, without executing the query."""
    input_dirs = {unquote(file.rpartition("/")[0]) for file in df.inputFiles()}
    return sum(Folder(df.sparkSession, input_dir).size() for input_dir in input_dirs)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count for ``df`` that bounds the input size per task, with at least one task per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        stored_bytes(df) // BYTES_PER_TASK,
    )
