"""Path utilities and small metadata files on any Hadoop-compatible file system."""

import json
import re
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

# Every load writes its rows to several layers, and this codec uses about 25% less storage than Spark's default.
TABLE_CODEC = "zstd"


def get_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``, using the session's credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, since the catalog and the file system resolve relative paths differently."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every input path as a glob pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``directory`` that match a glob pattern, or an empty list if it does not exist."""
    file_system, glob_path = get_hadoop_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(glob_path) or []
    )


class Journal:
    """An append-only log of JSON entries numbered from 1, one per file. Entries are immutable and written atomically.

    A missing directory is treated as an empty journal; any other read error is raised.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._file_system, self._location = get_hadoop_path(spark, folder)

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Uses binary search to avoid listing a long journal."""
        upper_bound = 1
        while self._holds(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda number: not self._holds(number),
            )
            - 1
        )

    def read(self, number: int) -> dict:
        stream = self._file_system.open(self._entry(number))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        number = self.last_number()
        return self.read(number) if number else {}

    def record(self, entry: dict) -> None:
        """Append ``entry`` unless it equals the latest entry."""
        if self.latest() != json.loads(json.dumps(entry)):
            self.write(self.last_number() + 1, entry)

    def write(self, number: int, entry: dict) -> None:
        """Commit entry ``number``. Raises ``FileExistsError`` if another writer has already committed that number."""
        temp_path = self._location.suffix(f"/_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        if self._holds(number) or not self._file_system.rename(
            temp_path, self._entry(number)
        ):
            raise FileExistsError(
                f"Entry {number} of {self.folder} was written by another job"
            )

    def _holds(self, number: int) -> bool:
        return self._file_system.exists(self._entry(number))

    def _entry(self, number: int) -> Any:
        return self._location.suffix(f"/{number:010d}.json")
