"""Directory-based tables on any Hadoop-compatible file system.

A cluster may disable Hadoop's ``_SUCCESS`` marker, so a write is only considered complete once it has a
*commit record*: a small, immutable JSON file that is written atomically after the data.
"""

import json
from bisect import bisect_left
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Preserve microsecond precision for timestamps in JSON and CSV files.
TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}

_COMMIT_FILE = "_commit.json"


class Folder:
    """Wrapper for the Hadoop file system operations that Spark's readers and writers don't cover."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._system.exists(self._location)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._system.exists(self._location.suffix(f"/{name}"))

    def size(self) -> int:
        """Return the total size in bytes of the directory or file at this path, or 0 if it doesn't exist."""
        return (
            self._system.getContentSummary(self._location).getLength()
            if self.exists()
            else 0
        )

    def is_complete(self) -> bool:
        """Return whether a write to this directory has been committed."""
        return self.has(_COMMIT_FILE)

    def commit(self, record: dict | None = None, name: str = _COMMIT_FILE) -> None:
        """Write a commit record. Raise ``FileExistsError`` if another writer committed first."""
        temp_path = self._location.suffix(f"/_draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(record or {}).encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(
            temp_path, self._location.suffix(f"/{name}")
        ):
            raise FileExistsError(f"could not commit {self.path}/{name}")

    def record(self, name: str = _COMMIT_FILE) -> dict:
        """Read a record written by ``commit``."""
        stream = self._system.open(self._location.suffix(f"/{name}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory doesn't exist."""
        entries = (
            self._system.listStatus(self._location)
            if self._system.exists(self._location)
            else []
        )
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName())[0] not in "._"
        )

    def child(self, name: str) -> "Folder":
        """Return the subdirectory with the given name."""
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        self._system.mkdirs(self._location)

    def move_into(self, parent: "Folder") -> None:
        """Move the directory and its contents into ``parent``."""
        parent.create()
        if not self._system.rename(
            self._location, parent._location.suffix(f"/{self._location.getName()}")
        ):
            raise OSError(f"could not move {self.path} into {parent.path}")


class CommitLog:
    """Sequentially numbered commit records for a mutable table. The latest record describes the full table."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/_commits")
        # Commit numbers are contiguous, so an exponential search finds the latest without listing the whole log.
        bound = 1
        while self._folder.has(f"{bound - 1}.json"):
            bound *= 2
        self.count = bisect_left(
            range(bound - 1),
            True,
            bound // 2,
            key=lambda n: not self._folder.has(f"{n}.json"),
        )
        self.newest = (
            self._folder.record(f"{self.count - 1}.json") if self.count else {}
        )

    def add(self, record: dict) -> None:
        """Append a commit record to the log."""
        self._folder.commit(record, f"{self.count}.json")
        self.count, self.newest = self.count + 1, record


def unique_dir_name(prefix: str) -> str:
    """Return a unique directory name for a write attempt, so that retries need no cleanup."""
    return f"{prefix}-{uuid4().hex[:12]}"


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a new version of a table and read it back. Readers see the previous version until the commit."""
    log = CommitLog(df.sparkSession, path)
    version_dir = unique_dir_name(f"edition-{log.count}")
    df.write.parquet(f"{path}/{version_dir}")
    log.add({"folder": version_dir, "schema": df.schema.jsonValue()})
    return read_published(df.sparkSession, path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest table version committed by ``publish``."""
    if not (commit := CommitLog(spark, path).newest):
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
        f"{path}/{commit['folder']}"
    )


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    null_cols = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*null_cols).limit(0)


def read_or_compute(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    compute: Callable[[], DataFrame],
) -> DataFrame:
    """Read the table at ``path``, computing and writing it first if no previous run has committed it."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not Folder(spark, path).is_complete():
        compute().select(*schema.names).write.parquet(path, mode="overwrite")
        Folder(spark, path).commit()
    return spark.read.schema(schema).parquet(path)
