"""Parquet tables with idempotent appends, so batches can be safely replayed."""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from tidegauge.core.files import CommitLog, Folder, unique_dir_name, empty_df
from tidegauge.core.workspace import write_with_metrics
from tidegauge.session import max_group_rows

# Append-only streaming sink.


@dataclass(frozen=True)
class MicroBatchSink:
    """A sink partitioned by batch ID, so a replayed micro-batch overwrites only its own partitions."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its partitions."""
        batch_df = df.select(
            *StructType.fromDDL(self.schema).names, F.lit(batch_id).alias("batch_id")
        )
        partition_cols = [*self.partition_by, "batch_id"]
        Folder(self.spark, self.path).create()
        (
            batch_df.hint("rebalance", *partition_cols)
            .write.option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(self.path, mode="overwrite")
        )

    def read(self) -> DataFrame:
        """Read all batches, or return an empty DataFrame if none has been written."""
        if not Folder(self.spark, self.path).exists():
            return empty_df(self.spark, self.schema)
        schema = StructType.fromDDL(self.schema)
        df = self.spark.read.schema(schema).parquet(self.path).select(*schema.names)
        # Empty partition values are read back as null. Partition columns are never null, so restore the empty strings.
        string_cols = [
            name
            for name in self.partition_by
            if isinstance(schema[name].dataType, StringType)
        ]
        return df.fillna("", string_cols) if string_cols else df


# Merge-on-read table: updates are appended as changes, so write cost is proportional to batch size.

# Number of segments at one level that are compacted into a single segment at the next level.
COMPACTION_FAN_IN = 8
# A segment's bucket count is a power of two, so each of its buckets is a union of these fine-grained buckets.
MAX_BUCKETS = 1 << 16

# Maps column names to inclusive ranges of integers, strings, or timestamps in microseconds.
KeyRanges = Mapping[str, Sequence[Sequence]]


@dataclass(frozen=True)
class Segment:
    """Commit log metadata for a directory holding the changes from batches ``first`` through ``last``."""

    folder: str
    first: int
    last: int
    rows: int
    ranges: dict[str, list]
    bucket_count: int
    buckets: list[int]

    def overlaps(self, key_ranges: KeyRanges) -> bool:
        """Return whether the segment's min/max range overlaps a requested range for every given column."""

        def intersects(left: Sequence, right: Sequence) -> bool:
            return (
                None not in (*left, *right)
                and left[0] <= right[1]
                and right[0] <= left[1]
            )

        return all(
            any(intersects(self.ranges[name], r) for r in ranges)
            for name, ranges in key_ranges.items()
        )

    def folders(self, fine_buckets: Collection[int] | None) -> list[str]:
        """Return the directories covering the given fine-grained buckets, or all directories for None."""
        if self.bucket_count == 1:
            return [self.folder] if self.rows else []
        selected = (
            self.buckets
            if fine_buckets is None
            else (bucket % self.bucket_count for bucket in fine_buckets)
        )
        return [
            f"{self.folder}/_bucket={bucket}"
            for bucket in sorted(set(selected) & set(self.buckets))
        ]


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table of change segments merged on read. A commit log tracks the live segments, avoiding directory listings.

    ``merge`` reduces changes to the current rows, and must give the same result if first applied to a subset.
    Segments are immutable and only visible once committed, so a crash never loses committed rows.
    Compaction limits the number of live segments and rewrites each row a logarithmic number of times;
    without ``merge``, the table is append-only and never compacted. Concurrent writers are not supported.

    Reads use data skipping: files are sorted by the ``sorted_by`` columns, and the commit log stores their
    min/max values per segment. With ``bucketed_by``, large segments are hash-partitioned on those columns.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    sorted_by: Sequence[str] = ()
    bucketed_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self.merge(self.changes()) if self.merge else self.changes()

    def changes(
        self,
        before: int | None = None,
        within: KeyRanges | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the unmerged rows of all segments, or only of those that end ``before`` a batch ID.

        ``within`` and ``buckets`` prune directories that can't match. Rows in the remaining ones are not filtered.
        """
        candidates = (
            segment
            for segment in self.segments()
            if before is None or segment.last < before
        )
        return self._rows(
            [segment for segment in candidates if segment.overlaps(within or {})],
            buckets,
        )

    def segments(self) -> list[Segment]:
        """Return the live segments in batch order. Each batch belongs to exactly one segment."""
        return _get_live_segments(CommitLog(self.spark, self.path))

    def bucket(self) -> Column:
        """Return an expression for a row's fine-grained bucket ID."""
        return F.pmod(F.xxhash64(*self.bucketed_by), F.lit(MAX_BUCKETS))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch, using the next batch ID by default. Replaying a committed batch ID is a no-op.

        Bucketed tables run a count on ``df`` before writing it.
        """
        log = CommitLog(self.spark, self.path)
        next_batch_id = max(
            (segment.last + 1 for segment in _get_live_segments(log)), default=0
        )
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id >= next_batch_id:
            existing_segments = self._compacted(_get_live_segments(log), batch_id)
            new_segment = self._write(
                df, batch_id, batch_id, df.count() if self.bucketed_by else 0
            )
            log.add(
                {
                    "segments": [
                        asdict(segment) for segment in (*existing_segments, new_segment)
                    ]
                }
            )

    def superseded(self) -> list[str]:
        """List the directories replaced by compaction or a retry. They can be deleted once no reader uses them."""
        live = {segment.folder: segment.last for segment in self.segments()}
        matches = (
            re.fullmatch(r"batches-\d+-(\d+)-\w+", name)
            for name in Folder(self.spark, self.path).names()
        )
        candidates = (
            match[0]
            for match in matches
            if match and int(match[1]) <= max(live.values(), default=-1)
        )
        return [f"{self.path}/{name}" for name in candidates if name not in live]

    def _compacted(self, live: list[Segment], batch_id: int) -> list[Segment]:
        span = 1
        while batch_id and batch_id % (span * COMPACTION_FAN_IN) == 0:
            span *= COMPACTION_FAN_IN
        to_compact = [segment for segment in live if segment.first >= batch_id - span]
        if len(to_compact) < 2 or not self.merge:
            return live
        max_rows = sum(segment.rows for segment in to_compact)
        return [
            *live[: -len(to_compact)],
            self._write(
                self.merge(self._rows(to_compact)),
                to_compact[0].first,
                batch_id - 1,
                max_rows,
            ),
        ]

    def _rows(
        self, segments: list[Segment], buckets: Collection[int] | None = None
    ) -> DataFrame:
        paths = [
            f"{self.path}/{folder}"
            for segment in segments
            for folder in segment.folders(buckets)
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_df(self.spark, self.schema)
        )

    def _write(
        self, df: DataFrame, first_batch_id: int, last_batch_id: int, max_rows: int
    ) -> Segment:
        folder = unique_dir_name(f"batches-{first_batch_id}-{last_batch_id}")
        bucket_count = 1
        while self.bucketed_by and bucket_count < min(
            max_rows / max_group_rows(self.spark), MAX_BUCKETS
        ):
            bucket_count *= 2
        df, partition_cols = df.select(*StructType.fromDDL(self.schema).names), []
        stat_exprs = {"_rows": F.count("*")} | {
            name: key_range_agg(df, name) for name in self.sorted_by
        }
        if bucket_count > 1:
            df = df.withColumn("_bucket", self.bucket() % bucket_count).hint(
                "rebalance", "_bucket"
            )
            partition_cols, stat_exprs["_buckets"] = ["_bucket"], F.collect_set(
                "_bucket"
            )

        def write_segment(observed_df: DataFrame) -> DataFrame:
            observed_df.write.partitionBy(*partition_cols).parquet(
                f"{self.path}/{folder}"
            )
            return self.spark.read.schema(observed_df.schema).parquet(
                f"{self.path}/{folder}"
            )

        sort_cols = [*partition_cols, *self.sorted_by]
        _, stats = write_with_metrics(
            df.sortWithinPartitions(*sort_cols) if sort_cols else df,
            write_segment,
            stat_exprs,
        )
        ranges = {name: list(stats[name]) for name in self.sorted_by}
        buckets = sorted(stats.get("_buckets", [0]))
        return Segment(
            folder,
            first_batch_id,
            last_batch_id,
            stats["_rows"],
            ranges,
            bucket_count,
            buckets,
        )


def key_range_agg(df: DataFrame, col_name: str) -> Column:
    """Return an aggregate expression for a column's ``[min, max]`` range, as used in ``KeyRanges``."""
    key = (
        F.unix_micros(col_name)
        if isinstance(df.schema[col_name].dataType, TimestampType)
        else F.col(col_name)
    )
    return F.array(F.min(key), F.max(key))


def _get_live_segments(log: CommitLog) -> list[Segment]:
    return [Segment(**fields) for fields in log.newest.get("segments", [])]
