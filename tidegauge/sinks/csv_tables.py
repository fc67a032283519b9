"""Wide CSV tables with per-table label columns, all written by a single Spark job.

Spark's CSV writer supports only one header per job, so lines are rendered as text here. Large tables are
split across several files, each with its own header. ``<path>/tables`` holds one directory per table,
``<path>/columns`` lists each table's label names, and ``<path>/layout`` stores the shared keys and schema.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from tidegauge.core.lookups import Lookup
from tidegauge.core.workspace import run_concurrently
from tidegauge.functions import csv_line, parse_time, utc_wall_time
from tidegauge.session import core_count
from tidegauge.sources.text_formats import CSV_HEADERS, TABLE_CSV_OPTIONS

_LAYOUT_SCHEMA = "keys array<string>, leading string"


@dataclass(frozen=True)
class CsvTables:
    """A set of CSV tables, one per distinct value of the string partition columns ``keys``.

    Every table starts with the columns of the DDL schema ``leading``, the first of which is a non-null
    timestamp. Their header names come from ``CSV_HEADERS``. One column per ``label_map`` key follows.
    """

    path: str
    keys: Sequence[str]
    leading: str
    rows_per_file: int = 200_000

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "CsvTables":
        """Open the tables previously written to ``path``. Raises an error if there are none."""
        return cls(
            path, *spark.read.schema(_LAYOUT_SCHEMA).json(f"{path}/layout").first()
        )

    def write(
        self,
        series: DataFrame,
        points_of: Callable[[DataFrame], DataFrame] | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Overwrite all tables, sorting each file by ``order``. ``series`` is evaluated twice.

        ``points_of`` explodes each series into about ``points`` rows, so labels are rendered only
        once per series. If omitted, each row of ``series`` is treated as a single point.
        """
        spark = series.sparkSession
        with_counts = series if points_of else series.withColumn("points", F.lit(1))
        layouts = Lookup(
            self._layouts(with_counts),
            self.keys,
            files=F.coalesce(F.sum("_files"), F.lit(0)),
        )
        tasks = max(
            core_count(spark), layouts.measured["files"] - layouts.measured["count"] + 1
        )

        label_cells = csv_line(
            F.transform("label_names", lambda name: F.col("label_map")[name])
        )
        rendered = layouts.attach_to(series).withColumn(
            "_labels", F.when(F.size("label_names") > 0, label_cells)
        )
        data_lines = self._lines(points_of(rendered) if points_of else rendered, order)
        lines = data_lines.unionByName(
            self._headers(layouts.rows), allowMissingColumns=True
        )
        # Assign each of a table's files to a different partition, so every file gets exactly one header.
        lines = lines.repartitionById(
            tasks, F.pmod(F.hash(*self.keys) + F.col("_file"), F.lit(tasks)).cast("int")
        )
        lines = lines.sortWithinPartitions(*self.keys, "_is_data", *order).select(
            *self.keys, "_line"
        )
        shared_layout = spark.range(1, numPartitions=1).select(
            F.lit([*self.keys]).alias("keys"), F.lit(self.leading).alias("leading")
        )
        writer = (
            lines.write.option("partitionOverwriteMode", "static")
            .partitionBy(*self.keys)
            .mode("overwrite")
        )
        run_concurrently(
            spark,
            lambda: writer.text(f"{self.path}/tables"),
            lambda: layouts.rows.drop("_files").write.json(
                f"{self.path}/columns", mode="overwrite"
            ),
            lambda: shared_layout.write.json(f"{self.path}/layout", mode="overwrite"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all tables into one DataFrame with the keys, leading columns, ``label_map`` and JSON ``labels``."""
        ts_field, *other_fields = StructType.fromDDL(self.leading)
        key_schema = ", ".join(f"{key} string" for key in self.keys)
        columns = spark.read.schema(f"{key_schema}, label_names array<string>").json(
            f"{self.path}/columns"
        )
        layouts = Lookup(
            columns, self.keys, width=F.coalesce(F.max(F.size("label_names")), F.lit(0))
        )

        label_cols = [
            f"_label{index}" for index in range(max(layouts.measured["width"], 1))
        ]
        schema = ", ".join(
            f"{name} string"
            for name in [
                ts_field.name,
                *(field.name for field in other_fields),
                *label_cols,
            ]
        )
        lines = spark.read.load(
            f"{self.path}/tables", "csv", f"{schema}, {key_schema}", **TABLE_CSV_OPTIONS
        )
        data_rows = lines.where(
            F.col(ts_field.name) != CSV_HEADERS[ts_field.name]
        ).fillna("", list(self.keys))
        label_map = F.map_from_arrays(
            "label_names", F.slice(F.array(*label_cols), 1, F.size("label_names"))
        )
        return layouts.attach_to(data_rows).select(
            *self.keys,
            parse_time(ts_field.name).alias(ts_field.name),
            *(F.col(field.name).cast(field.dataType) for field in other_fields),
            F.map_filter(label_map, lambda name, value: value.isNotNull()).alias(
                "label_map"
            ),
            F.to_json(F.map_filter(label_map, lambda name, value: value != "")).alias(
                "labels"
            ),
        )

    def _layouts(self, series: DataFrame) -> DataFrame:
        """Compute the sorted label names and output file count for each table."""
        name_sets = series.groupBy(
            *self.keys, F.map_keys("label_map").alias("names")
        ).agg(F.sum("points").alias("points"))
        label_names = name_sets.select(
            "*", F.posexplode_outer("names").alias("at", "name")
        )
        file_count = F.ceil(
            F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, F.col("points")))
            / self.rows_per_file
        )
        return label_names.groupBy(*self.keys).agg(
            F.sort_array(F.collect_set("name")).alias("label_names"),
            file_count.alias("_files"),
        )

    def _headers(self, layouts: DataFrame) -> DataFrame:
        leading_names = F.lit(
            [CSV_HEADERS[name] for name in StructType.fromDDL(self.leading).names]
        )
        header = [
            F.lit(False).alias("_is_data"),
            csv_line(F.concat(leading_names, "label_names")).alias("_line"),
        ]
        return layouts.select(
            *self.keys,
            F.explode(F.sequence(F.lit(0), F.col("_files") - 1)).alias("_file"),
            *header,
        )

    def _lines(self, points: DataFrame, order: Sequence[str]) -> DataFrame:
        ts_field, *other_fields = leading_schema = StructType.fromDDL(self.leading)
        cells = [
            F.coalesce(utc_wall_time(ts_field.name).cast("string"), F.lit("")),
            *map(_csv_cell, other_fields),
        ]
        line_cols = [
            F.pmod(F.xxhash64(*leading_schema.names, *order), "_files").alias("_file"),
            F.lit(True).alias("_is_data"),
            F.concat_ws(",", *cells, "_labels").alias("_line"),
        ]
        return points.select(*self.keys, *order, *line_cols)


def _csv_cell(field: StructField) -> Column:
    """Format a leading column as a CSV cell. Numeric values never need quoting."""
    text = F.col(field.name).cast("string")
    return (
        F.coalesce(text, F.lit(""))
        if isinstance(field.dataType, NumericType)
        else csv_line(F.array(text))
    )
