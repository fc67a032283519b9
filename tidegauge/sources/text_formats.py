"""Parse samples from line-based text formats: scraped exposition pages and CSV exports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.columns import evaluate_once
from tidegauge.core.lookups import Lookup, broadcast_if_small
from tidegauge.core.sequences import build_materialised_sequences, build_sequences
from tidegauge.functions import (
    DECIMAL,
    NUMBER,
    csv_cells,
    csv_line,
    from_epoch,
    label_map,
    labels_json,
    full_match,
    parse_decimal,
    parse_time,
    strip,
)

# Numbered lines of text, from a column or from files. Only line feeds are treated as line separators.

# Number of consecutive lines of one document that are parsed by the same task.
LINES_PER_CHUNK = 1024


def split_lines(df: DataFrame, text: str) -> DataFrame:
    """Explode the ``text`` column into one row per ``line``, with a 1-based ``line_no``."""
    lines = df.select(
        "*", F.posexplode(F.split(text, "\n")).alias("line_no", "line")
    ).drop(text)
    return lines.withColumn("line_no", F.col("line_no") + 1)


def read_lines(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read the lines of all files under ``path`` whose names match ``pattern``.

    Columns: ``file_id`` (the file's path), ``file_name``, ``modified_at``, ``line_no`` and ``line``.
    Large files are read in splits, so no task has to hold an entire file in memory.
    """
    raw_lines = spark.read.text(
        path, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file_id"),
        file_name().alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_in_split"),
        F.col("value").alias("line"),
    )
    numbered_lines = build_materialised_sequences(
        raw_lines, ["file_id"], ["_split", "_in_split"]
    ).rows
    return numbered_lines.select(
        "file_id",
        "file_name",
        "modified_at",
        (F.col("pos") + 1).alias("line_no"),
        "line",
    )


def file_name() -> Column:
    """Decode ``_metadata.file_name``, which Spark returns URL-encoded."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


# Scraped pages in the text exposition format: ``name{label="text",...} number [epoch ms]``.

_LABEL_NAME_PATTERN = r"[a-zA-Z_][a-zA-Z0-9_]*+"
_LABEL_VALUE_PATTERN = r'(?:[^"\\]++|\\[\\"n])*+'
_LABEL_PATTERN = rf'({_LABEL_NAME_PATTERN})="({_LABEL_VALUE_PATTERN})"'
# Capture groups: metric name, labels, value and timestamp.
_SAMPLE_PATTERN = (
    r"\A[ \t\r]*+([a-zA-Z_:][a-zA-Z0-9_:]*+)"
    rf'(?:\{{((?:{_LABEL_NAME_PATTERN}="{_LABEL_VALUE_PATTERN}"(?:,|(?=\}})))*+)\}})?'
    rf"[ \t]++({DECIMAL}|NaN|[+-]Inf)"
    r"(?:[ \t]++([+-]?[0-9]++))?[ \t\r]*+\z"
)
_BLANK_OR_COMMENT_PATTERN = r"\A[ \t\r]*+(?:#|\z)"


def extract_scrape_lines(scrapes: DataFrame, in_pieces: bool = False) -> DataFrame:
    """Deduplicate successful scrapes and split their bodies into lines.

    ``in_pieces`` repartitions large pages across many tasks, which is worthwhile before ``parse_samples``.
    """
    lines = split_lines(
        scrapes.where(F.col("http_status") == 200).drop("http_status").distinct(),
        "body",
    )
    return (
        lines.repartition("scrape_id", F.floor(F.col("line_no") / LINES_PER_CHUNK))
        if in_pieces
        else lines
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of saved pages, using each file's modification time as ``scraped_at``."""
    return read_lines(spark, path).withColumnRenamed("modified_at", "scraped_at")


def parse_key_values(lines: DataFrame, page_keys: Sequence[str]) -> DataFrame:
    """Split each line into key and value at its first space, without trimming. Keep the last value per page and key."""
    entries = lines.where(
        ~F.startswith("line", F.lit("#")) & F.contains("line", F.lit(" "))
    )
    return entries.groupBy(
        *page_keys, F.substring_index("line", " ", 1).alias("entry_key")
    ).agg(
        F.max_by(F.substr("line", F.instr("line", " ") + 1), "line_no").alias(
            "entry_value"
        )
    )


def parse_samples(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return typed samples (``metric``, ``labels``, ``ts``, ``value``) and the malformed lines with a ``reason``.

    Lines without a timestamp default to ``scraped_at``.
    """
    # Lines never contain a line feed, so it is a safe delimiter for the capture groups.
    parts = F.split(F.regexp_replace("line", _SAMPLE_PATTERN, "$1\n$2\n$3\n$4"), "\n")
    data_lines = lines.where(
        ~F.col("line").rlike(_BLANK_OR_COMMENT_PATTERN)
    ).withColumn("_parts", evaluate_once(parts))
    metric, label_pairs, raw_value, millis = (
        F.get("_parts", group) for group in range(4)
    )
    with_ts = data_lines.withColumn(
        "ts",
        F.when(millis == "", F.col("scraped_at")).otherwise(from_epoch(millis, "ms")),
    )

    label_names, label_values = (
        F.regexp_extract_all(label_pairs, F.lit(_LABEL_PATTERN), group)
        for group in (1, 2)
    )
    samples = (
        with_ts.where(F.col("ts").isNotNull())
        .withColumns(
            {"_names": label_names, "_texts": F.transform(label_values, _unescape)}
        )
        .withColumns(
            {
                "metric": metric,
                "labels": labels_json(label_map(F.col("_names"), F.col("_texts"))),
                "value": parse_decimal(raw_value),
            }
        )
    )
    rejected = with_ts.where(F.col("ts").isNull()).withColumn(
        "reason", F.when(F.size("_parts") == 1, "malformed").otherwise("bad_time")
    )
    return samples.drop("line", "_parts", "_names", "_texts"), rejected.drop(
        "ts", "_parts"
    )


def _unescape(text: Column) -> Column:
    """Unescape a label value. Split on escaped backslashes first so the next character isn't read as an escape."""

    def unescape_part(part: Column) -> Column:
        return F.replace(
            F.replace(part, F.lit(r"\n"), F.lit("\n")), F.lit(r"\""), F.lit('"')
        )

    unescaped = F.array_join(F.transform(F.split(text, r"\\\\"), unescape_part), "\\")
    return F.when(F.contains(text, F.lit("\\")), unescaped).otherwise(text)


# CSV exports with one metric per file and the columns ``Time``, ``Value`` and file-specific labels.
#
# Spark's CSV reader applies one schema to all files. Here each line is paired with its file's header instead,
# so files with different schemas load in one job. ``extract_csv_records`` and ``read_csv_records``
# return these *records*: ``file_id``, ``file_name``, ``datasource_uid``, ``metric``, ``header``, ``row_no``,
# ``line`` and ``cells``. ``row_no`` is 0 for the header and numbers the non-empty lines after it.

TIME, VALUE = "Time", "Value"
# Header names of the non-label columns. Label names never contain spaces.
CSV_HEADERS = {
    "ts": TIME,
    "value": VALUE,
    "datasource_uid": "Datasource uid",
    "file_id": "Source file",
    "row_no": "Source row",
    "was_missing": "Was missing",
    "position": "Series position",
    "sample_id": "Sample id",
}
# Reader options for tables written by this library. A ``nullValue`` that matches no cell preserves empty strings.
TABLE_CSV_OPTIONS = {
    "multiLine": "true",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": 2 * chr(0xFFFF),
}

_EXPORTS, _WRITTEN_PARTS = "*.csv", "part-*.txt"
_FILE_COLUMNS = ("file_id", "file_name", "datasource_uid", "metric", "header")
_CSV_EXTENSION_PATTERN = r"\.csv\z"


def extract_csv_records(files: DataFrame) -> DataFrame:
    """Extract records from CSV files stored in a table, one ``csv_text`` per row."""
    lines = files.withColumn(
        "lines",
        F.filter(
            F.split("csv_text", "\r?\n"),
            lambda line, index: (line != "") | (index == 0),
        ),
    )
    with_header = lines.where(F.col("csv_text") != "").withColumns(
        {
            "header": _parse_header(F.col("lines")[0]),
            "metric": F.regexp_replace("file_name", _CSV_EXTENSION_PATTERN, ""),
        }
    )
    records = with_header.select(
        *_FILE_COLUMNS, F.posexplode_outer("lines").alias("row_no", "line")
    )
    # Parsing a line costs far more than shuffling it, so repartition large files into chunks.
    repartitioned = records.repartition(
        "file_id", F.floor(F.col("row_no") / LINES_PER_CHUNK)
    )
    return repartitioned.withColumn("cells", evaluate_once(csv_cells("line")))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the ``<metric>.csv`` files under ``path`` and from any tables this library wrote there.

    ``file_id`` is the path of the file or table. Raises ``FileNotFoundError`` if neither is found.
    """

    def has_files(pattern: str) -> bool:
        return bool(
            spark.read.text(
                path, pathGlobFilter=pattern, recursiveFileLookup=True
            ).inputFiles()
        )

    readers = {_EXPORTS: _read_export_records, _WRITTEN_PARTS: _read_table_records}
    record_dfs = [
        reader(spark, path) for pattern, reader in readers.items() if has_files(pattern)
    ]
    if not record_dfs:
        raise FileNotFoundError(f"no metric CSV files under {path}")
    return reduce(DataFrame.unionByName, record_dfs)


def parse_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse CSV records into typed samples and rejected lines with a ``reason``.

    Samples have ``file_id``, ``row_no``, ``datasource_uid``, ``metric``, ``ts``, ``value``, and the remaining
    non-empty cells both as ``label_map`` and as the JSON string ``labels``. Label values always stay strings.
    """
    with_ts = records.where(F.col("row_no") > 0).withColumn(
        "ts", parse_time(_get_cell(TIME))
    )
    has_required_columns = F.array_contains("header", TIME) & F.array_contains(
        "header", VALUE
    )
    reason = (
        F.when(~has_required_columns, "bad_header")
        .when(F.size("cells") != F.size("header"), "field_count")
        .when(F.col("ts").isNull(), "bad_time")
    )
    validated = with_ts.withColumn("reason", evaluate_once(reason))
    samples = (
        validated.where(F.col("reason").isNull())
        .withColumn("label_map", label_map(F.col("header"), F.col("cells")))
        .select(
            "file_id",
            "row_no",
            "datasource_uid",
            "metric",
            "ts",
            parse_decimal(_get_cell(VALUE)).alias("value"),
            F.map_filter(
                "label_map",
                lambda name, text: (text != "") & ~name.isin(*CSV_HEADERS.values()),
            ).alias("label_map"),
        )
    )
    rejected = validated.where(F.col("reason").isNotNull()).select(
        "file_id", "file_name", "row_no", "line", "reason"
    )
    return samples.withColumn("labels", labels_json("label_map")), rejected


def infer_column_types(records: DataFrame) -> DataFrame:
    """Count missing and numeric cells per file and column, and infer each column's type."""
    # Header rows are excluded from the counts, but are kept so that files without data still list their columns.
    valid_records = records.where(
        (F.col("row_no") == 0) | (F.size("cells") == F.size("header"))
    )
    cells = valid_records.select(
        "file_id",
        (F.col("row_no") > 0).alias("is_data"),
        F.posexplode(F.arrays_zip("header", "cells")).alias("at", "cell"),
    )
    text = F.when(F.col("is_data"), F.col("cell.cells"))
    column_stats = cells.groupBy(
        "file_id",
        (F.col("at") + 1).alias("column_pos"),
        F.col("cell.header").alias("column_name"),
    ).agg(
        F.count(text).alias("cells"),
        F.count_if(text.isin("", "NaN")).alias("missing"),
        F.count_if(full_match(text, NUMBER)).alias("numbers"),
        F.min(parse_decimal(text)).alias("min_number"),
        F.max(parse_decimal(text)).alias("max_number"),
    )
    inferred_type = (
        F.when(F.col("cells") == F.col("missing"), "empty")
        .when(F.col("cells") == F.col("missing") + F.col("numbers"), "double")
        .otherwise("string")
    )
    return column_stats.withColumn("inferred_type", inferred_type)


def _read_export_records(spark: SparkSession, path: str) -> DataFrame:
    lines = read_lines(spark, path, _EXPORTS).withColumn(
        "line", F.regexp_replace("line", r"\r\z", "")
    )
    headers = lines.where(F.col("line_no") == 1).select(
        "file_id", _parse_header(F.col("line")).alias("header")
    )
    numbered_lines = build_sequences(
        lines.where((F.col("line") != "") | (F.col("line_no") == 1)),
        ["file_id"],
        ["line_no"],
    ).rows
    records = numbered_lines.join(
        broadcast_if_small(headers), "file_id", "left"
    ).withColumns(
        {
            "datasource_uid": F.lit(""),
            "metric": F.regexp_replace("file_name", _CSV_EXTENSION_PATTERN, ""),
        }
    )
    return records.select(
        *_FILE_COLUMNS, F.col("pos").alias("row_no"), "line"
    ).withColumn("cells", evaluate_once(csv_cells("line")))


def _read_table_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each table's part files as one logical file, taking the datasource and metric from its partition path.

    Cells may contain line breaks. Rows of a cleaned copy have their source file and row number restored,
    which preserves the original series.
    """
    file_options = {"pathGlobFilter": _WRITTEN_PARTS, "recursiveFileLookup": "true"}
    header_lines = spark.read.text(path, **file_options).where(
        F.col("value").startswith(f"{TIME},")
    )
    max_columns = header_lines.select(
        F.coalesce(F.max(F.size(F.split("value", ","))), F.lit(1))
    ).first()[0]
    lines = spark.read.csv(
        path,
        ", ".join(f"_{i} string" for i in range(max_columns)),
        **file_options,
        **TABLE_CSV_OPTIONS,
    )
    lines = lines.select(
        F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("_in_file"),
        F.array("*").alias("cells"),
    )
    table_keys = ["file_id"]
    is_header = F.col("cells")[0].eqNullSafe(TIME)
    headers = Lookup(
        lines.where(is_header)
        .select(*table_keys, F.array_compact("cells").alias("header"))
        .distinct(),
        table_keys,
    )
    rows = headers.attach_to(
        build_materialised_sequences(
            lines.where(~is_header), table_keys, ["file_name", "_in_file"]
        ).rows
    )
    rows = rows.withColumns(
        {
            "row_no": F.col("pos") + 1,
            "cells": F.transform(
                F.slice("cells", 1, F.size("header")),
                lambda cell: F.coalesce(cell, F.lit("")),
            ),
        }
    )
    records = rows.unionByName(
        headers.rows.withColumns(
            {"row_no": F.lit(0).cast("long"), "cells": F.col("header")}
        ),
        allowMissingColumns=True,
    )

    def get_lineage_cell(name: str) -> Column:
        return F.when(F.col("row_no") > 0, _get_cell(CSV_HEADERS[name]))

    return records.withColumns(
        {
            "datasource_uid": F.coalesce(
                get_lineage_cell("datasource_uid"),
                _extract_partition_value("datasource_uid"),
            ),
            "metric": _extract_partition_value("metric"),
            "file_id": F.coalesce(get_lineage_cell("file_id"), "file_id"),
            "row_no": F.coalesce(get_lineage_cell("row_no").try_cast("long"), "row_no"),
            "line": csv_line("cells"),
        }
    ).select(*_FILE_COLUMNS, "row_no", "line", "cells")


def _extract_partition_value(key: str) -> Column:
    """Extract a ``key=value`` partition value. It is escaped twice: once for the directory name and once for the URL."""
    value = F.regexp_extract("file_id", f".*/{key}=([^/]*)", 1)
    for _ in range(2):
        value = F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))
    return F.replace(value, F.lit("__HIVE_DEFAULT_PARTITION__"))


def _parse_header(line: Column) -> Column:
    return F.transform(csv_cells(line), strip)


def _get_cell(column: str) -> Column:
    return F.get("cells", F.array_position("header", column).cast("int") - 1)
