"""Column expressions for strings, numbers, timestamps and label sets in monitoring data."""

import math
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.core.columns import ColumnOrName, as_column

# Strings: full regex matches, CSV cells and metric expression prefixes.

# Matches a comma and the following cell: either quoted (with inner quotes doubled) or running to the next comma.
_CSV_CELL = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_QUOTED_PART = r'^"((?:[^"]++|"")*+)"'


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches the regex. A dot matches any character except a line feed."""
    return as_column(text).rlike(rf"(?d)\A(?:{pattern})\z")


def strip(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which removes only spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def metric_prefix(expr: ColumnOrName) -> Column:
    """Return the expression up to its first label matcher. For a plain selector, this is the metric name."""
    return strip(F.substring_index(expr, "{", 1))


def csv_cells(line: ColumnOrName) -> Column:
    """Split a CSV line into any number of cells, unquoting them but preserving whitespace."""
    quote = F.lit('"')

    def unquote(cell: Column) -> Column:
        content = F.replace(
            F.regexp_replace(cell, _QUOTED_PART, "$1"), F.lit('""'), quote
        )
        return F.when(F.startswith(cell, quote), content).otherwise(cell)

    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_CELL))
    return F.when(F.contains(line, quote), F.transform(cells, unquote)).otherwise(
        F.split(line, ",")
    )


def csv_line(cells: ColumnOrName) -> Column:
    """Format a string array as a CSV line. Nulls become empty cells, and empty strings are quoted."""

    def escape(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(cell)

    return F.array_join(F.transform(cells, escape), ",", "")


# Numbers: missing-value handling and parsing.

# A decimal number with optional sign, fraction and exponent.
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
NUMBER = f"{DECIMAL}|[+-]?(?i:inf)"


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite number, returning null if invalid. Stricter than a cast, which also accepts ``' 1d'``."""
    return finite_or_null(
        F.when(full_match(text, DECIMAL), as_column(text).try_cast("double"))
    )


def parse_number(text: ColumnOrName) -> Column:
    """Parse a number like ``parse_decimal``, but also accept ``+Inf`` and ``-Inf``."""
    return F.when(full_match(text, NUMBER), as_column(text).try_cast("double"))


def parse_digits(text: ColumnOrName) -> Column:
    """Parse a string of only the digits 0-9 as a double, returning null if invalid."""
    return F.when(full_match(text, "[0-9]{1,300}"), as_column(text).try_cast("double"))


def reconstruction_error(features: ColumnOrName, reconstructed: ColumnOrName) -> Column:
    """Return the mean squared error between two arrays, for scoring any model that reconstructs its input."""
    squared_errors = F.zip_with(features, reconstructed, lambda x, y: (x - y) * (x - y))
    return F.try_divide(
        F.aggregate(squared_errors, F.lit(0.0), lambda acc, x: acc + x),
        F.size(features),
    )


# Timestamps. These functions are independent of the session and system time zones.

Instant = datetime | str

_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_MILLIS_PER_UNIT = {"s": 1000, "ms": 1}
# Supported range (years 1 to 9999), in epoch milliseconds.
_FIRST_MILLI = -62_135_596_800_000
_LAST_MILLI = 253_402_300_799_999


def micros(time: Instant | timedelta) -> int:
    """Convert a duration to microseconds, or an instant to epoch microseconds. Naive times are treated as UTC."""
    if isinstance(time, str):
        time = datetime.fromisoformat(time)
    if isinstance(time, datetime):
        time = time.replace(tzinfo=time.tzinfo or UTC) - datetime.fromtimestamp(0, UTC)
    return time // timedelta(microseconds=1)


def timestamp_literal(time: Instant) -> Column:
    """Create a timestamp literal."""
    return F.timestamp_micros(F.lit(micros(time)))


def parse_time(
    text: ColumnOrName, time_zone: str = "UTC", fractions: bool = True
) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string in ``time_zone``, returning null if it is not a valid timestamp."""
    is_well_formed = full_match(
        text, _TIMESTAMP_PATTERN + (r"(?:\.[0-9]+)?" if fractions else "")
    )
    return F.when(
        is_well_formed, F.concat(text, F.lit(f" {time_zone}")).try_cast("timestamp_ltz")
    )


def from_epoch(value: ColumnOrName, unit: str) -> Column:
    """Convert epoch seconds (``s``) or milliseconds (``ms``) to a timestamp, rounded to the nearest millisecond."""
    millis = as_column(value).try_cast("double") * _MILLIS_PER_UNIT[unit]
    return F.when(
        millis.between(_FIRST_MILLI, _LAST_MILLI),
        F.timestamp_millis(F.floor(millis + 0.5)),
    )


def to_epoch(time: ColumnOrName, unit: str) -> Column:
    """Convert a timestamp to epoch seconds (``s``) or milliseconds (``ms``), truncating any fraction."""
    return {"s": F.unix_seconds, "ms": F.unix_millis}[unit](time)


def bucket_start(time: ColumnOrName, width: timedelta) -> Column:
    """Floor a timestamp to a multiple of ``width`` since the epoch."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(micros(width))))


def utc_wall_time(time: ColumnOrName) -> Column:
    """Convert a timestamp to UTC wall-clock time (``timestamp_ntz``), for formatting or extracting date parts."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(time), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_day(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return utc_wall_time(time).cast("date")


# Label sets, stored as ``map<string, string>``. Missing and empty labels are equivalent.


def get_label(name: str, labels: ColumnOrName = "labels") -> Column:
    """Return a label's value, or an empty string if it is missing."""
    return F.coalesce(F.try_element_at(labels, F.lit(name)), F.lit(""))


def label_matches(
    name: str, operator: str, text: str, labels: ColumnOrName = "labels"
) -> Column:
    """Evaluate a label matcher using string equality (``=``, ``!=``) or a fully anchored regex (``=~``, ``!~``)."""
    if operator not in ("=", "!=", "=~", "!~"):
        raise ValueError(f"unknown label test {operator!r}")
    value = get_label(name, labels)
    is_match = full_match(value, text) if operator.endswith("~") else value == text
    return ~is_match if operator.startswith("!") else is_match


def label_map(names: Column, values: Column) -> Column:
    """Build a label map from parallel arrays, keeping the last value for duplicate names."""
    distinct_names = F.array_distinct(names)
    last_values = F.transform(
        distinct_names,
        lambda name: F.element_at(
            values, -F.array_position(F.reverse(names), name).cast("int")
        ),
    )
    return F.map_from_arrays(
        distinct_names,
        F.when(F.size(distinct_names) == F.size(names), values).otherwise(last_values),
    )


def drop_empty_labels(labels: ColumnOrName) -> Column:
    """Drop labels with null or empty values. Return an empty map for null input."""
    non_empty_labels = F.map_filter(labels, lambda _, value: value != "")
    return F.coalesce(non_empty_labels, F.create_map().cast("map<string, string>"))


def labels_json(labels: ColumnOrName) -> Column:
    """Return the canonical key of a label set: its non-empty labels as compact JSON with sorted keys."""
    return F.to_json(
        F.map_from_entries(F.sort_array(F.map_entries(drop_empty_labels(labels))))
    )


def get_json_label(name: str, labels: ColumnOrName = "labels") -> Column:
    """Extract a label's value from ``labels_json`` output without building the map. Return null if it is missing."""
    return F.get_json_object(labels, f"$['{name}']")
