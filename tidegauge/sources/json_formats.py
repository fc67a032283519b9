"""Validate and parse the JSON responses of a monitoring stack, and flatten them into samples."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions import (
    from_epoch,
    labels_json,
    drop_empty_labels,
    parse_decimal,
)
from tidegauge.sources.text_formats import file_name

# HTTP response validation. A response is a row with ``http_status`` and ``body``.


@dataclass(frozen=True)
class BodyFormat:
    """A JSON body format: its schema and a success predicate on the parsed body."""

    schema: str
    succeeded: Callable[[Column], Column]


METRIC_NAMES_FORMAT = BodyFormat(
    "struct<status: string, data: array<string>>",
    lambda doc: doc["status"] == "success",
)


class FetchError(RuntimeError):
    """Raised when a job in strict mode encounters a failed response."""


def read_saved_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``.json`` file under a directory as one response, with its ``file_name``."""
    files = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files.select(
        file_name().alias("file_name"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def documents(responses: DataFrame, body_format: BodyFormat) -> DataFrame:
    """Parse each body into ``doc``, keeping only responses with status 200 and a single valid JSON object."""
    return responses.withColumn("doc", F.explode(_parse_body(body_format)))


def classify_responses(responses: DataFrame, body_format: BodyFormat) -> DataFrame:
    """Add a nullable ``doc`` and a ``verdict`` to every response: ``ok`` or the first failure reason."""
    verdict = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != 200, "http_error")
        .when(F.col("doc").isNull(), "not_json")
        .when(body_format.succeeded(F.col("doc")), "ok")
        .otherwise("query_error")
    )
    return responses.withColumn(
        "doc", F.explode_outer(_parse_body(body_format))
    ).withColumn("verdict", verdict)


def classify_text_responses(responses: DataFrame) -> DataFrame:
    """Add a ``verdict`` to responses with plain-text bodies."""
    return responses.withColumn(
        "verdict",
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != 200, "http_error")
        .when(F.col("body").isNull(), "no_body")
        .otherwise("ok"),
    )


def get_failed_responses(responses: DataFrame, body_format: BodyFormat) -> DataFrame:
    """Return the responses whose ``verdict`` isn't ``ok``."""
    return (
        classify_responses(responses, body_format)
        .where(F.col("verdict") != "ok")
        .drop("doc")
    )


def raise_on_failure(failed_responses: DataFrame) -> None:
    """Raise ``FetchError`` if there are any failed responses."""
    first_failure = failed_responses.drop("body").first()
    if first_failure is not None:
        raise FetchError(f"a fetch failed: {first_failure.asDict()}")


def extract_metric_names(responses: DataFrame) -> DataFrame:
    """Return one row per distinct ``metric`` in each parseable response."""
    metric_names = documents(responses, METRIC_NAMES_FORMAT).withColumn(
        "metric", F.explode(F.array_distinct(F.array_compact("doc.data")))
    )
    return drop_response_body(metric_names)


def drop_response_body(df: DataFrame) -> DataFrame:
    """Drop the HTTP status and the large raw and parsed body columns from exploded rows."""
    return df.drop("http_status", "body", "doc")


def _parse_body(body_format: BodyFormat) -> Column:
    """Return the parsed body as a single-element array, or null if the response is invalid.

    ``from_json`` ignores text after the first value and partially parses truncated bodies. Wrapping the body
    in an envelope makes both syntax errors. A field with an unexpected type just becomes null. Callers explode
    the array, which stops later filters from being pushed below the parser and evaluating it again.
    """

    def unwrap_if_valid(envelope: Column) -> Column:
        values = envelope["values"]
        corrupt_record = envelope["unexpected"]
        has_single_value = (
            envelope["closed"] & (F.size(values) == 1) & F.get(values, 0).isNotNull()
        )
        return F.when(
            has_single_value
            & (corrupt_record.isNull() | F.try_parse_json(corrupt_record).isNotNull()),
            values,
        )

    wrapped_body = F.when(
        F.col("http_status") == 200,
        F.concat(F.lit('{"values":['), "body", F.lit('],"closed":true}')),
    )
    schema = f"values array<{body_format.schema}>, closed boolean, unexpected string"
    options = {
        "columnNameOfCorruptRecord": "unexpected",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    return F.transform(
        F.array(F.from_json(wrapped_body, schema, options)), unwrap_if_valid
    )[0]


# Rate responses: each query returns a list of frames, each with a label set and two parallel arrays.

RANGE_QUERY, INSTANT_QUERY = "A", "A-Instant"

_FRAME_SCHEMA = """struct<schema: struct<fields: array<struct<labels: map<string, string>>>>,
                   data: struct<values: array<array<double>>>>"""

# Minimal schema for checking whether a response succeeded without materialising its frames.
FRAME_STATUS_FORMAT = BodyFormat(
    "struct<results: struct<A: struct<error: string>>>",
    lambda doc: doc["results"]["A"]["error"].isNull(),
)
FRAMES_FORMAT = BodyFormat(
    f"struct<results: map<string, struct<error: string, frames: array<{_FRAME_SCHEMA}>>>>",
    lambda doc: doc["results"]["A"]["error"].isNull(),
)


def flatten_frames(
    responses: DataFrame, ref_ids: Sequence[str] = (RANGE_QUERY,)
) -> DataFrame:
    """Flatten valid responses into one row per point. Stateless, so it also works on streaming DataFrames."""
    return frame_points(extract_frames(responses, ref_ids))


def extract_frames(
    responses: DataFrame, ref_ids: Sequence[str] = (RANGE_QUERY,)
) -> DataFrame:
    """Return one row per non-empty ``frame``, with its ``points`` count, ``ref_id`` and 1-based ``frame_pos``.

    Non-empty labels are added both as ``label_map`` and as the JSON string ``labels``.
    """
    queries = documents(responses, FRAMES_FORMAT).withColumn(
        "ref_id", F.explode(F.lit(list(ref_ids)))
    )
    frames = drop_response_body(
        queries.select(
            "*",
            F.posexplode(F.col("doc.results")[F.col("ref_id")]["frames"]).alias(
                "frame_pos", "frame"
            ),
        )
    )
    non_empty_frames = frames.withColumns(
        {"frame_pos": F.col("frame_pos") + 1, "points": _pair_count(F.col("frame"))}
    ).where(F.col("points") > 0)
    labels = F.get("frame.schema.fields", 1)["labels"]
    return non_empty_frames.withColumns(
        {"label_map": drop_empty_labels(labels), "labels": labels_json(labels)}
    )


def frame_points(frames: DataFrame) -> DataFrame:
    """Explode each frame into one row per point: 1-based ``point_pos``, ``ts`` and ``value``."""
    pairs = F.slice(
        F.arrays_zip(F.get("frame.data.values", 0), F.get("frame.data.values", 1)),
        1,
        F.col("points"),
    )
    points = frames.select("*", F.posexplode(pairs).alias("point_pos", "pair"))
    typed_points = points.withColumns(
        {
            "point_pos": F.col("point_pos") + 1,
            "ts": from_epoch("pair.0", "ms"),
            "value": F.col("pair.1"),
        }
    )
    return typed_points.drop("frame", "points", "pair")


def filter_responses_with_points(responses: DataFrame) -> DataFrame:
    """Keep the responses whose range query returned at least one point."""
    has_points = F.exists(
        F.col("doc.results")[RANGE_QUERY]["frames"],
        lambda frame: _pair_count(frame) > 0,
    )
    return documents(responses, FRAMES_FORMAT).where(has_points).drop("doc")


def _pair_count(frame: Column) -> Column:
    """Count complete timestamp/value pairs, excluding the padding ``arrays_zip`` would add to the shorter array."""
    timestamps, values = (F.get(frame["data"]["values"], index) for index in (0, 1))
    return F.least(
        F.coalesce(F.array_size(timestamps), F.lit(0)),
        F.coalesce(F.array_size(values), F.lit(0)),
    )


# Single-expression query responses: a list of series, each with one or many ``[timestamp, value string]`` pairs.

NAME_LABEL = "__name__"

RESULT_LIST_SCHEMA = "array<struct<metric: map<string, string>, value: array<string>, values: array<array<string>>>>"
RESULTS_FORMAT = BodyFormat(
    f"struct<status: string, data: struct<result: {RESULT_LIST_SCHEMA}>>",
    lambda doc: doc["status"] == "success",
)
# The same responses with the result list kept raw, for archiving.
RAW_RESULTS_FORMAT = BodyFormat(
    "struct<status: string, data: struct<result: array<variant>>>",
    RESULTS_FORMAT.succeeded,
)


def flatten_instant(responses: DataFrame) -> DataFrame:
    """Flatten successful responses to one row per series: ``result_pos``, ``metric``, ``labels``, ``ts``, ``value``."""
    return (
        _explode_results(responses)
        .withColumns(parse_point(F.col("entry.value")))
        .drop("entry")
    )


def flatten_range(responses: DataFrame) -> DataFrame:
    """Like ``flatten_instant``, but return one row per point, with its ``point_pos``."""
    pairs = _explode_results(responses).select(
        "*", F.posexplode("entry.values").alias("point_pos", "pair")
    )
    return pairs.withColumns(
        {"point_pos": F.col("point_pos") + 1, **parse_point(F.col("pair"))}
    ).drop("entry", "pair")


def flatten_range_outer(classified_responses: DataFrame) -> DataFrame:
    """Flatten classified range responses, keeping the name label. A response without points yields one null point."""
    non_empty_series = F.filter(
        F.when(F.col("verdict") == "ok", F.col("doc.data.result")),
        lambda entry: F.size(entry["values"]) > 0,
    )
    entries = drop_response_body(
        classified_responses.withColumn("entry", F.explode_outer(non_empty_series))
    )
    entries = entries.withColumn(
        "labels", F.when(F.isnotnull("entry"), labels_json("entry.metric"))
    )
    pairs = entries.withColumn("pair", F.explode_outer("entry.values"))
    return pairs.withColumns(parse_point(F.col("pair"))).drop("entry", "pair")


def parse_point(pair: Column) -> dict[str, Column]:
    """Parse a pair into ``ts`` and ``value`` columns. Anything other than a finite number becomes null."""
    return {
        "ts": from_epoch(F.get(pair, 0), "s"),
        "value": parse_decimal(F.get(pair, 1)),
    }


def _explode_results(responses: DataFrame) -> DataFrame:
    successful = documents(responses, RESULTS_FORMAT).where(
        RESULTS_FORMAT.succeeded(F.col("doc"))
    )
    entries = drop_response_body(
        successful.select(
            "*", F.posexplode("doc.data.result").alias("result_pos", "entry")
        )
    )
    return entries.withColumns(
        {
            "result_pos": F.col("result_pos") + 1,
            "metric": F.col("entry.metric")[NAME_LABEL],
            "labels": labels_json(
                F.map_filter("entry.metric", lambda name, value: name != NAME_LABEL)
            ),
        }
    )
