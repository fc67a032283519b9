"""Feature preparation for models: scaling, encoding and train/test splitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, NumericType, TimestampType

from tidegauge.core.columns import fingerprint, quoted
from tidegauge.core.lookups import Lookup, join_groups
from tidegauge.core.persistence import SavedAsTables, Tables
from tidegauge.core.sequences import (
    Sequences,
    build_materialised_sequences,
    build_sequences,
)
from tidegauge.core.workspace import run_concurrently
from tidegauge.functions import utc_wall_time
from tidegauge.model import METRIC_KEY, PerMetric

# Per-group scaling of numeric columns.


@dataclass(frozen=True)
class Scaler:
    """Fitted means, population standard deviations and ranges. A constant column scales to 0.

    The scaling expressions require the columns added by ``attach_to``, and propagate nulls.
    """

    columns: tuple[str, ...]
    statistics: Lookup

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        columns: Sequence[str] = ("value",),
        by: Sequence[str] = METRIC_KEY,
        imputed: bool = False,
        repeatable: bool = False,
    ) -> Scaler:
        """Compute statistics for ``columns``, which must be finite or null. ``fitted_rows`` is each group's row count.

        Nulls are ignored or, if ``imputed``, treated as the mean, which lowers the standard deviation.
        The low-order bits of the mean and standard deviation depend on row order; ``repeatable`` rounds them off.
        """

        def build_stats(column: str) -> Column:
            mean, sd, low, high = (
                F.avg(column),
                F.stddev_pop(column),
                F.min(column),
                F.max(column),
            )
            if imputed:
                sd *= F.sqrt(F.count(column) / F.count("*"))
            if repeatable:
                mean, sd = (
                    F.format_string("%.10e", stat).try_cast("double")
                    for stat in (mean, sd)
                )
            # Merging partial aggregates can give a constant column a standard deviation of 1e-17.
            return F.struct(
                F.count(column).alias("known"),
                F.bool_and(F.col(column) == F.rint(column)).alias("is_whole"),
                low.cast("double").alias("low"),
                high.cast("double").alias("high"),
                F.when(low == high, low).otherwise(mean).alias("mean"),
                F.when(low == high, 0).otherwise(sd).alias("sd"),
            )

        agg_exprs = {
            _statistics_name(name): build_stats(quoted(name)) for name in columns
        }
        stats_df = rows.groupBy(*by).agg(
            F.count("*").alias("fitted_rows"),
            *[column.alias(name) for name, column in agg_exprs.items()],
        )
        return cls(
            tuple(columns),
            Lookup(stats_df, by, largest=F.coalesce(F.max("fitted_rows"), F.lit(0))),
        )

    def attach_to(self, rows: DataFrame) -> DataFrame:
        """Join each row to its group's statistics."""
        return self.statistics.attach_to(rows)

    def standardise(self, rows: DataFrame) -> DataFrame:
        """Append the z-score ``<column>_z`` for every column. Nulls are imputed with the mean, so they score 0."""
        z_scores = {
            f"{name}_z": F.coalesce(self.standard(name), F.lit(0.0))
            for name in self.columns
        }
        return self.attach_to(rows).select(
            *map(quoted, rows.columns),
            *[column.alias(name) for name, column in z_scores.items()],
        )

    def statistic(self, column: str, name: str) -> Column:
        """Return an expression for a column's ``known``, ``is_whole``, ``low``, ``high``, ``mean`` or ``sd``."""
        return F.col(quoted(_statistics_name(column)))[name]

    def standard(self, column: str) -> Column:
        """Return the column's z-score."""
        return self._shifted(
            column, self.statistic(column, "mean"), self.statistic(column, "sd")
        )

    def unit(self, column: str) -> Column:
        """Min-max scale the column, mapping the fitted range to [0, 1]."""
        low = self.statistic(column, "low")
        high = self.statistic(column, "high")
        return self._shifted(column, low, high - low)

    def from_unit(self, column: str, scaled: Column) -> Column:
        """Invert the min-max scaling applied by ``unit``."""
        low = self.statistic(column, "low")
        high = self.statistic(column, "high")
        return low + scaled * (high - low)

    @staticmethod
    def _shifted(column: str, offset: Column, scale: Column) -> Column:
        value = F.col(quoted(column))
        return F.when(scale > 0, (value - offset) / scale).when(value.isNotNull(), 0.0)


def _statistics_name(column: str) -> str:
    return f"_{column}_statistics"


# Feature vectors from numeric and label columns: standardised values first, then one-hot slots.
#
# A label's cardinality can be as high as the number of hosts, so vectors stay sparse and the vocabulary stays a
# DataFrame. Categories are looked up once per distinct label combination, not once per row.


class UnseenCategoryError(ValueError):
    """Raised when a strict encoder encounters a category that wasn't seen during fitting."""


@dataclass(frozen=True)
class LabelSelection:
    """The label columns that a model uses, which may differ between metrics."""

    setting: PerMetric

    @property
    def columns(self) -> list[str]:
        """All columns used by at least one metric."""
        return list(
            dict.fromkeys(name for names in self.setting.values for name in names)
        )

    def uses(self, name: Column) -> Column:
        """Return a predicate for whether the row's metric uses the named column."""
        return (
            F.array_contains(self.setting.column(), name)
            if self.setting.exceptions
            else F.lit(True)
        )

    def texts(self) -> dict[str, Column]:
        """Return an expression for each label column's value, null for metrics that don't use it."""
        common_cols = [
            name
            for name in self.columns
            if all(name in names for names in self.setting.values)
        ]
        return {
            name: (
                F.col(name)
                if name in common_cols
                else F.when(self.uses(F.lit(name)), F.col(name))
            )
            for name in self.columns
        }


@dataclass(eq=False)
class FeatureEncoder(Estimator, SavedAsTables):
    """Fits a scaler and a category vocabulary per group. Null is its own category and sorts last.

    An unseen category sets no slot or, if ``strict``, raises ``UnseenCategoryError``.
    """

    numeric: Sequence[str]
    categorical: Sequence[str] | PerMetric
    by: Sequence[str] = METRIC_KEY
    strict: bool = False

    def __post_init__(self) -> None:
        super().__init__()
        self.labels = LabelSelection(PerMetric.of(self.categorical))
        if not all(self.labels.setting.values):
            raise ValueError(
                "every group needs a categorical column; for numbers alone, use a Scaler"
            )

    def with_texts(self, rows: DataFrame) -> DataFrame:
        """Append ``_texts``, an array of the row's label values."""
        return rows.withColumn(
            "_texts", F.array(*self.labels.texts().values()).cast("array<string>")
        )

    def categories(self, combinations: DataFrame) -> DataFrame:
        """Explode each label combination into one row per label that its group uses."""
        exploded = combinations.select(
            "*", F.posexplode("_texts").alias("column_pos", "category")
        )
        name_expr = F.get(
            F.lit(self.labels.columns).cast("array<string>"), "column_pos"
        )
        return exploded.withColumn("column_name", name_expr).where(
            self.labels.uses(F.col("column_name"))
        )

    def saved_form(self) -> tuple[dict, Tables]:
        return asdict(self) | {"categorical": asdict(self.labels.setting)}, {}

    @classmethod
    def from_saved_form(cls, settings: dict, tables: Tables) -> FeatureEncoder:
        return cls(**settings | {"categorical": PerMetric(**settings["categorical"])})

    def _fit(self, rows: DataFrame) -> FeatureModel:
        scaler, vocabulary = run_concurrently(
            rows.sparkSession,
            lambda: Scaler.fit(rows, self.numeric, self.by),
            lambda: self._vocabulary(rows),
        )
        return FeatureModel(self, scaler, vocabulary)

    def _vocabulary(self, rows: DataFrame) -> DataFrame:
        combinations = self.with_texts(rows).select(*self.by, "_texts").distinct()
        categories = (
            self.categories(combinations)
            .drop("_texts")
            .distinct()
            .withColumn("_is_null", F.col("category").isNull())
        )
        indexed = build_materialised_sequences(
            categories, self.by, ["column_pos", "_is_null", "category"]
        ).rows
        offset = len(self.numeric)
        slots = [
            (F.col("pos") + offset).cast("int").alias("slot"),
            (F.col("length") + offset).cast("int").alias("width"),
        ]
        return indexed.select(*self.by, "column_name", "category", *slots)


@dataclass(eq=False)
class FeatureModel(Model, SavedAsTables):
    """Appends ``<column>_z`` per numeric column, ``hot_slots`` in ascending order and the vector's ``width``.

    The width is null for groups not seen during fitting. ``vocabulary`` maps each
    ``column_name`` and ``category`` to its ``slot``.
    """

    encoder: FeatureEncoder
    scaler: Scaler
    vocabulary: DataFrame

    def __post_init__(self) -> None:
        super().__init__()

    @property
    def numbers(self) -> list[str]:
        """The names of the standardised numeric columns, which fill the first slots."""
        return [f"{name}_z" for name in self.scaler.columns]

    def vector(self) -> Column:
        """Build the dense MLlib feature vector for a transformed row."""
        slots = F.transform(
            F.array_repeat(F.lit(0), F.col("width") - len(self.numbers)),
            lambda _, index: index + len(self.numbers),
        )
        indicators = F.transform(
            slots, lambda slot: F.array_contains("hot_slots", slot).cast("double")
        )
        return array_to_vector(F.concat(F.array(*self.numbers), indicators))

    def saved_form(self) -> tuple[dict, Tables]:
        return self.encoder.saved_form()[0], {
            "statistics": self.scaler.statistics.rows,
            "vocabulary": self.vocabulary,
        }

    @classmethod
    def from_saved_form(cls, settings: dict, tables: Tables) -> FeatureModel:
        encoder = FeatureEncoder.from_saved_form(settings, {})
        scaler = Scaler(
            tuple(encoder.numeric), Lookup(tables["statistics"], encoder.by)
        )
        return cls(encoder, scaler, tables["vocabulary"])

    def _transform(self, rows: DataFrame) -> DataFrame:
        by = list(self.encoder.by)
        labelled = self.encoder.with_texts(rows)
        join_key = fingerprint(
            *(
                F.col("_texts")[index]
                for index in range(len(self.encoder.labels.columns))
            )
        )
        combinations = (
            labelled.select(*by, "_texts").distinct().withColumn("_key", join_key)
        )
        # Exploding multiplies the row count, so carry the combination's fingerprint instead of all its values.
        exploded = (
            self.encoder.categories(combinations)
            .drop("_texts")
            .withColumnRenamed("_key", "_texts")
        )
        slots = Lookup(
            self.vocabulary.drop("width"), [*by, "column_name", "category"]
        ).attach_to(exploded)
        if self.encoder.strict and (
            unseen := slots.where(F.col("slot").isNull()).first()
        ):
            raise UnseenCategoryError(
                f"{unseen.column_name} = {unseen.category!r} wasn't seen in the fit"
            )

        encoded = slots.groupBy(*by, "_texts").agg(
            F.sort_array(F.collect_list("slot")).alias("hot_slots")
        )
        widths = self.vocabulary.groupBy(*by).agg(F.max("width").alias("width"))
        vectors = join_groups(encoded, widths, by, "left")
        standardised = self.scaler.standardise(labelled.withColumn("_texts", join_key))
        return Lookup(vectors, [*by, "_texts"]).attach_to(standardised).drop("_texts")


# Schema-driven feature preparation for a whole table: impute, extract date parts, one-hot encode, standardise.
#
# The one-hot features are never materialised. Once standardised, a category's feature depends only on its
# relative frequency p: it is ``sqrt((1-p)/p)`` in rows with that category and ``-sqrt(p/(1-p))`` elsewhere.

_DATE_PARTS = {"day": F.dayofmonth, "month": F.month, "year": F.year}
_LABEL_ENTRIES_TYPE = "array<struct<key: string, value: string>>"


@dataclass(frozen=True)
class AutoFeatures:
    """A table prepared for modelling. ``scaler`` holds the statistics of its numeric columns.

    Timestamps are expanded into ``<column>_day``, ``_month`` and ``_year``. ``table`` joins to
    ``combinations`` on ``_texts``, the fingerprint of each row's categorical values.
    """

    table: DataFrame
    scaler: Scaler
    combinations: DataFrame

    @property
    def numbers(self) -> list[str]:
        """The names of the standardised numeric columns."""
        return [f"{name}_z" for name in self.scaler.columns]

    def rows(self, **exprs: Column) -> DataFrame:
        """Return the table with its ``numbers`` columns and ``exprs``, evaluated once per category combination.

        An expression can reference ``label_squares``, the sum of squares of all one-hot features, and the array
        ``categories``. The array has an entry for each categorical column that isn't all null: its ``name``, the
        imputed category ``text`` and its count ``rows``, the column's ``cardinality``, and ``weight``, the squared
        difference in the category's feature between rows with and without it. ``least_weight`` is the column's
        minimum weight.
        """
        keys = [*self.scaler.statistics.keys, "_texts"]
        derived = self.combinations.select(
            *keys, *[column.alias(name) for name, column in exprs.items()]
        )
        return (
            Lookup(derived, keys)
            .attach_to(self.scaler.standardise(self.table))
            .drop("_texts")
        )

    def with_squared_length(self, **exprs: Column) -> DataFrame:
        """Like ``rows``, but also append ``squared_length``, the squared L2 norm of the feature vector."""
        squared_norm = F.col("label_squares") + sum(
            F.col(z) * F.col(z) for z in self.numbers
        )
        return self.rows(label_squares=F.col("label_squares"), **exprs).withColumn(
            "squared_length", squared_norm
        )


def auto_features(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = METRIC_KEY,
    label_sets: Mapping[str, Column] | None = None,
) -> AutoFeatures:
    """Prepare ``columns`` per group, imputing numeric columns with the mean and categorical columns with the mode.

    A label map is treated as one categorical column per key in the group. ``label_sets`` maps additional string
    columns holding serialised label maps to expressions that parse them. Parsing runs once per combination, not per row.
    """
    numeric, categorical, map_entries, label_sets = [], [], [], label_sets or {}
    for name in columns:
        data_type = rows.schema[name].dataType
        if isinstance(data_type, TimestampType):
            date_parts = {
                f"{name}_{part}": extract(utc_wall_time(name))
                for part, extract in _DATE_PARTS.items()
            }
            rows = rows.withColumns(date_parts)
            numeric += date_parts
        elif isinstance(data_type, MapType):
            map_entries.append(F.coalesce(F.map_entries(name), F.array()))
        else:
            (numeric if isinstance(data_type, NumericType) else categorical).append(
                name
            )

    labels = F.sort_array(F.concat(F.array(), *map_entries)).cast(_LABEL_ENTRIES_TYPE)
    labelled = rows.withColumns(
        {"_cells": F.array(*categorical).cast("array<string>"), "_labels": labels}
    )
    category_values = (F.col("_cells")[index] for index in range(len(categorical)))
    serialised_labels = [F.col(quoted(name)) for name in label_sets]
    join_key = fingerprint(
        *category_values,
        *serialised_labels,
        F.when(F.size("_labels") > 0, F.to_json("_labels")),
    )
    parsed_labels = (
        F.coalesce(F.map_entries(expr), F.array()).cast(_LABEL_ENTRIES_TYPE)
        for expr in label_sets.values()
    )
    combination_counts = (
        labelled.groupBy(*by, "_cells", "_labels", *serialised_labels)
        .count()
        .select(
            *by,
            "count",
            "_cells",
            F.concat("_labels", *parsed_labels).alias("_labels"),
            join_key.alias("_texts"),
        )
    )
    scaler, combinations = run_concurrently(
        rows.sparkSession,
        lambda: Scaler.fit(rows, numeric, by, imputed=True),
        combination_counts.checkpoint,
    )
    table = labelled.withColumn("_texts", join_key).drop("_cells", "_labels")
    return AutoFeatures(
        table,
        scaler,
        _encode(combinations, categorical, scaler.statistics).checkpoint(),
    )


def _unpivot_combinations(
    combinations: DataFrame, names: list[str], by: list[str]
) -> DataFrame:
    """Unpivot to one row per combination and categorical column of its group. Map labels are positioned last.

    Each row holds only its own value and the combination key; keeping all values would be quadratic in the column count.
    """
    id_cols = [*by, "_texts", "count"]
    exploded = combinations.select(
        *id_cols, F.posexplode_outer("_cells").alias("column_pos", "text")
    )
    exploded = exploded.withColumn(
        "name", F.get(F.lit(names).cast("array<string>"), "column_pos")
    )
    label_names = Lookup(
        combinations.select(*by, F.explode("_labels.key").alias("name")).distinct(), by
    )
    if not label_names.measured["count"]:
        return exploded
    value = F.get(F.filter("_labels", lambda label: label["key"] == F.col("name")), 0)[
        "value"
    ]
    labels = label_names.attach_to(combinations, "inner").withColumns(
        {"column_pos": F.lit(len(names)), "text": value}
    )
    return exploded.unionByName(labels.select(*exploded.columns))


def _encode(
    combinations: DataFrame, names: list[str], group_sizes: Lookup
) -> DataFrame:
    """Compute ``categories`` and ``label_squares`` for each distinct category combination."""
    by = list(group_sizes.keys)
    column_key = [*by, "column_pos", "name"]
    unpivoted = group_sizes.attach_to(
        _unpivot_combinations(combinations, names, by), columns=["fitted_rows"]
    )
    counts = (
        unpivoted.groupBy(*column_key, "fitted_rows", "text")
        .agg(F.sum("count").alias("rows"))
        .checkpoint()
    )

    def odds(rows: Column) -> Column:
        return F.coalesce(F.try_divide(rows, F.col("fitted_rows") - rows), F.lit(0))

    def weight(rows: Column) -> Column:
        return F.coalesce(
            F.try_divide(
                F.pow("fitted_rows", 2),
                rows.cast("double") * (F.col("fitted_rows") - rows),
            ),
            F.lit(0),
        )

    non_null_counts = counts.where(F.col("text").isNotNull())
    imputed_mode_count = F.max("rows") + F.col("fitted_rows") - F.sum("rows")
    column_stats = non_null_counts.groupBy(*column_key, "fitted_rows").agg(
        F.count("*").alias("cardinality"),
        F.min(F.struct(0 - F.col("rows"), "text"))["text"].alias("mode"),
        imputed_mode_count.alias("mode_rows"),
        (
            F.sum(odds(F.col("rows"))) - odds(F.max("rows")) + odds(imputed_mode_count)
        ).alias("all_odds"),
    )
    # A few columns and frequent categories account for nearly all rows, so a shuffle on those keys would be skewed.
    column_lookup, category_lookup = run_concurrently(
        combinations.sparkSession,
        lambda: Lookup(column_stats.drop("fitted_rows"), column_key),
        lambda: Lookup(non_null_counts.drop("fitted_rows"), [*column_key, "text"]),
    )
    imputed = category_lookup.attach_to(
        column_lookup.attach_to(unpivoted).withColumn(
            "text", F.coalesce("text", "mode")
        )
    )
    imputed = imputed.withColumn(
        "rows",
        F.when(F.col("text") == F.col("mode"), F.col("mode_rows")).otherwise(
            F.col("rows")
        ),
    )
    category = F.struct(
        "column_pos",
        "name",
        "text",
        "rows",
        "cardinality",
        weight(F.col("rows")).alias("weight"),
        weight(F.col("mode_rows")).alias("least_weight"),
    )
    return imputed.groupBy(*by, "_texts").agg(
        F.sort_array(F.collect_list(F.when(F.col("text").isNotNull(), category))).alias(
            "categories"
        ),
        F.coalesce(
            F.sum(
                F.col("all_odds")
                - odds(F.col("rows"))
                + (F.col("fitted_rows") - F.col("rows")) / F.col("rows")
            ),
            F.lit(0),
        ).alias("label_squares"),
    )


# Train/test splits, and sliding input windows for forecasters.

_STRIPE_BITS = 12


def floor_fraction(count: Column, fraction: float) -> Column:
    """Compute ``floor(fraction * count)`` using a rational number, since 0.29 * 100 is below 29 in floating point."""
    rational = Fraction(fraction).limit_denominator(1_000_000)
    return F.floor(count * rational.numerator / rational.denominator)


def chronological_split(series: Sequences, train_fraction: float = 0.8) -> Sequences:
    """Append ``split``: ``train`` for the first ``floor(train_fraction * n)`` of a group's n rows, else ``test``."""
    return series.with_columns(
        split=F.when(
            F.col("pos") < floor_fraction(F.col("length"), train_fraction), "train"
        ).otherwise("test")
    )


def random_split(
    points: DataFrame,
    test_fraction: float = 0.2,
    seed: int = 42,
    by: Sequence[str] = METRIC_KEY,
) -> DataFrame:
    """Append ``split``, with exactly ``ceil(test_fraction * n)`` of a group's n rows in ``test``.

    Points are ordered by a hash of the seed and ``point_id``, so the split is deterministic across task retries.
    Counts per hash bucket identify the bucket containing the train/test boundary, and only that bucket is sorted.
    """
    hashed = points.withColumn("_lot", F.xxhash64(F.lit(seed), "point_id"))
    bucketed = hashed.select(
        *by,
        "_lot",
        "point_id",
        F.shiftright("_lot", 64 - _STRIPE_BITS).alias("_stripe"),
    )
    group_window = Window.partitionBy(*by)
    buckets = bucketed.groupBy(*by, "_stripe").count()
    buckets = buckets.withColumns(
        {
            "_size": F.sum("count").over(group_window),
            "_end": F.sum("count").over(group_window.orderBy("_stripe")),
        }
    )
    buckets = buckets.withColumn(
        "_trained",
        floor_fraction(F.col("_size"), 1 - test_fraction)
        - (F.col("_end") - F.col("count")),
    )
    boundaries = Lookup(
        buckets.where(F.col("_trained").between(0, F.col("count") - 1)),
        [*by, "_stripe"],
        most=F.max("count"),
    )

    ranked = build_sequences(
        boundaries.attach_to(bucketed, "inner"),
        by,
        ["_lot", "point_id"],
        boundaries.measured["most"] or 0,
    )
    cutoffs = ranked.rows.where(F.col("pos") == F.col("_trained")).select(
        *by, F.struct("_lot", "point_id").alias("_cut")
    )
    split = (
        F.when(F.struct("_lot", "point_id") >= F.col("_cut"), "test")
        .otherwise("train")
        .alias("split")
    )
    return Lookup(cutoffs, by).attach_to(hashed).select(*points.columns, split)


def input_windows(series: Sequences, length: int | PerMetric = 10) -> Sequences:
    """Append the previous ``length`` values as ``inputs``, oldest first, dropping points with too little history."""
    lengths = PerMetric.of(length)
    max_length = max(lengths.values)

    def with_inputs(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumn(
            "inputs", F.collect_list("value").over(window.rowsBetween(-max_length, -1))
        )

    windows = (
        series.with_columns(_length=lengths.column())
        .sliding(with_inputs, before=max_length)
        .skip(F.col("_length"))
    )
    return windows.with_columns(
        inputs=F.slice("inputs", -F.col("_length"), F.col("_length"))
    ).drop("_length")
