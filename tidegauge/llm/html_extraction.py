"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek 2011).

Each page is split into text blocks. The first pass grades each block by its length, link density and stop-word
density. The second labels the ambiguous blocks based on their nearest good or bad neighbours.

Adverts and comments can score like article text, so between the passes the grades are used to locate the main content,
and blocks that the markup separates from it are removed. Tags and class names are only hints, and are ignored on
elements that enclose the main content. Every step operates on a page's array of blocks, so no shuffle is needed.
"""

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from tidegauge.core.columns import evaluate_once
from tidegauge.llm.batches import limit_arrow_batch_size
from tidegauge.llm.html_blocks import BLOCK_SCHEMA, split_blocks

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a about all an and are as at be been but by can for from had has have he her his if in is it its not of on "
    "or she so that the their there they this to was we were which who will with would you "
    "aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat im in ist "
    "mit nach nicht noch oder sich sie sind um und von war wie wird zu zum zur "
    "à au aux avec ce cette dans de des du elle en est et il ils la le les mais ne nous on ou par pas plus pour "
    "que qui sa se ses son sont sur un une vous "
    "a al como con de del el en es esta este fue ha la las le lo los más no o para pero por que se sin sobre su "
    "sus un una y ya".split()
)

# First-pass grades. BARE blocks are long enough but have a low stop-word density.
BAD, SHORT, BARE, NEAR_GOOD, GOOD = range(5)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds and weights for block classification.

    Blocks under ``short_chars`` are too short to classify, and those over ``long_chars`` can be good without context.

    When locating the main content, each character is weighted by its block's grade, using ``grade_weights``. The weight
    is multiplied by ``hint_weight`` inside an ``article``, again if the container has an ``h1``, and once more if both
    apply. It is reduced inside boilerplate.
    """

    short_chars: int = 70
    long_chars: int = 200
    few_stop_words: float = 0.10
    many_stop_words: float = 0.18
    max_link_density: float = 0.5
    grade_weights: tuple[float, ...] = (0.0, 0.125, 0.25, 1.0, 1.0)
    hint_weight: float = 4.0
    stop_words: Collection[str] = STOP_WORDS


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def extract_main_text(
    pages: DataFrame, html_column: str = "html", rules: BlockRules = BlockRules()
) -> DataFrame:
    """Append ``text``, the page's content blocks joined in order by newlines, replacing any column of that name.

    A null or empty page, or one without an article, produces an empty string. Pages are never truncated, and
    malformed HTML is tolerated. Each input row produces one output row, regardless of its other columns. If several
    candidates for the main content have the same weight, the first is used.
    """
    blocks_type = ArrayType(StructType.fromDDL(BLOCK_SCHEMA))

    @F.arrow_udf(blocks_type)
    def parse_blocks(html: pa.Array) -> pa.Array:
        return pa.array(
            [split_blocks(page.as_py()) for page in html], to_arrow_type(blocks_type)
        )

    limit_arrow_batch_size(pages.sparkSession)
    # Rename the input columns by position to avoid collisions with the intermediate columns.
    renamed = pages.toDF(*(f"_{idx}" for idx in range(len(pages.columns))))
    html = F.make_valid_utf8(
        F.coalesce(f"_{pages.columns.index(html_column)}", F.lit(""))
    )
    classified = _classify_blocks(
        renamed.withColumn("blocks", evaluate_once(parse_blocks(html))), rules
    )
    labelled = _label_content_blocks(
        _remove_boilerplate(_locate_main_content(classified, rules))
    )

    input_columns = [
        F.col(f"_{idx}").alias(name)
        for idx, name in enumerate(pages.columns)
        if name.lower() != "text"
    ]
    content_blocks = F.filter("blocks", lambda _, idx: F.col("labels")[idx])
    return labelled.select(
        *input_columns, F.array_join(content_blocks["text"], "\n").alias("text")
    )


def _classify_blocks(pages: DataFrame, rules: BlockRules) -> DataFrame:
    """Run the first pass: append ``grades``, the context-free classification of each of the ``blocks``."""

    def is_stop_word(word: Column) -> Column:
        return F.btrim(word, F.lit(".,;:!?")).isin(*rules.stop_words)

    def stop_word_density(block: Column) -> Column:
        word_count = (
            F.length(block["text"]) - F.length(F.replace(block["text"], F.lit(" "))) + 1
        )
        return (
            F.size(F.filter(F.split(F.lower(block["text"]), " "), is_stop_word))
            / word_count
        )

    def grade_block(block: Column, density: Column) -> Column:
        length = F.length(block["text"])
        return (
            F.when(block["link_chars"] > rules.max_link_density * length, BAD)
            .when(length < rules.short_chars, SHORT)
            .when(
                (density >= rules.many_stop_words) & (length > rules.long_chars), GOOD
            )
            .when(density >= rules.few_stop_words, NEAR_GOOD)
            .otherwise(BARE)
        )

    return pages.withColumn(
        "grades",
        evaluate_once(
            F.zip_with("blocks", F.transform("blocks", stop_word_density), grade_block)
        ),
    )


def _locate_main_content(pages: DataFrame, rules: BlockRules) -> DataFrame:
    """Aggregate block weights into ``parents`` and append ``anchor``, the index of the top parent's top block."""
    entries = F.col("entries")
    offsets = F.col("cuts")
    boost = rules.hint_weight

    def score_block(block: Column, idx: Column) -> Column:
        grade = F.col("grades")[idx]
        boilerplate = block["mark"]
        container = block["holder"]
        may_be_wrapper = ~boilerplate["is_tag"] & (
            container.isNotNull() | (boilerplate["first"] < boilerplate["last"])
        )
        article_boost = F.when(container["is_tag"], boost).otherwise(1.0)
        title_boost = F.when(
            F.coalesce(container, block["parent"])["has_title"], boost * article_boost
        ).otherwise(1.0)
        markup_factor = (
            F.when(boilerplate.isNull(), title_boost)
            .when(boilerplate["has_title"], 1.0)
            .when(may_be_wrapper, boost**-2)
        )
        weighted_chars = F.when(
            container.isNotNull() | (grade > SHORT),
            F.length(block["text"]) * article_boost,
        )
        return F.struct(
            block["parent"].alias("parent"),
            idx.alias("at"),
            (
                weighted_chars
                * markup_factor
                * F.lit(list(map(float, rules.grade_weights)))[grade]
            ).alias("weight"),
            F.when(grade > SHORT, F.length(block["text"])).alias("chars"),
        )

    def index_if_new_parent(entry: Column, idx: Column) -> Column:
        return F.when(
            ~entry["parent"].eqNullSafe(F.get(entries, idx - 1)["parent"]), idx
        )

    def aggregate_group(group: Column) -> Column:
        long_entries = F.filter(group, lambda entry: entry["chars"].isNotNull())
        top_entry = F.array_max(
            F.transform(
                group,
                lambda entry: F.struct(entry["weight"], (-entry["at"]).alias("early")),
            )
        )
        return F.struct(
            _array_sum(group["weight"]).alias("weight"),
            top_entry["early"].alias("early"),
            _array_sum(long_entries["chars"]).alias("chars"),
            long_entries["at"].alias("long"),
        )

    positive_entries = F.filter(
        F.transform("blocks", score_block), lambda entry: entry["weight"] > 0
    )
    groups = F.transform(
        F.slice(offsets, 2, F.size(offsets)),
        lambda end, idx: F.slice(entries, offsets[idx] + 1, end - offsets[idx]),
    )
    group_starts = F.array_compact(F.transform(entries, index_if_new_parent))
    main_parent = F.inline_outer(F.array(F.array_max("parents")))
    return (
        pages.withColumn("entries", evaluate_once(F.sort_array(positive_entries)))
        .withColumn(
            "cuts", evaluate_once(F.array_append(group_starts, F.size(entries)))
        )
        .withColumn("parents", evaluate_once(F.transform(groups, aggregate_group)))
        .select("*", main_parent.alias("weight", "early", "main_chars", "main_long"))
        .withColumn("anchor", -F.col("early"))
    )


def _remove_boilerplate(pages: DataFrame) -> DataFrame:
    """Drop blocks that the markup separates from the anchor. Without article markup, prose outside the body is BAD.

    The body runs from the title to the last parent with the main parent's ``kind`` or a similar size. The content
    span is the anchor's container, or else its parent if that has no BAD blocks and isn't the whole page.
    """
    anchor = F.get("blocks", "anchor")
    grades = F.col("grades")
    kept_indices = F.col("kept")

    def get_span_grades(span: Column) -> Column:
        return F.slice(grades, span["first"] + 1, span["last"] - span["first"] + 1)

    def excludes_anchor(span: Column) -> Column:
        return span.isNotNull() & ~_span_contains(span, F.col("anchor"))

    def is_confirmed_boilerplate(span: Column) -> Column:
        is_prose = (F.array_min(get_span_grades(span)) > BAD) & (
            F.array_max(get_span_grades(span)) >= NEAR_GOOD
        )
        return excludes_anchor(span) & ~is_prose

    def index_if_kept(block: Column, idx: Column) -> Column:
        is_boilerplate = excludes_anchor(block["mark"]) | F.array_contains(
            "doubts", block["doubt"]
        ).eqNullSafe(True)
        is_outside_main = excludes_anchor(block["holder"]) | (
            anchor["holder"].isNotNull() & ~_span_contains(anchor["holder"], idx)
        )
        return F.when(anchor.isNotNull() & ~is_boilerplate & ~is_outside_main, idx)

    def is_similar_to_main(parent: Column) -> Column:
        is_large = (F.size(parent["long"]) > 1) & (
            3 * parent["chars"] > F.col("main_chars")
        )
        block = F.get("blocks", -parent["early"])
        return ((block["kind"] == anchor["kind"]) | is_large) & ~excludes_anchor(
            block["mark"]
        )

    def regrade_block(idx: Column) -> Column:
        is_outside_body = ~_span_contains(anchor["parent"], idx) & ~idx.between(
            F.col("first"), F.col("last")
        )
        is_untagged_article = ~anchor["holder"]["is_tag"].eqNullSafe(True) & (
            F.size("main_long") > 1
        )
        return F.when(
            is_untagged_article & is_outside_body & (grades[idx] > SHORT), BAD
        ).otherwise(grades[idx])

    def is_bad_in_parent(idx: Column) -> Column:
        return _span_contains(anchor["parent"], idx) & (grades[idx] == BAD)

    title_indices = F.filter(
        kept_indices,
        lambda idx: (idx <= F.col("first")) & (F.col("blocks")[idx]["tag"] == "h1"),
    )
    use_parent_span = F.exists(
        kept_indices, lambda idx: ~_span_contains(anchor["parent"], idx)
    ) & ~F.exists(kept_indices, is_bad_in_parent)
    content_span = F.coalesce(
        anchor["holder"], F.when(F.col("has_frame"), anchor["parent"])
    )
    body_indices = F.flatten(F.filter("parents", is_similar_to_main)["long"])
    return (
        pages.withColumn(
            "doubts",
            evaluate_once(
                F.filter(
                    F.array_distinct(F.array_compact("blocks.doubt")),
                    is_confirmed_boilerplate,
                )
            ),
        )
        .withColumn(
            "kept", evaluate_once(F.array_compact(F.transform("blocks", index_if_kept)))
        )
        .select(
            "*",
            F.inline(
                F.array(
                    F.struct(
                        F.array_min(body_indices).alias("first"),
                        F.array_max(body_indices).alias("last"),
                    )
                )
            ),
        )
        .withColumn(
            "first", evaluate_once(F.coalesce(F.array_max(title_indices), "first"))
        )
        .withColumn("has_frame", evaluate_once(use_parent_span))
        .withColumn(
            "framed",
            evaluate_once(
                F.transform(kept_indices, lambda idx: _span_contains(content_span, idx))
            ),
        )
        .withColumn("is_marked", evaluate_once(anchor["holder"].isNotNull()))
        .withColumn("grades", evaluate_once(F.transform(kept_indices, regrade_block)))
        .withColumn(
            "blocks",
            evaluate_once(F.transform(kept_indices, lambda idx: F.col("blocks")[idx])),
        )
    )


def _span_contains(span: Column, idx: Column) -> Column:
    return idx.between(span["first"], span["last"]).eqNullSafe(True)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _label_content_blocks(pages: DataFrame) -> DataFrame:
    """Run the second pass: append ``labels``, true for content blocks."""

    def fill_gap(prev_idx: Column, next_idx: Column) -> Column:
        return F.array_repeat(
            F.struct(prev_idx.alias("before"), next_idx.alias("after")),
            next_idx - prev_idx,
        )

    def label_block(block: Column, idx: Column) -> Column:
        in_content_span = F.col("framed")[idx]

        def is_good(neighbour_idx: Column) -> Column:
            return F.coalesce(
                F.get("grades", neighbour_idx) >= F.col("good"), in_content_span
            )

        def is_good_sibling(neighbour_idx: Column) -> Column:
            other = F.get("blocks", neighbour_idx)
            return (
                is_good(neighbour_idx)
                & (other["parent"] == block["parent"])
                & (other["tag"] == block["tag"])
            )

        grade = F.get("grades", idx)
        prev_idx = F.get("around", idx)["before"]
        next_idx = F.get("around", idx)["after"]
        return (
            F.when((grade == BAD) | (grade >= F.col("good")), grade != BAD)
            .when(
                block["tag"].rlike("^h[1-6]$"),
                is_good(next_idx) | (in_content_span & (block["tag"] == "h1")),
            )
            .when(
                in_content_span | (grade == NEAR_GOOD),
                is_good(prev_idx) | is_good(next_idx),
            )
            .otherwise(
                (is_good(prev_idx) & is_good(next_idx))
                | is_good_sibling(prev_idx)
                | is_good_sibling(next_idx)
            )
        )

    # Inside a content container, NEAR_GOOD counts as good. A page with no good block falls back to its highest grade.
    target_grade = F.when(F.col("is_marked"), NEAR_GOOD).otherwise(GOOD)
    min_good_grade = F.least(
        target_grade, F.greatest(F.array_max("grades"), F.lit(BARE))
    )
    resolved_indices = F.transform(
        "grades",
        lambda grade, idx: F.when((grade == BAD) | (grade >= F.col("good")), idx),
    )
    gaps = F.zip_with(
        F.array_prepend("decided", -1),
        F.array_append("decided", F.size("grades")),
        fill_gap,
    )
    return (
        pages.withColumn("good", evaluate_once(min_good_grade))
        .withColumn("decided", evaluate_once(F.array_compact(resolved_indices)))
        .withColumn("around", evaluate_once(F.flatten(gaps)))
        .withColumn("labels", evaluate_once(F.transform("blocks", label_block)))
    )
