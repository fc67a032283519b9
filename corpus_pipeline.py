"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input data directory.
All stages except the last preserve the input columns, regardless of their names. Null text is treated
as empty, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.workspace import resolve_output_dir
from tidegauge.llm.document_dedup import ExactDedup, drop_near_duplicates
from tidegauge.llm.mixing import TRAINING_MIX, mix_sources
from tidegauge.llm.tokens import END_ID, SEQUENCE_LENGTH, pack_documents
from tidegauge.llm.toxicity import THRESHOLD, ToxicityScorer, is_held_out


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score at or above the threshold, based on the labelled examples in ``sf_dir``.

    Each row is scored on its text alone, so duplicates get the same result and null or duplicate ids have no effect.
    """
    train_labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(
        ~is_held_out(F.col("doc_id"))
    )
    labelled_texts = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return ToxicityScorer().drop_toxic(docs, train_labels, THRESHOLD, labelled_texts)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest id per group, even when entire rows are duplicated."""
    return ExactDedup().drop_copies(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per cluster of SimHash near-duplicates. Rows with a null id are retained."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix. Each appears zero, one or two times, with its original id.

    Output is ordered by shard and slot. Draws are split evenly across duplicate input rows, which end up adjacent.
    """
    return mix_sources(docs, TRAINING_MIX).whole_documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Best-fit pack all rows, including duplicates, in input order and return the pieces with their token ids.

    When several sequences fit a piece equally well, the most recently used one is chosen.
    """
    pieces = pack_documents(docs, END_ID, SEQUENCE_LENGTH, keep_order=True).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", keep_first_copies),
    ("simhash_dedup", keep_first_near_copies),
    ("source_mix", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to ``<output_dir>/<stage>``, which must not already exist, and then read back.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
