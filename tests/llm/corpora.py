"""Small synthetic corpora and pure Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "hash",
    "salt",
    "size",
    "count",
    "start",
    "offset",
    "score",
    "label",
    "fingerprint",
    "component_id",
    "node",
    "bucket",
    "blocks",
    "zone",
    "keys",
    "lane",
    "part",
    "content",
    "copies",
    "_0",
    "_salt",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two words",
    "tab\tand\x0bvertical\x0cfeed",
    "no\u00a0break Ünï 字 🙂",
    "\x00 x",
]


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with ids starting at 0 and rows in seeded random order."""
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    return make_df(spark, rows)


def make_df(
    spark, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns to test for name collisions."""
    df = spark.createDataFrame(rows, schema)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls first."""
    return sort_nulls_first(map(tuple, df.select(*columns).collect()))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components |= dict.fromkeys(components[right], components[left])
    return {node: min(component) for node, component in components.items()}
