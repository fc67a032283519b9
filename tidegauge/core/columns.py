"""Column helpers for quoting names, hashing join keys and evaluating expensive expressions once."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks so dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def fingerprint(*columns: Column) -> Column:
    """Hash string columns into a 128-bit join key, so joins don't need to carry the full strings."""
    # xxhash64 skips nulls, so add null indicators to distinguish their positions.
    hash_inputs = [expr for column in columns for expr in (column, column.isNull())]
    return F.struct(
        *(
            F.xxhash64(F.lit(seed), *hash_inputs).alias(f"half{seed}")
            for seed in range(2)
        )
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once. Spark would otherwise inline it into every filter that uses it."""
    return F.explode(F.array(expr))
