"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate columns.
CLASHING_COLUMNS = (
    "row",
    "document",
    "salt",
    "key",
    "count",
    "host",
    "failed",
    "line",
    "cleaned",
)


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate one line of synthetic words, different for every seed."""
    rng = random.Random(seed)
    syllables = [c + v for c in "bdfgklmnprstvz" for v in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def create_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    padded_rows = [(*row, "site.example")[:3] for row in rows]
    full_rows = [
        (i, text, "en", source, text and len(text) or 0)
        for i, text, source in padded_rows
    ]
    return create_df(spark, full_rows, DOCUMENT_SCHEMA)


def create_df(spark, rows, schema):
    """Create a DataFrame with three partitions from the rows and a DDL schema."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(df):
    """Add columns with colliding names, which an operator must tolerate and leave unchanged."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def collect_sorted_tuples(df, *columns):
    """Collect the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, df.select(*(columns or ["*"])).collect()), key=repr)


def ordered(rows):
    """Sort plain tuples in the same order as ``collect_sorted_tuples``."""
    return sorted(rows, key=repr)
