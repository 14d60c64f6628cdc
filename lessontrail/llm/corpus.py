"""Corpus table reader and column expressions for identifying documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with empty strings, keeping its name."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a non-null ``document`` key that sorts by ``doc_id``, with null ids last.

    Rows with the same id but different text are distinct documents. Rows with the same id and
    text are duplicates.
    """
    return F.struct(
        F.coalesce(doc_id(), F.lit(_MAX_DOC_ID)).alias("id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("document")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")
