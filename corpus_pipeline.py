"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Every stage takes the session, the previous stage's output, and the corpus directory. All but the
last preserve their input schema. Handling of nulls, duplicate rows and ties is documented on the
operator that each stage calls; empty input produces empty output.

When run as a job, ``spark-submit corpus_pipeline.py CORPUS OUTPUT`` writes every stage's table
under ``OUTPUT``, and resumes from the last completed stage after an interruption.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontrail.llm.bpe import encode_documents
from lessontrail.llm.corpus import read_table
from lessontrail.llm.decontamination import remove_contaminated_documents
from lessontrail.llm.line_dedup import without_repeated_lines
from lessontrail.llm.quality import filter_by_quality
from lessontrail.llm.simhash import drop_near_duplicates
from lessontrail.llm.stages import list_completed_stages, run_stages
from lessontrail.llm.vocabulary import WORD_VOCABULARY, get_tokenizer_path
from lessontrail.session import build_session
from lessontrail.sources.scratch import create_workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null or empty, fail a quality rule, or come from bad hosts."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 or 5% of an earlier line; drop documents left blank."""
    return without_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table."""
    return remove_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids``, with a SHA-256 digest of the decoded text."""
    encoded = encode_documents(
        docs, get_tokenizer_path(WORD_VOCABULARY), round_trip=True
    )
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus, writing each result as Parquet for the next stage to read.

    Without ``output``, the tables are temporary and last until the application ends. With it, the
    run can be resumed; see ``run_stages``.
    """
    return run_stages(spark, STAGES, sf_dir, output or create_workspace(spark))


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' tables; name it again to resume"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus_pipeline")
    run(spark, args.corpus, args.output)
    for stage in list_completed_stages(spark, args.output):
        print(f"{stage.name}\t{stage.rows} rows\t{args.output}/{stage.table}")


if __name__ == "__main__":
    main()
