"""Queries that run each corpus operator on a full table in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontrail.llm.archive_reader import (
    locate_records,
    read_records,
    resolve_revisits,
)
from lessontrail.llm.archive_writer import write_archives
from lessontrail.llm.bpe import encode_documents
from lessontrail.llm.corpus import read_table
from lessontrail.llm.decontamination import find_contamination
from lessontrail.llm.license_scan import scan_licenses
from lessontrail.llm.quality import assess_documents
from lessontrail.llm.secret_scan import scan_secrets
from lessontrail.llm.shards import read_index, read_sequences, write_training_shards
from lessontrail.llm.simhash import group_near_duplicates
from lessontrail.llm.vocabulary import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    get_tokenizer_path,
)
from lessontrail.sources.scratch import create_workspace


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents that contain a benchmark item, with its coverage and tile count."""
    matches_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return matches_df.withColumn("n_tiles", F.size("tiles")).drop("tiles")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shards and return each slot with a digest of the tokens read back."""
    output_dir = create_workspace(spark)
    documents = read_table(spark, folder, "documents")
    write_training_shards(documents, output_dir, get_tokenizer_path(BYTE_VOCABULARY))
    digest = F.sha2("tokens", 256).alias("tokens_sha256")
    index_df = read_index(spark, output_dir).withColumn(
        "n_documents", F.size("doc_ids")
    )
    return index_df.join(
        read_sequences(spark, output_dir).select("slot", digest), "slot"
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group."""
    groups_df = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and the positions of literal license name matches."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(F.concat("base.label", "detections.label")).alias("labels"),
        "score",
        format_labels(F.col("detections.label")).alias("resolved_labels"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    base_kinds = ("assign", "access", "hex")
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and its document- and host-level filter results."""
    assessed_df = assess_documents(read_table(spark, folder, "documents"))
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return assessed_df.select(
        "doc_id",
        *base_cols,
        "kept",
        failed_rules,
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as packaged web archives and return metadata for each record read back."""
    archives = write_archives(
        read_table(spark, folder, "pages"), create_workspace(spark)
    )
    records_df = resolve_revisits(
        read_records(locate_records(archives)).drop("payload")
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, folder, "documents")
    return encode_documents(
        documents, get_tokenizer_path(WORD_VOCABULARY), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
