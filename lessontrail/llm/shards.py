"""Write and read a corpus as binary token shards in training order.

Documents are tokenized and packed into fixed-length sequences. A keyed permutation assigns each
sequence a global *slot*, and shard ``k`` holds a range of consecutive slots at a fixed stride. A
trainer can therefore read shuffled data sequentially and resume at any step with one seek.

A complete output folder contains ``shard-NNNNNNNN.bin``, the Parquet table ``index``, which maps
each slot to its source documents, and ``layout.json``, which is written last.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import groupby, tee
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontrail.llm.corpus import doc_id, text_or_empty
from lessontrail.llm.feistel import FeistelPermutation
from lessontrail.llm.merges import ID_TYPE
from lessontrail.llm.tasks import resolve_file_system, map_rows, never_broadcast
from lessontrail.llm.transducers import StreamEncoder
from lessontrail.llm.vocabulary import load_vocabulary, broadcast_vocabulary
from lessontrail.session import session_settings, get_shuffle_partitions
from lessontrail.sources.files import Location
from lessontrail.sources.scratch import SHUFFLE_CLEANUP_CONF, materialize

# Cap the pack count so the table of pack sizes stays within 2 MiB. Larger corpora get larger packs.
_MAX_PACKS = 1 << 18
# A very large corpus has millions of shards, far too many to run one task per shard.
_MAX_TASKS = 1 << 16
_INDEX_SCHEMA = (
    "slot long, shard long, byte_offset long, n_tokens long, doc_ids array<long>"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot's tokens."""

    sequences: int
    sequence_tokens: int
    shard_sequences: int
    token_type: str
    separator_id: int
    key: str

    @property
    def stride(self) -> int:
        """Bytes per sequence."""
        return self.sequence_tokens * np.dtype(self.token_type).itemsize

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.shard_sequences)


def write_training_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    key: str = "epoch-0",
    sequence_tokens: int = 2048,
    shard_sequences: int = 2048,
    separator: str = "<|endoftext|>",
    pack_documents: int = 1024,
    waves: int = 4,
    max_tasks: int = _MAX_TASKS,
) -> ShardLayout:
    """Write all rows of ``doc_id`` and ``text`` as shards in a new folder, shuffled by ``key``.

    Documents are hash-partitioned into packs of about ``pack_documents``. Documents in a pack are
    concatenated, each followed by ``separator``, and only the pack's last sequence is padded, using
    the same token. The output depends only on the rows and arguments, not on input partitioning.
    Slots are written in ``waves`` batches, so each shuffle holds only that fraction of the tokens.
    Each wave is split into at most ``max_tasks`` ranges of whole shards.

    A null or empty text produces only the separator, and the separator string inside a text is
    encoded as ordinary text. Duplicate rows and null ids are preserved; other columns are ignored.
    """
    spark = documents.sparkSession
    target = Location(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    definition = broadcast_vocabulary(spark, tokenizer_path)
    vocabulary = load_vocabulary(definition.value)
    token_type = "<u2" if len(vocabulary.tokens) <= 1 << 16 else "<u4"
    separator_id = vocabulary.special_ids[separator]
    layout = ShardLayout(
        0, sequence_tokens, shard_sequences, token_type, separator_id, key
    )

    n_packs = min(documents.count() // pack_documents + 1, _MAX_PACKS)
    sequences_df = materialize(
        _build_packed_sequences(documents, definition, layout, n_packs),
        compression="zstd",
    )
    pack_offsets = _compute_pack_offsets(sequences_df, n_packs)
    layout = replace(layout, sequences=int(pack_offsets[-1]))
    slots_df = sequences_df.select(
        _assign_slot(pack_offsets, key), "n_tokens", "doc_ids", "tokens"
    )

    shards_per_wave = max(ceil(layout.shards / waves), 1)
    shards_per_task = ceil(shards_per_wave / max_tasks)
    for first_shard in range(0, max(layout.shards, 1), shards_per_wave):
        shard_in_wave = (F.expr(f"slot DIV {shard_sequences}") - first_shard).cast(
            "int"
        )
        partition_id = (shard_in_wave / shards_per_task).cast("int")
        wave_df = (
            slots_df.filter(shard_in_wave.between(0, shards_per_wave - 1))
            .repartitionById(ceil(shards_per_wave / shards_per_task), partition_id)
            .sortWithinPartitions("slot")
        )
        index_df = map_rows(
            wave_df, partial(_write_shards, target.uri, layout), _INDEX_SCHEMA
        )
        with session_settings(spark, SHUFFLE_CLEANUP_CONF):
            index_df.write.mode("append").parquet(f"{folder}/index")
    (target / "layout.json").publish_text(json.dumps(asdict(layout)))
    return layout


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``shard``, ``byte_offset``, unpadded ``n_tokens`` and ``doc_ids`` for each ``slot``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_sequences(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read ``slot`` and packed ``tokens`` for all sequences starting at ``first_slot``."""
    uri = Location(spark, folder).uri
    layout = read_layout(uri)
    first_shard = min(first_slot // layout.shard_sequences, layout.shards)
    n_partitions = min(max(layout.shards - first_shard, 1), _MAX_TASKS)
    shards_df = spark.range(first_shard, layout.shards, 1, n_partitions)
    reader = partial(_read_shards, uri, layout, first_slot)
    return never_broadcast(map_rows(shards_df, reader, "slot long, tokens binary"))


def iterate_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order starting at ``first_slot``, without requiring Spark."""
    layout = read_layout(folder)
    shards = zip(range(first_slot // layout.shard_sequences, layout.shards))
    for _, tokens in _read_shards(folder, layout, first_slot, shards):
        yield np.frombuffer(tokens, layout.token_type)


def read_layout(folder: str) -> ShardLayout:
    """Read the layout of a complete output folder, given as a URI or absolute path."""
    fs, path = resolve_file_system(folder)
    with fs.open_input_stream(f"{path}/layout.json") as source:
        return ShardLayout(**json.loads(source.read()))


def _build_packed_sequences(
    documents: DataFrame, definition: Broadcast, layout: ShardLayout, n_packs: int
) -> DataFrame:
    n_partitions = min(get_shuffle_partitions(documents), n_packs)
    partitioned_df = (
        documents.select(doc_id(), text_or_empty())
        .withColumn("draw", F.xxhash64("doc_id", "text"))
        .withColumn("pack", F.pmod("draw", F.lit(n_packs)))
        .repartitionById(n_partitions, F.col("pack").cast("int"))
        .sortWithinPartitions("pack", "draw", "doc_id")
    )
    return map_rows(
        partitioned_df.select("pack", "doc_id", "text"),
        partial(_pack_rows, definition, layout),
        "pack long, number long, n_tokens long, doc_ids array<long>, tokens binary",
    )


def _compute_pack_offsets(sequences_df: DataFrame, n_packs: int) -> np.ndarray:
    """Return the global index of each pack's first sequence, followed by the total count."""
    pack_counts = sequences_df.groupBy("pack").count().toArrow()
    sizes = np.zeros(n_packs + 1, np.int64)
    sizes[pack_counts["pack"].to_numpy() + 1] = pack_counts["count"].to_numpy()
    return np.cumsum(sizes)


def _assign_slot(pack_offsets: np.ndarray, key: str) -> Column:
    permutation = FeistelPermutation(int(pack_offsets[-1]), key)

    @F.arrow_udf("long")
    def slot(pack: pa.Array, position: pa.Array) -> pa.Array:
        return pa.array(
            permutation.forward(pack_offsets[pack.to_numpy()] + position.to_numpy())
        )

    # Mark the UDF nondeterministic so Spark does not run it for both the filter and the projection.
    return slot.asNondeterministic()("pack", "number").alias("slot")


def _pack_rows(
    definition: Broadcast, layout: ShardLayout, rows: Iterator[tuple]
) -> Iterator[tuple]:
    encoder = StreamEncoder(load_vocabulary(definition.value), match_special=False)
    rows, encoder_rows = tee(rows)
    encoded = zip(rows, encoder.encode_texts(text for _, _, text in encoder_rows))
    for pack, group in groupby(encoded, key=lambda item: item[0][0]):
        documents = (
            (document_id, token_ids) for (_, document_id, _), token_ids in group
        )
        for position, sequence in enumerate(_split_into_sequences(documents, layout)):
            yield pack, position, *sequence


def _split_into_sequences(
    documents: Iterable[tuple], layout: ShardLayout
) -> Iterator[tuple]:
    stride = layout.stride
    separator = np.array([layout.separator_id], layout.token_type).tobytes()
    buffer, doc_ids = bytearray(), []
    for document_id, token_ids in documents:
        buffer += (
            np.frombuffer(token_ids, ID_TYPE).astype(layout.token_type).tobytes()
            + separator
        )
        doc_ids.append(document_id)
        while len(buffer) >= stride:
            yield layout.sequence_tokens, doc_ids, bytes(buffer[:stride])
            del buffer[:stride]
            doc_ids = [document_id] if buffer else []
    if buffer:
        n_tokens = len(buffer) // len(separator)
        yield n_tokens, doc_ids, bytes(buffer) + separator * (
            layout.sequence_tokens - n_tokens
        )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _write_shards(
    folder: str, layout: ShardLayout, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Write each shard via a temp file and rename, yielding index rows. Retries are idempotent."""
    fs, path = resolve_file_system(folder)
    sharded_rows = ((*divmod(row[0], layout.shard_sequences), *row) for row in rows)
    for shard, sequences in groupby(sharded_rows, key=itemgetter(0)):
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as sink:
            for _, position, slot, n_tokens, doc_ids, tokens in sequences:
                sink.write(tokens)
                yield slot, shard, position * len(tokens), n_tokens, doc_ids
        fs.move(temp_path, _shard_path(path, shard))


def _read_shards(
    folder: str, layout: ShardLayout, first_slot: int, shards: Iterable[tuple]
) -> Iterator[tuple]:
    (fs, path), stride = resolve_file_system(folder), layout.stride
    for (shard,) in shards:
        start = shard * layout.shard_sequences
        slots = range(
            max(start, first_slot),
            min(start + layout.shard_sequences, layout.sequences),
        )
        with fs.open_input_file(_shard_path(path, shard)) as source:
            if source.size() != (slots.stop - start) * stride:
                raise OSError(f"shard {shard} of {folder} has the wrong size")
            source.seek(source.size() - len(slots) * stride)
            for slot in slots:
                yield slot, source.read(stride)
