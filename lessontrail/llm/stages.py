"""Run corpus stages in order with checkpoints, so a failed application reruns at most one stage.

Each stage attempt writes a new Parquet table, then publishes a small checkpoint file that points
to it. A table is committed only once its checkpoint exists. Nothing is overwritten or deleted.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from lessontrail.llm.corpus import read_table
from lessontrail.session import session_settings
from lessontrail.sources.files import Location
from lessontrail.sources.scratch import SHUFFLE_CLEANUP_CONF

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageCheckpoint:
    """Metadata for a completed stage, with its ``table`` path relative to the output directory."""

    name: str
    source: str
    table: str
    schema: str
    rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus: str,
    output_dir: str,
) -> DataFrame:
    """Apply named stages to the documents in ``corpus`` and return the last stage's output.

    Stages already checkpointed in ``output_dir`` are skipped. Raises ``ValueError`` if the
    checkpoints were written with a different corpus URI or different stage names. Changes to the
    corpus content or to a stage's code are not detected and require a new output directory.
    """
    completed = list_completed_stages(spark, output_dir)
    docs = read_table(spark, corpus, "documents")
    source = Location(spark, str(corpus)).uri
    for index, (name, stage) in enumerate(stages):
        if index < len(completed):
            checkpoint = completed[index]
            if (checkpoint.name, checkpoint.source) != (name, source):
                raise ValueError(
                    f"{output_dir} holds {checkpoint.name} of {checkpoint.source} instead"
                )
        else:
            checkpoint = _write_stage(
                stage(spark, docs, corpus), output_dir, index, name, source
            )
        docs = spark.read.schema(checkpoint.schema).parquet(
            f"{output_dir}/{checkpoint.table}"
        )
        source = checkpoint.table
    return docs


def list_completed_stages(
    spark: SparkSession, output_dir: str
) -> list[StageCheckpoint]:
    """Return the checkpoints in an output directory, in stage order."""
    checkpoint_dir = Location(spark, f"{output_dir}/receipts")
    return [
        StageCheckpoint(**json.loads((checkpoint_dir / name).read_text()))
        for name in checkpoint_dir.names()
    ]


def _write_stage(
    df: DataFrame, output_dir: str, index: int, name: str, source: str
) -> StageCheckpoint:
    spark = df.sparkSession
    table = f"{name}/{uuid.uuid4().hex}"
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(f"{output_dir}/{table}")
    row_count = spark.read.schema(df.schema).parquet(f"{output_dir}/{table}").count()
    checkpoint = StageCheckpoint(name, source, table, df.schema.toDDL(), row_count)
    checkpoint_file = Location(spark, f"{output_dir}/receipts/{index:03d}.json")
    checkpoint_file.publish_text(json.dumps(asdict(checkpoint)))
    return checkpoint
