"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lessontrail.session import session_settings
from lessontrail.sources.files import Location, OwnedLocation

# Once a step's result is written, its shuffle files only waste executor disk space.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SCOPED_WORKSPACES: ContextVar[list[OwnedLocation] | None] = ContextVar(
    "short_lived", default=None
)
_APPLICATION_WORKSPACES: list[OwnedLocation] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = OwnedLocation(
        spark, f"{tempfile.gettempdir()}/lessontrail-{uuid.uuid4().hex}"
    )
    sc.setCheckpointDir(temp_dir.path)
    temp_dir.remove_at_exit()
    return sc.getCheckpointDir()


def create_workspace(spark: SparkSession) -> str:
    """Create an empty scratch directory that by default lasts until the application exits."""
    workspace = OwnedLocation(
        spark, f"{get_checkpoint_dir(spark)}/lessontrail-{uuid.uuid4().hex}"
    )
    workspace.make_folder()
    if (scoped_workspaces := _SCOPED_WORKSPACES.get()) is None:
        workspace.remove_at_exit()
        _APPLICATION_WORKSPACES.append(workspace)
    else:
        scoped_workspaces.append(workspace)
    return workspace.path


def remove_if_owned(location: Location) -> bool:
    """Delete a directory only if it is in one of this run's workspaces; return True if deleted."""
    for workspace in _APPLICATION_WORKSPACES:
        if location.path.startswith(f"{workspace.path}/"):
            workspace.remove_part(location)
            return True
    return False


@contextmanager
def short_lived_workspaces() -> Iterator[None]:
    """Delete the workspaces created in this block on exit, as long-running streams require."""
    scoped_workspaces: list[OwnedLocation] = []
    token = _SCOPED_WORKSPACES.set(scoped_workspaces)
    try:
        yield
    finally:
        _SCOPED_WORKSPACES.reset(token)
        for workspace in scoped_workspaces:
            workspace.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to shared storage.

    Unlike a checkpoint, the written table has accurate size statistics, so Spark broadcasts it
    in a join exactly when it is small enough.
    """
    return _write_and_reload(rows, create_workspace(rows.sparkSession), compression)


def materialize_with_cleanup(
    transform: Callable[..., DataFrame], rows: DataFrame, *args
) -> DataFrame:
    """Materialize ``transform(rows, *args)`` and delete the intermediate tables it created."""
    workspace = create_workspace(rows.sparkSession)
    with short_lived_workspaces():
        return _write_and_reload(transform(rows, *args), workspace, "snappy")


def _write_and_reload(rows: DataFrame, workspace: str, compression: str) -> DataFrame:
    spark = rows.sparkSession
    path = f"{workspace}/rows"
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
