"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from floorstats.session import is_local
from floorstats.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_paths: ContextVar[list[tuple[Folder, str]] | None] = ContextVar(
    "spools", default=None
)


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``. Only local mode can do without one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if shared_dir:
        if (
            current_dir is None
            or urlparse(shared_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(shared_dir)
    elif current_dir is None:
        if not is_local(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="floorstats-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage so reuse does not recompute it."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet, enabling column pruning and accurate size statistics."""
    spark = rows.sparkSession
    path = scratch_folder(spark, "spool")
    if (tracked_paths := _temporary_paths.get()) is not None:
        parent, _, name = path.rpartition("/")
        tracked_paths.append((Folder(spark, parent), name))
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_spools() -> Iterator[None]:
    """On exit, delete the files written by this thread's ``spool`` calls within the block."""
    tracked_paths = []
    token = _temporary_paths.set(tracked_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for parent, name in tracked_paths:
            parent.remove(name)
