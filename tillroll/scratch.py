"""Storage for intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll import settings
from tillroll.errors import TillrollError
from tillroll.filesystem import FileSystem

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without it."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise TillrollError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return spark.sparkContext.getCheckpointDir()


def _create_folder(
    spark: SparkSession, scope: ExitStack | None
) -> tuple[str, Callable[[], object]]:
    folder = f"{shared_folder(spark)}/tillroll-{uuid.uuid4().hex}"
    cleanup = FileSystem(spark).make_temporary_folder(folder)
    if scope:
        scope.callback(cleanup)
    return folder, cleanup


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the enclosing scope or application exits."""
    return _create_folder(spark, _scope.get())[0]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit so that they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def register_cleanup(cleanup: Callable[[], object]) -> None:
    """Register a callback to run when the enclosing :func:`scratch_scope` exits. No-op outside a scope."""
    if scope := _scope.get():
        scope.callback(cleanup)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch folder as Parquet and read it back, truncating its lineage."""
    return _write_and_reload(df, create_scratch_folder(df.sparkSession))


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(
        f"{folder}/rows", compression=settings.get_parquet_codec(df.sparkSession)
    )
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


class IterationCheckpointer:
    """Checkpoints each iteration and deletes the previous checkpoint. The last is kept until the loop's scope exits."""

    def __init__(self):
        self._scope = _scope.get()
        self._free_latest = lambda: None

    def next(self, df: DataFrame) -> DataFrame:
        folder, cleanup = _create_folder(df.sparkSession, self._scope)
        checkpointed_df = _write_and_reload(df, folder)
        self._free_latest()
        self._free_latest = cleanup
        return checkpointed_df
