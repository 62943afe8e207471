"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ridelake.errors import RidelakeError
from ridelake.session import clone_session
from ridelake.storage import ScratchFolder, without_success_marker

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may go without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RidelakeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Create an empty scratch folder in shared storage."""
    return ScratchFolder(spark, get_scratch_root(spark), f"ridelake-{label}")


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back. The files are deleted when the application exits.

    This truncates the lineage and survives executor loss. It also gives the planner accurate size statistics,
    so the result is broadcast only if it is small. Pass ``target_session`` to read it in another session.
    """
    folder = create_scratch_folder(df.sparkSession, "step")
    folder.remove_at_exit()
    return _store(df, folder, target_session or df.sparkSession)


class IntermediateTables:
    """Context manager that tracks a job's intermediate tables and deletes any that remain on exit.

    With ``sparing_disk``, tables use zstd compression, and the shuffle files of a query that reads them
    are deleted as soon as it finishes instead of during Spark's periodic 30-minute cleanup.
    """

    def __init__(self, sparing_disk: bool = False):
        self._sparing_disk = sparing_disk
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``df`` for the duration of the job. In a loop, ``replacing`` releases the previous result."""
        folder = create_scratch_folder(df.sparkSession, "step")
        folder.remove_at_exit()
        if self._sparing_disk:
            stored_df = _store(
                df,
                folder,
                clone_session(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS),
                "zstd",
            )
        else:
            stored_df = _store(df, folder, df.sparkSession)
        self._folders[stored_df] = folder
        if replacing in self._folders:
            self.release(replacing)
        return stored_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete intermediate tables that will not be read again."""
        for df in dfs:
            self._folders.pop(df).remove()

    def hand_over(self, df: DataFrame) -> DataFrame:
        """Exclude a result table from the job's cleanup, keeping it until the application exits."""
        del self._folders[df]
        return df


def _store(
    df: DataFrame,
    folder: ScratchFolder,
    spark: SparkSession,
    compression: str | None = None,
) -> DataFrame:
    without_success_marker(df.write).parquet(
        folder.path, mode="append", compression=compression
    )
    return spark.read.schema(df.schema).parquet(folder.path)
