"""File system operations that the DataFrame API does not provide.

They use the session's Hadoop configuration, so they work on any file system Spark can read.
"""

import secrets
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrameWriter, SparkSession

from ridelake.errors import RidelakeError


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (absolute, with a scheme), as Spark reports it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the matching paths, sorted. Intended for directories and marker files, not a table's data files."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def any_parquet_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any Parquet file that Spark would read from ``folder``, or None if there is none."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        path = entries.next().getPath().toString()
        if path.endswith(".parquet") and not path.rpartition("/")[2].startswith(
            ("_", ".")
        ):
            return path
    return None


def glob_last(spark: SparkSession, pattern: str) -> str | None:
    """Return the last matching path in sort order, or None if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    sorted_statuses = fs.globStatus(hadoop_path)
    return sorted_statuses[-1].getPath().toString() if sorted_statuses else None


def read_parquet_schema(spark: SparkSession, file: str) -> str:
    """Read the schema from a file's footer, as a Parquet message type string."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    source = parquet.util.HadoopInputFile.fromPath(
        _get_fs_and_path(spark, file)[1], spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(source)) as reader:
        return reader.getFileMetaData().getSchema().toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically. Raises ``RidelakeError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise RidelakeError(
            f"could not create {path}; is another job writing to the lake?"
        )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def parent(path: str) -> str:
    """Return the parent directory of the path."""
    return path.rpartition("/")[0]


def without_success_marker(writer: DataFrameWriter) -> DataFrameWriter:
    """Disable the writer's ``_SUCCESS`` file, for tables whose readers never check for one."""
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)


def with_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure the writer to append through its own staging directory, so it commits only its own files.

    By default all jobs share one staging directory, and a commit publishes everything in it, including
    output left by a killed job. A distinct attempt id gives this write a separate directory.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


class ScratchFolder:
    """A uniquely named temporary directory for this run. It is the only thing the library deletes."""

    def __init__(self, spark: SparkSession, inside: str, label: str):
        self.path = f"{inside.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._file_system.deleteOnExit(self._location)
