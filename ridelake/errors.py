"""Library exceptions and the error types that jobs treat as recoverable."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class RidelakeError(Exception):
    """Base class for all errors raised by the library itself."""


class MissingDataError(RidelakeError):
    """A required table, month or file was not found in storage."""


class MissingColumnsError(RidelakeError):
    """A source trip file is missing the required ``columns``."""

    def __init__(self, columns: Sequence[str]):
        self.columns = ", ".join(columns)
        super().__init__(f"the file lacks {self.columns}")


class InvalidZoneListError(RidelakeError):
    """A zone list is missing a column, or has duplicate ids that would fan out the join with trips."""


# Data and storage errors. Jobs report these against the affected month and continue.
JOB_FAILURES = (RidelakeError, PySparkException, Py4JJavaError)


def describe_error(error: Exception) -> str:
    """Return a one-line error summary, unwrapping Spark's "job aborted" exceptions to their root cause."""
    message = _root_cause(error) if isinstance(error, Py4JJavaError) else str(error)
    return message.strip().partition("\n")[0] or type(error).__name__


def _root_cause(error: Py4JJavaError) -> str:
    cause = error.java_exception
    while (next_cause := cause.getCause()) is not None:
        cause = next_cause
    return cause.toString()
