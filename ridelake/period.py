"""The calendar month, which is the granularity at which trips are loaded, partitioned and overwritten."""

import re
from typing import NamedTuple, Self

# Formats of the publisher's monthly filenames and the lake's partition directories.
FILENAME_FORMAT = "fhvhv_tripdata_%04d-%02d.parquet"
FOLDER_FORMAT = "year=%04d/month=%02d"


class Period(NamedTuple):
    """A year and month. Periods sort chronologically."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a ``YYYY-MM`` string."""
        match = re.fullmatch(r"([0-9]{4})-(0[1-9]|1[0-2])", text)
        if not match:
            raise ValueError(f"{text!r} is not a month of the form YYYY-MM")
        return cls(int(match[1]), int(match[2]))

    def __str__(self) -> str:
        return f"{self.year}-{self.month:02d}"

    @property
    def ordinal(self) -> int:
        """The number of months since January of year 0, so consecutive months differ by one."""
        return self.year * 12 + self.month - 1

    @property
    def filename(self) -> str:
        """The publisher's filename for this month."""
        return FILENAME_FORMAT % self

    @property
    def folder(self) -> str:
        """The month's partition directory, relative to the table root."""
        return FOLDER_FORMAT % self

    def shifted(self, months: int) -> "Period":
        """Return this period offset by ``months``. Negative values give earlier periods."""
        year, month_index = divmod(self.ordinal + months, 12)
        return Period(year, month_index + 1)

    def through(self, end: "Period") -> list["Period"]:
        """Return every month from this one to ``end``, inclusive."""
        return [
            self.shifted(offset) for offset in range(end.ordinal - self.ordinal + 1)
        ]
