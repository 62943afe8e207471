"""A month-partitioned PySpark data lake of ride-hailing trips: ingestion, marts, reports, audits and models."""

from ridelake.period import Period
from ridelake.sources.lake import Lake

__all__ = ["Lake", "Period"]
