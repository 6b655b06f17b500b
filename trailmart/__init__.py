"""Location analytics for a social network's event log, as Spark DataFrame jobs."""

__version__ = "0.1.0"
