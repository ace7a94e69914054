"""Exceptions that abort a job before it publishes invalid data."""


class TillhouseError(Exception):
    """Base class of the errors raised by this library."""


class DataCheckError(TillhouseError):
    """Newly written rows failed a data quality check and were not published."""


class AmbiguousMergeError(TillhouseError):
    """Multiple source rows would update the same target row."""


class TableError(TillhouseError):
    """A table is missing, or its state does not allow the requested write."""
