"""Exceptions raised by shelfcast jobs."""


class DataError(Exception):
    """Base class for non-retryable errors caused by the input data."""


class SchemaDriftError(DataError):
    """The columns of the input rows or files do not match the table's declared schema."""


class RejectedLinesError(DataError):
    """A strict CSV load found lines that do not match the expected file layout."""


class ChecksFailedError(DataError):
    """One or more data quality checks failed. The message lists all of them."""


class StaleSourceError(DataError):
    """One or more sources exceeded the freshness threshold. The message lists all of them."""


class CountMismatchError(Exception):
    """A table's row count differs from the number of rows written to it."""


class TableStateError(Exception):
    """A stored table is missing or corrupt, or its folder has unexpected contents."""


class RunInProgressError(Exception):
    """Another run is writing to the same warehouse."""
