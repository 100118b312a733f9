"""Exceptions raised by tillroll jobs."""


class TillrollError(Exception):
    """Base class for tillroll exceptions."""


class MissingTableError(TillrollError):
    """A required table does not exist. Nothing has been written."""


class UnfinishedTableError(TillrollError):
    """A new table version is fully written but not yet published. If its writer has stopped, recover the table."""


class RowCountError(TillrollError):
    """A new table version has an unexpected row count and was not published."""


class RefusedFileError(TillrollError):
    """A required input file is missing or contains invalid lines."""
