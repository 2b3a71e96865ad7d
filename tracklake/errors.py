"""Errors that callers are expected to handle."""


class InsufficientData(ValueError):
    """The input lacks the rows or columns required for a meaningful result.

    Jobs with multiple outputs catch this, report the output as skipped and continue.
    """


class NotStored(LookupError):
    """A table, export or model has no committed version."""


class HiddenInputFileError(OSError):
    """An input file's name starts with `_` or `.`, so Spark would silently skip it."""
