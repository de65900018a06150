"""Exceptions that callers are expected to handle."""


class WordpriorError(Exception):
    """Base class for this library's exceptions."""


class MissingOutputError(WordpriorError):
    """A folder has no published output, or some of the output's files are missing."""


class UnusableModelError(WordpriorError):
    """A model cannot perform the requested operation, e.g. because its vocabulary is empty."""


class MissingDocumentError(WordpriorError):
    """An input file required by a job is missing."""


class CountFilesError(WordpriorError):
    """Count files are malformed or not in the expected location."""


class NotConvergedError(WordpriorError):
    """An iterative method did not converge to within its tolerance."""


class TooManyRowsError(WordpriorError):
    """A table expected to have about one row per class exceeds the row limit."""
