"""Exceptions raised to fail a job rather than produce an incorrect result."""


class DataCheckError(ValueError):
    """A table fails a data quality check that the job depends on."""


class MissingColumnError(DataCheckError):
    """A table is missing a required column."""


class ModelNotFoundError(LookupError):
    """No saved model exists under the given name or path."""


class TooLargeError(ValueError):
    """An object that must fit in a single process, such as a model, exceeds its size limit."""
