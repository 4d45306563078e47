"""Custom exceptions raised by formbook jobs."""


class FormbookError(Exception):
    """Base class for formbook exceptions."""


class MissingInputError(FormbookError, FileNotFoundError):
    """A required input path does not exist."""


class UnusableInputError(FormbookError, ValueError):
    """The input exists but is missing required columns or rows."""


class OutputConflictError(FormbookError, FileExistsError):
    """A job would overwrite files that it did not write."""


class ConfigurationError(FormbookError):
    """The Spark session is missing a required setting."""


class StageError(FormbookError):
    """One or more pipeline stages failed."""
