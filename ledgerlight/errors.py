"""Exceptions that callers are expected to handle."""


class RequestRejectedError(ValueError):
    """Raised when a request is malformed or violates the access rules."""


class SourceUnavailableError(RuntimeError):
    """Raised when a table cannot be read."""


class MissingFieldsError(ValueError):
    """Raised when a table is missing fields that a job requires."""
