"""Exceptions raised by jobs."""


class JobError(Exception):
    """A job failed to produce a valid result; nothing was published."""


class InputError(JobError, ValueError):
    """The input data or a parameter is invalid."""


class ReconciliationError(JobError):
    """A result failed its consistency check."""
