"""Exceptions that abort a job before it commits any output."""


class DataQualityError(Exception):
    """Raised when data fails a blocking data quality check."""


class ConcurrentChangeError(Exception):
    """Raised when another job committed to the same store first; the change must be retried."""
