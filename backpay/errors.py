"""Exceptions raised for invalid job configuration and data quality failures."""


class SettingsError(ValueError):
    """Raised when job settings conflict with each other or with the structure of the input."""


class DataQualityError(RuntimeError):
    """Raised in strict mode for data quality issues that lenient mode would only report."""
