"""Exceptions for configuration and input problems that the user can fix."""


class ShelfcastError(Exception):
    """Base class for shelfcast errors."""


class SettingsError(ShelfcastError, ValueError):
    """A setting or argument is unknown or out of range."""


class MissingInputError(ShelfcastError):
    """A required file, table or column is missing, incomplete or empty."""
