"""Exceptions that callers are expected to handle."""


class TelemillError(Exception):
    """Base class for all Telemill exceptions."""


class SettingsError(TelemillError, ValueError):
    """A setting, connection string or table name is invalid."""


class CommandError(TelemillError, ValueError):
    """A command was rejected before making any changes."""


class UnknownTableError(CommandError):
    """The table does not exist in the target."""


class LoadError(TelemillError):
    """A load was aborted, leaving the target unchanged."""
