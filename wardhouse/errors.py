"""Custom exceptions raised by the library."""


class WardhouseError(Exception):
    """Base class for all errors raised by this library."""


class ConfigurationError(WardhouseError):
    """A setting or declaration is missing or malformed."""


class ContractError(WardhouseError):
    """A feed violates its data contract."""


class MissingTableError(WardhouseError):
    """A step requires a table that no upstream step has written."""


class ConflictError(WardhouseError):
    """A write would conflict with existing data."""
