"""Exceptions for job failures that the user can act on."""


class WardhouseError(Exception):
    """Base class for all Wardhouse exceptions."""


class MissingInputError(WardhouseError):
    """A required folder, file, table, column or setting is missing."""


class InvalidInputError(WardhouseError, ValueError):
    """An argument or input file is invalid."""


class ConcurrentWriteError(WardhouseError):
    """Another job committed to the same store first."""


class EndpointNotReadyError(WardhouseError):
    """A FHIR endpoint did not respond to readiness checks."""
