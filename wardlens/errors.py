"""Custom exceptions raised by wardlens jobs."""


class WardlensError(Exception):
    """Base class for all wardlens exceptions."""


class ConfigurationError(WardlensError):
    """The session configuration or job arguments are invalid."""


class SchemaError(WardlensError):
    """A table is missing a required column, or two of its columns resolve to the same name."""


class MissingInputError(WardlensError):
    """One or more input tables do not exist."""


class ExtractionError(WardlensError):
    """A dataset could not be extracted to the landing zone."""


class QualityGateError(WardlensError):
    """The published tables failed validation and must not be loaded."""
