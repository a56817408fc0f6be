"""Exceptions raised by jobs, mostly for invalid input that the user can fix."""


class InputError(ValueError):
    """The settings, the request or an input table is invalid."""


class InvalidSettingsError(InputError):
    """A setting is unknown or has an invalid value."""


class InvalidRequestError(InputError):
    """A report request does not specify a valid window."""


class MissingTableError(InputError):
    """An input table was not found in the source."""


class MissingColumnsError(InputError):
    """An input table is missing columns from its declared schema."""


class AmbiguousAliasError(InputError):
    """Two aliases map the same tag, which would double count its touches."""


class NotConvergedError(RuntimeError):
    """A model fit did not converge within its iteration limit, so its result is unreliable."""
