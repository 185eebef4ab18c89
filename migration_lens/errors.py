"""Exceptions raised for invalid job input, as opposed to cluster failures."""


class InputError(ValueError):
    """The job's input is invalid."""


class MissingColumnsError(InputError):
    """A form is missing required columns."""

    def __init__(self, form: str, columns: list[str]):
        super().__init__(f"{form} lacks required columns: {', '.join(columns)}")
        self.columns = columns


class InvalidSettings(InputError):
    """A mapping document is malformed."""


class ValidationError(InputError):
    """A required pre-migration check failed."""
