"""Exception types that callers can handle separately."""


class SchemaError(ValueError):
    """A column is missing, has the wrong type or conflicts with another column."""


class KeyViolation(ValueError):
    """A keyed table received a null or duplicate key."""


class ModelUnavailableError(LookupError):
    """An alias does not exist, or the version it names has no usable trees."""
