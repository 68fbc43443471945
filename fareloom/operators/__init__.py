"""DataFrame transformations that do not read or publish tables themselves."""
