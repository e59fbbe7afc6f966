"""DataFrame operators of the weather model."""
