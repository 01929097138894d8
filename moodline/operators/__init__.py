"""DataFrame transformations that perform no I/O and support both batch and streaming input."""
