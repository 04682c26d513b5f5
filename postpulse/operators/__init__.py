"""DataFrame operators over attributed posts."""
