"""Build lazy DataFrames from extracts, relationship paths and query strings."""
