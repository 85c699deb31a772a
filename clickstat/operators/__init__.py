"""DataFrame transformations for splitting, profiling, encoding and scoring."""
