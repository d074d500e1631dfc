"""The star schema: dimensions with surrogate keys and the sales fact."""
