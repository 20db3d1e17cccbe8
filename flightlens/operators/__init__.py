"""DataFrame operators: codeshare collapse, delay statistics, the hub board, listings, airports, data checks, the weather as-of join and aircraft rotations."""
