"""DataFrame-in, DataFrame-out operators keyed by ``network_id``."""
