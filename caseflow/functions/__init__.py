"""Column-level functions: payload decoding, JSON integer rules and the feed parsers."""
