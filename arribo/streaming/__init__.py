"""Running aggregates over message streams and their sinks."""
