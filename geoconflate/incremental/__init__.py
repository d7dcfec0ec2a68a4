"""Persistent tables that are updated incrementally from new deliveries and streaming micro-batches."""
