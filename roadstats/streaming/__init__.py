"""Incremental processing of crash deliveries: keyed stores and streams."""
