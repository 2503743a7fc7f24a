"""Streaming ingestion of product events and continuously updated daily activity."""
