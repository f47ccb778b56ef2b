"""Incremental ingest: streaming clean sales and weekly demand, and the daily upsert."""
