"""Readers that turn fetched payloads and snapshots into typed DataFrames."""
