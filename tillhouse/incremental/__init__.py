"""Incremental table maintenance: merges, history tracking, backfills and repairs."""
