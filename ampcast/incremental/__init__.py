"""Stored tables that batch and streaming jobs maintain with idempotent incremental updates."""
