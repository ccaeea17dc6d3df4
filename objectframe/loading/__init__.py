"""Idempotent, resumable batch loads into stored tables."""
