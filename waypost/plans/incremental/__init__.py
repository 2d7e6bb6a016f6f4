"""Incrementally maintained tables. Every update is idempotent and can be resumed after an interruption."""
