"""Ingest events and places into the data lake and validate them."""
