"""Readers and writers: landed tables, season store, feed payloads, team JSON, models."""
