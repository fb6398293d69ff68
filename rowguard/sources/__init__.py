"""Readers and writers: warehouse tables, rule uploads and job state."""
