"""Structured Streaming jobs that apply row policies to tables read as streams."""
