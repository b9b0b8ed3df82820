"""Continuous ingestion of landed web-event files."""

from touchline.streaming.ingest import ingest_web_events

__all__ = ["ingest_web_events"]
