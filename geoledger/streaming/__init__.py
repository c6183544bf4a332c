"""Structured Streaming ingest of landed extracts, and of the log of landed page files."""

from geoledger.streaming.arrivals import ArrivalStream
from geoledger.streaming.extracts import ExtractStream

__all__ = ["ArrivalStream", "ExtractStream"]
