"""Spark jobs that load, clean, profile, cluster and search music-track catalogues."""

from tracklake.errors import InsufficientData, NotStored
from tracklake.sources.lake import Lake

__all__ = ["InsufficientData", "Lake", "NotStored"]
