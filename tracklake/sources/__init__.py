"""Readers and writers for landing files, keyed JSON records, exports and lake tables."""
