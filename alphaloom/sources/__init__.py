"""Readers and writers for input tables, vendor files, raw series, snapshots and updatable tables."""
