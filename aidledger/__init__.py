"""Spark jobs for farm-aid payment data.

Exports, rankings, message ingest and the keyed record table.
"""
