"""Readers and writers: tables, portal pages, CSV snapshots, GeoJSON and stored results."""
