"""Readers and writers: input tables, raw files (CSV, GeoJSON) and staging."""
