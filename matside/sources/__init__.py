"""Readers and writers: input tables, captured pages, CSV files and updatable tables."""
