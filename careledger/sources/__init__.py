"""Readers and writers: raw tables, CSV exports and catalog layers."""
