"""Warehouse builds, report views, measures and analyses."""
