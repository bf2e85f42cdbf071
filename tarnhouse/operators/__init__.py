"""Reusable DataFrame transformations, independent of the flight domain, source feeds and table storage."""
