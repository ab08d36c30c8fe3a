"""Reusable DataFrame transformations shared by reports, models and streams."""
