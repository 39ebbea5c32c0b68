"""Reusable DataFrame transformations for reports, batch jobs and streaming jobs."""
