"""Batch jobs. Each takes directory paths, runs to completion and is safe to rerun."""
