"""Tests for the corpus operators. All texts, pages and paths are synthetic."""
