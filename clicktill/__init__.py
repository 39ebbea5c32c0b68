"""Attribute POS revenue to the ads that started customer conversations, using Apache Spark."""

from clicktill.period import Period
from clicktill.sources.store import Store
from clicktill.sources.tables import Tables

__all__ = ["Period", "Store", "Tables"]
