"""JSON Lines report exports for dashboards."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from clicktill.sources.feeds import JSON_TIMESTAMP_FORMAT


def export_json(
    export_dir: str, details: Mapping[str, DataFrame], summary: DataFrame
) -> str:
    """Write an export to a new directory under ``export_dir`` and return its path.

    Each entry in ``details`` gets a subdirectory, whose files preserve row order when read in name
    order. ``summary`` is written last, so an export is complete once ``summary/_SUCCESS`` exists.
    Directory names sort chronologically, and earlier exports are never modified.
    """
    started_at = datetime.now(UTC)
    output_dir = (
        f"{export_dir.rstrip('/')}/{started_at:%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
    )
    for name, df in {**details, "summary": summary}.items():
        df.write.option("timeZone", "UTC").json(
            f"{output_dir}/{name}",
            timestampFormat=JSON_TIMESTAMP_FORMAT,
            ignoreNullFields=False,
        )
    return output_dir
