"""Commit markers that record a completed batch and the state the next batch resumes from."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field

from clicktill.schemas import BUSINESS_TABLES
from clicktill.sources.files import Folder

# Partition name for a store's initial, unpartitioned ``<table>.parquet``. It may contain any date.
INITIAL = "initial"


@dataclass
class CommitMarker:
    """Store state: ``folders`` by table and partition, and each stream's last committed batch."""

    number: int = 0
    partition_days: int | None = None
    folders: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)
    highest_referral_id: int | None = None


def latest(folder: Folder) -> CommitMarker:
    """Find the latest marker by binary search, falling back to the initial table files."""

    def is_missing(version: int) -> bool:
        return not folder.exists(_marker_path(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    version = bisect_left(range(upper_bound), True, lo=1, key=is_missing) - 1
    if version:
        return CommitMarker(**json.loads(folder.read_text(_marker_path(version))))
    table_names = [
        table.name
        for table in BUSINESS_TABLES
        if folder.exists(f"{table.name}.parquet")
    ]
    return CommitMarker(
        folders={name: {INITIAL: [f"{name}.parquet"]} for name in table_names}
    )


def write_next(folder: Folder, marker: CommitMarker) -> None:
    marker.number += 1
    if not folder.create_text(_marker_path(marker.number), json.dumps(asdict(marker))):
        raise FileExistsError(f"{folder.uri} takes one writing process at a time")


def _marker_path(version: int) -> str:
    return f"_batches/{version:010d}.json"
