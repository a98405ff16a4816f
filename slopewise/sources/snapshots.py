"""Parquet tables updated in batches, whose last committed version is always readable."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame

from slopewise.sources.files import RemotePath
from slopewise.sources.reports import write_table


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    batches: list[str] = field(default_factory=list)


def _get_slot_name(version: int) -> str:
    return f"slot-{version % 2}"


@dataclass(frozen=True)
class SnapshotTable:
    """A single-writer table, double-buffered across two directories.

    An update is written to the inactive directory and committed by writing its manifest last. The
    manifest lists the IDs of the applied batches, which makes updates idempotent. Streams only ever
    replay their latest batch, so they set `remember_all` to False to retain just that ID.
    """

    path: str
    initial: DataFrame
    remember_all: bool = True

    def read(self) -> DataFrame:
        """Return the current version, or `initial` before the first batch. It stays valid through the next update."""
        return self._read(self._current())

    def apply(self, batch_id: str, update: Callable[[DataFrame], DataFrame]) -> bool:
        """Replace the table with `update(table)` and return True, or return False if the batch was already applied."""
        current = self._current()
        if batch_id in current.batches:
            return False
        batch_ids = [*current.batches, batch_id] if self.remember_all else [batch_id]
        self._write(
            update(self._read(current)), _Manifest(current.version + 1, batch_ids)
        )
        return True

    def replace(self, df: DataFrame, batch_ids: Sequence[str] = ()) -> None:
        """Unconditionally commit `df` as the next version, recording `batch_ids` as its applied batches."""
        self._write(df, _Manifest(self._current().version + 1, list(batch_ids)))

    def batches(self) -> list[str]:
        return self._current().batches

    def _write(self, df: DataFrame, manifest: _Manifest) -> None:
        write_table(self.path, _get_slot_name(manifest.version), df)
        self._manifest_file(manifest.version).write_text(json.dumps(asdict(manifest)))

    def _manifest_file(self, version: int) -> RemotePath:
        return RemotePath(
            self.initial.sparkSession,
            f"{self.path}/{_get_slot_name(version)}/_manifest.json",
        )

    def _manifest(self, slot: int) -> _Manifest:
        """Read a slot's manifest. A missing or truncated one indicates an uncommitted update and reads as version 0."""
        try:
            return _Manifest(**json.loads(self._manifest_file(slot).read_text() or ""))
        except json.JSONDecodeError:
            return _Manifest()

    def _current(self) -> _Manifest:
        return max(
            self._manifest(0), self._manifest(1), key=lambda manifest: manifest.version
        )

    def _read(self, manifest: _Manifest) -> DataFrame:
        if manifest.version == 0:
            return self.initial
        reader = self.initial.sparkSession.read.schema(self.initial.schema)
        return reader.parquet(f"{self.path}/{_get_slot_name(manifest.version)}")
