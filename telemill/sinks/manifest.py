"""Versioned manifests that track the files in each table of a folder target.

Plain Parquet and CSV do not support commits or deletes, so Spark always writes to a new location.
A write is committed once a versioned JSON manifest references it. Readers see only the latest
version.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from telemill.errors import LoadError
from telemill.layouts import Layout
from telemill.runtime.files import SharedPath
from telemill.sinks.target import Days

_MANIFEST_FILE_PATTERN = re.compile(r"\d{10}\.json")


@dataclass(frozen=True)
class StoredTable:
    """A table's layout and parts (files written together), with each part's first and last day."""

    layout: Layout
    parts: Mapping[str, Sequence[int]] = field(default_factory=dict)

    def parts_on(self, days: Days | None) -> list[str]:
        """Return the parts that overlap `days`, or all parts if `days` is None."""

        def overlaps(first_day: int, last_day: int) -> bool:
            if isinstance(days, range):
                return first_day < days.stop and last_day >= days.start
            return days is None or any(first_day <= day <= last_day for day in days)

        return [part for part, day_range in self.parts.items() if overlaps(*day_range)]

    def parts_by_day(self) -> dict[int, list[str]]:
        """Group the parts by their first day."""
        by_day: dict[int, list[str]] = {}
        for part, (first_day, _) in self.parts.items():
            by_day.setdefault(first_day, []).append(part)
        return by_day


@dataclass
class Manifest:
    """A snapshot of all tables, with the parts `added` and `retired` in this version."""

    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    added: Sequence[str] = ()
    retired: Sequence[str] = ()

    def parts(self) -> set[str]:
        return {part for table in self.tables.values() for part in table.parts}

    def to_json(self) -> str:
        tables = {
            name: {"layout": table.layout.to_dict(), "parts": table.parts}
            for name, table in self.tables.items()
        }
        return json.dumps({**vars(self), "tables": tables})

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        payload = json.loads(text)
        tables = {
            name: StoredTable(Layout.from_dict(table["layout"]), table["parts"])
            for name, table in payload["tables"].items()
        }
        return cls(**{**payload, "tables": tables})


class ManifestStore:
    """Versioned manifest storage. Thread-safe; conflicting writes from other processes fail.

    `on_new_version` is called with each version before this store uses it, regardless of which
    process published it.
    """

    # Paths of the manifests published by this process. Only these files are ever deleted.
    _published: set[str] = set()

    def __init__(self, folder: SharedPath, on_new_version: Callable[[Manifest], None]):
        self._folder = folder
        self._settle = on_new_version
        self._lock = threading.RLock()
        self._known = Manifest()

    def current(self) -> Manifest:
        with self._lock:
            version = max(self._versions(), default=0)
            if version > self._known.version:
                self._adopt(Manifest.from_json(self._file(version).read_text()))
            return self._known

    @contextmanager
    def next_version(self) -> Iterator[Manifest]:
        """Yield a mutable copy of the current manifest and publish it if the block succeeds."""
        with self._lock:
            current = self.current()
            draft = Manifest(
                current.version + 1, dict(current.tables), dict(current.marks)
            )
            yield draft
            old_parts = current.parts()
            new_parts = draft.parts()
            draft.added, draft.retired = sorted(new_parts - old_parts), sorted(
                old_parts - new_parts
            )
            file = self._file(draft.version)
            try:
                file.publish_text(draft.to_json())
            except FileExistsError as error:
                raise LoadError(
                    f"another process is writing to {self._folder}"
                ) from error
            self._published.add(str(file))
            self._adopt(draft)

    def outdated_files(self) -> list[SharedPath]:
        """List all manifest files except the latest two, which a reader may be about to open."""
        return [self._file(version) for version in self._versions()[:-2]]

    def expire(self) -> None:
        """Delete outdated versions published by this process."""
        with self._lock:
            for file in self.outdated_files():
                if str(file) in self._published:
                    self._published.discard(str(file))
                    file.remove()

    def _adopt(self, manifest: Manifest) -> None:
        self._settle(manifest)
        self._known = manifest

    def _versions(self) -> list[int]:
        names = filter(_MANIFEST_FILE_PATTERN.fullmatch, self._folder.names())
        return [int(name.removesuffix(".json")) for name in names]

    def _file(self, version: int) -> SharedPath:
        return self._folder / f"{version:010d}.json"
