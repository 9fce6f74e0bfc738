"""A journal of numbered folders, each published atomically."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any

from tarnview.folders import Folder

_DRAFTS_DIR = "drafts"
_RECORD_FILE = "record.json"


@dataclass(frozen=True)
class JournalEntry:
    """A published folder and its metadata record."""

    number: int
    folder: Folder
    record: dict[str, Any]


class Journal:
    """A log of immutable entries, each written to a staging folder and then renamed to its number."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._known: dict[int, JournalEntry] = {}

    def entries(self, min_number: int | None = None) -> list[JournalEntry]:
        """Return the entries in ascending order, without reading those below ``min_number``."""
        numbers = (
            number
            for number in self._numbers()
            if min_number is None or number >= min_number
        )
        loaded = (self._known.get(number) or self.get(number) for number in numbers)
        entries = [entry for entry in loaded if entry is not None]
        self._known = {entry.number: entry for entry in entries}
        return entries

    def get(self, number: int) -> JournalEntry | None:
        folder = self.folder / number
        record = folder.read_json(_RECORD_FILE)
        return None if record is None else JournalEntry(number, folder, record)

    def latest(self) -> JournalEntry | None:
        """Return the entry with the highest number, or ``None`` if the journal is empty."""
        missing_number = None
        while numbers := self._numbers():
            if entry := self.get(numbers[-1]):
                return entry
            # The entry may have been superseded and deleted since the listing, so retry before failing.
            if numbers[-1] == missing_number:
                raise FileNotFoundError(
                    f"{self.folder.path}/{missing_number} has no {_RECORD_FILE}"
                )
            missing_number = numbers[-1]
        return None

    def draft(self) -> AbstractContextManager[Folder]:
        """Open a temporary staging folder that is invisible to readers until passed to `publish`."""
        return (self.folder / _DRAFTS_DIR).temporary()

    def publish(
        self, staging_folder: Folder, number: int, record: dict[str, Any]
    ) -> JournalEntry | None:
        """Publish a staging folder as entry ``number``. One concurrent writer succeeds; the others get ``None``."""
        staging_folder.write_json(_RECORD_FILE, record)
        target = self.folder / number
        return (
            JournalEntry(number, target, record)
            if staging_folder.publish_as(target)
            else None
        )

    def append(
        self, staging_folder: Folder, number: int, record: dict[str, Any]
    ) -> JournalEntry | None:
        """Call `publish`, unless the journal has already reached ``number``."""
        if any(existing >= number for existing in self._numbers()):
            return None
        return self.publish(staging_folder, number, record)

    def move_to(self, number: int, record: dict[str, Any]) -> None:
        """Advance to ``number`` and discard earlier entries. Intended for journals that only track an offset."""
        with self.draft() as staging_folder:
            self.append(staging_folder, number, record)
        self.discard_before(number)

    def folders_before(self, number: int) -> list[Folder]:
        """Return the folders of the entries before ``number``."""
        return [
            self.folder / existing for existing in self._numbers() if existing < number
        ]

    def discard_before(self, number: int) -> None:
        """Delete the entries before ``number`` that were created by this run."""
        for folder in self.folders_before(number):
            folder.discard()

    def _numbers(self) -> list[int]:
        return sorted(
            int(name)
            for name in self.folder.names()
            if name.removeprefix("-").isdecimal()
        )
