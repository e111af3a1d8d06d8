"""Immutable, numbered version folders that are committed atomically.

Read the latest version for a table that is rebuilt on each run, or all versions for an
append-only log.
"""

from contextlib import AbstractContextManager
from dataclasses import dataclass

from tenderlens.storage.folders import Folder

_PREFIX = "version="


@dataclass(frozen=True)
class Versions:
    """The folders `version=000000`, `version=000001`, ... of one root."""

    root: Folder

    def __getitem__(self, version: int) -> Folder:
        return self.root / _version_folder_name(version)

    def __contains__(self, version: int) -> bool:
        return self[version].exists()

    def numbers(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        names = self.root.names()
        return sorted(
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        )

    def folders(self) -> list[Folder]:
        """Return the folders of the committed versions, oldest first."""
        return [self[version] for version in self.numbers()]

    def latest(self) -> Folder:
        """Return the folder of the latest version."""
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(
                f"no version has been committed in {self.root.path}"
            )
        return self[versions[-1]]

    def next_number(self) -> int:
        """Return the next version number, starting at 0."""
        return max(self.numbers(), default=-1) + 1

    def commit(self, version: int | None = None) -> AbstractContextManager[Folder]:
        """Open a staging folder that is committed on success as `version` (default: the next)."""
        return self.root.publish(
            _version_folder_name(self.next_number() if version is None else version)
        )


def _version_folder_name(version: int) -> str:
    return f"{_PREFIX}{version:06d}"
