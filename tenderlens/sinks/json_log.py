"""An append-only log in JSON Lines format."""

from pyspark.sql import DataFrame

from tenderlens.sinks.layouts import JSON_LINES
from tenderlens.storage.folders import Folder
from tenderlens.storage.versions import Versions


class JsonLog:
    """A log stored in numbered segments. Each append atomically commits one segment."""

    def __init__(self, root: Folder, schema: str):
        self.segments = Versions(root)
        self._spark = root.spark
        self._schema = schema

    def read(self, segment: int | None = None) -> DataFrame:
        """Read the given segment, or all segments by default."""
        folders = (
            self.segments.folders() if segment is None else [self.segments[segment]]
        )
        return JSON_LINES.read_all(self._spark, folders, self._schema)

    def append(self, entries: DataFrame, segment: int | None = None) -> None:
        """Append entries as the given segment, or as the next segment by default."""
        with self.segments.commit(segment) as staging:
            JSON_LINES.write(entries, staging)

    def catch_up(self, entries: DataFrame) -> None:
        """Append entries that are missing from the log, counting duplicates separately."""
        if not self.segments.numbers():
            self.append(entries)
            return
        missing = entries.exceptAll(self.read().select(entries.columns))
        if not missing.isEmpty():
            self.append(missing)
