"""A stored table with one current row per key, maintained by upserts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlens.operators.ranking import top_per_group
from tenderlens.sinks.layouts import PARQUET
from tenderlens.sources.selective import filter_by_keys
from tenderlens.sources.tables import empty_table
from tenderlens.storage.folders import Folder
from tenderlens.storage.versions import Versions


class KeyedTable:
    """A merge-on-read Parquet table with one version per upsert.

    An upsert writes only its own rows. A lookup by key first scans just the key column, then
    reads the matching files. Every `snapshot_every`-th version also stores a full snapshot,
    which bounds the number of versions a read has to merge.
    """

    def __init__(
        self, root: Folder, key: str, schema: StructType | str, snapshot_every: int = 16
    ):
        self.versions = Versions(root)
        self._spark = root.spark
        self._key = key
        self._schema = schema
        self._snapshot_every = snapshot_every

    def read(
        self, keys: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally limited to `keys` or versions below `before`."""
        layers = self._layers(before)
        if not layers:
            return empty_table(self._spark, self._schema)
        if keys is not None:
            layers = filter_by_keys(layers, keys.select(self._key).distinct())
        return self._combine(layers)

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert `df`, which must have one row per key, and return its rows as stored.

        An existing version is never rewritten, so replaying a numbered batch is idempotent.
        Columns outside the table schema are stored with the version as change metadata.
        """
        version = self.versions.next_number() if version is None else version
        if version not in self.versions:
            with self.versions.commit(version) as staging:
                PARQUET.write(df, staging / "rows")
                if version and version % self._snapshot_every == 0:
                    layers = [
                        *self._layers(version),
                        PARQUET.read(staging / "rows", self._schema),
                    ]
                    PARQUET.write(self._combine(layers), staging / "snapshot")
        return PARQUET.read(self.versions[version] / "rows", df.schema)

    def _layers(self, before: int | None) -> list[DataFrame]:
        """Return the latest snapshot and subsequent upserts, oldest first."""
        folders = []
        for version in reversed(self.versions.numbers()):
            if before is not None and version >= before:
                continue
            if (snapshot := self.versions[version] / "snapshot").exists():
                folders.append(snapshot)
                break
            folders.append(self.versions[version] / "rows")
        return [PARQUET.read(folder, self._schema) for folder in reversed(folders)]

    def _combine(self, layers: list[DataFrame]) -> DataFrame:
        base, *upserts = layers
        if not upserts:
            return base
        indexed_upserts = [
            layer.withColumn("layer", F.lit(i)) for i, layer in enumerate(upserts)
        ]
        changes = reduce(DataFrame.unionByName, indexed_upserts)
        latest = top_per_group(changes, [self._key], [F.desc("layer")], 1).select(
            base.columns
        )
        unchanged = base.join(changes.select(self._key), self._key, "left_anti")
        return latest.unionByName(unchanged)
