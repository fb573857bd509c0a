"""Tables that a stream rewrites once per micro-batch, crash-safely.

Merging into a Parquet table means writing a new copy of it. Each batch's
copy goes to its own version folder (v=<batch id>), and only after all of its
parts are complete does a marker name it current. A batch that is run again
after a stop finds either the marker already at its id (and skips) or the
previous version intact (and rebuilds the same copy), so the table never
depends on where the stop happened.

Only versions written earlier by this same process are removed, once two
newer ones exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources.tables import TableStore


class VersionedTable:
    def __init__(self, store: TableStore, role: str, fmt: str = "parquet", keep: int = 2):
        self.store = store
        self.role = role
        self.fmt = fmt
        self.keep = keep
        self._written: list[str] = []

    def _root(self) -> str:
        return self.store.settings.path(self.role)

    def current_version(self) -> str | None:
        value = self.store.marker(self.role)
        return value or None

    def read(self, part: str = "data") -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        return self.store.spark.read.format(self.fmt).load(f"{self._root()}/v={version}/{part}")

    def write(self, parts: dict, version: str) -> bool:
        """Write all parts as version; False when that version is already current.

        A part is a DataFrame, or a function that builds one from a reader of
        the parts already written for this version (so a summary can be
        computed from the stored rows rather than recomputed).
        """
        if self.current_version() == version:
            return False
        base = f"{self._root()}/v={version}"

        def written(name: str) -> DataFrame:
            return self.store.spark.read.format(self.fmt).load(f"{base}/{name}")

        for part, df in parts.items():
            frame = df(written) if callable(df) else df
            frame.write.format(self.fmt).mode("overwrite").save(f"{base}/{part}")
        self.store.set_marker(self.role, version)
        self._written.append(version)
        self._prune()
        return True

    def _prune(self) -> None:
        while len(self._written) > self.keep + 1:
            old = self._written.pop(0)
            jvm = self.store.spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(f"{self._root()}/v={old}")
            fs = path.getFileSystem(self.store.spark.sparkContext._jsc.hadoopConfiguration())
            fs.delete(path, True)
