"""Stored layer tables: replace, read back and drop, in a configurable
namespace and location.

Every write of a table goes to a new folder under settings.root/namespace/name,
and a small file then names it the current version. Files that an earlier result
still reads are never touched, and a stopped write leaves the table as it was.
The current version is also registered in the session catalog as an external
table, so SQL users can query it by name.
"""

from __future__ import annotations

import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..config import TableSettings

# Dropping and creating a catalog entry are two statements.
_CATALOG = threading.Lock()


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


class TableStore:
    """Replace, read and drop the tables of one namespace."""

    def __init__(self, spark: SparkSession, settings: TableSettings):
        self.spark = spark
        self.settings = settings

    def _qualified(self, role: str) -> str:
        return f"{_quote(self.settings.namespace)}.{_quote(self.settings.name(role))}"

    def register(self, role: str, location: str, fmt: str | None = None) -> None:
        """Name the files at location in the catalog, in place of any table of that name."""
        spark = self.spark
        escaped = location.replace("'", "\\'")
        with _CATALOG:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.settings.namespace)}")
            self.drop([role])
            spark.sql(f"CREATE TABLE {self._qualified(role)} USING {fmt or self.settings.fmt} LOCATION '{escaped}'")

    def replace(self, df: DataFrame, role: str) -> DataFrame:
        """Write df as the whole table (rows and schema), then return exactly these files read back.

        df may be computed from the table's present version.
        """
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        location = f"{self.settings.path(role)}/{version}"
        df.write.format(self.settings.fmt).save(location)
        path, fs = self._fs_path(f"{self._versions_path(role)}/{version}")
        fs.create(path).close()
        self.register(role, location)
        return self.spark.read.format(self.settings.fmt).load(location)

    def replace_many(self, frames: dict, parallel: int = 4) -> dict:
        """Replace several independent tables, submitting their jobs concurrently.

        Small jobs (audits, reports) then share the executors instead of
        running one after another; each write is still a full replace.
        """
        if len(frames) <= 1 or parallel <= 1:
            return {role: self.replace(df, role) for role, df in frames.items()}
        with ThreadPoolExecutor(max_workers=min(parallel, len(frames))) as pool:
            futures = {role: pool.submit(self.replace, df, role) for role, df in frames.items()}
            return {role: f.result() for role, f in futures.items()}

    def _fs_path(self, text: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(text)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def has_files(self, location: str) -> bool:
        path, fs = self._fs_path(location)
        return fs.exists(path)

    def _marker_path(self, role: str) -> str:
        return f"{self.settings.root.rstrip('/')}/{self.settings.namespace}/_markers/{self.settings.name(role)}"

    def set_marker(self, role: str, value: str) -> None:
        """Record which input a table was built from (a small text file beside the tables)."""
        path, fs = self._fs_path(self._marker_path(role))
        out = fs.create(path, True)
        out.write(bytearray(value.encode()))
        out.close()

    def marker(self, role: str) -> str | None:
        path, fs = self._fs_path(self._marker_path(role))
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return str(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _versions_path(self, role: str) -> str:
        return f"{self.settings.root.rstrip('/')}/{self.settings.namespace}/_versions/{self.settings.name(role)}"

    def current_version(self, role: str) -> str | None:
        """The last version whose write completed."""
        path, fs = self._fs_path(self._versions_path(role))
        names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
        return max(names, default=None)

    def read(self, role: str) -> DataFrame:
        version = self.current_version(role)
        if version is None:
            raise FileNotFoundError(f"table {self.settings.qualified(role)} has not been written")
        return self.spark.read.format(self.settings.fmt).load(f"{self.settings.path(role)}/{version}")

    def table(self, role: str) -> DataFrame:
        """The table by its catalog name, whatever its format."""
        return self.spark.table(self._qualified(role))

    def stored_format(self, role: str) -> str:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._qualified(role)}")
        return details.filter("col_name = 'Provider'").first()["data_type"].lower()

    def exists(self, role: str) -> bool:
        return self.current_version(role) is not None

    def drop(self, roles) -> None:
        """Drop catalog entries if they exist; files stay."""
        for role in roles:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(role)}")
