"""Versions of several tables that readers see change together.

A version is a record of the folders that make up each of its tables. All folders
are written first and the record last, so a run that stops in between leaves readers
on the version before. A folder that a version does not change is named again
instead of being copied.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roaskit.session import warehouse_dir
from roaskit.sources.zones import Zones

RECORDS = "published"
RECORD_FIELDS = "table_name string, part string, folder string, rows bigint"


class Folder(NamedTuple):
    """One part of a table: the folder that holds it and its number of rows."""

    table_name: str
    part: str
    folder: str
    rows: int


class Publication:
    """The published versions of one group of tables, each known by a key."""

    def __init__(self, zones: Zones, group: str):
        self.zones, self.spark, self.group = zones, zones.spark, group

    def new_folder(self, table: str) -> str:
        """A new place for rows of a table; nobody reads it before a record names it."""
        return os.path.join(warehouse_dir(self.spark), f"{self.zones.database(RECORDS)}.db", self.group, table, uuid.uuid4().hex)

    def _records(self) -> dict[str, str]:
        """The folders of the complete records by key, oldest first."""
        loads = self.zones.committed_loads(RECORDS, self.group)
        return {load_id.split("-", 1)[1]: path for load_id, path in sorted(loads.items())}

    def find(self, key: str | None = None) -> list[Folder] | None:
        """The folders of a version, of the newest without a key; None if it is not published."""
        records = self._records()
        path = records.get(key) if key else next(reversed(records.values()), None)
        return path and [Folder(*r) for r in self.spark.read.schema(RECORD_FIELDS).parquet(path).collect()]

    def publish(self, key: str, folders: Iterable[Folder]) -> list[Folder]:
        """Make these folders the newest version."""
        record = self.spark.createDataFrame(list(folders), RECORD_FIELDS).coalesce(1)
        self.zones.write_load(record, RECORDS, self.group, f"{int(time.time() * 1000):013d}-{key}")
        return self.find(key)

    def read(self, table: str, schema: StructType | str, folders: list[Folder] | None = None, parts: set[str] | None = None) -> DataFrame:
        """The rows of a table in a version (default: the newest), or of some of its parts."""
        if folders is None:
            folders = self.find() or []
        named = [f.folder for f in folders if f.table_name == table and (parts is None or f.part in parts)]
        return self.spark.read.schema(schema).parquet(*named) if named else self.spark.createDataFrame([], schema)
