"""Raw, staging and gold zones as catalog tables.

Every zone is a catalog database. A table is replaced the safe way: the new
rows are written to a new versioned table, and only then is the view with the
table's plain name pointed at it. A failed write leaves the view on the old
version, which stays readable. The previous version is kept so that readers
holding it finish; older ones are dropped.

Only versions written by this process are ever dropped; versions left by
earlier runs stay until an operator removes them.

Appended loads are written as partitions named by a load id derived from the
load's content. A load that is already committed is not written again, so a
rerun adds nothing and nothing is deleted. ``append`` makes such folders part of
a zone table: they become partitions of a table beside its current version, and the
view reads both.
"""

from __future__ import annotations

import itertools
import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roaskit.session import list_dir, warehouse_dir

ZONE_PREFIX_CONF = "spark.roaskit.zonePrefix"
_VERSION = re.compile(r"^(?P<name>.+)__v(?P<stamp>\d{13})[0-9a-f]{6}$")


class Zones:
    """Names and writes the zone tables of one deployment."""

    def __init__(self, spark: SparkSession, prefix: str | None = None):
        self.spark = spark
        self.prefix = prefix if prefix is not None else spark.conf.get(ZONE_PREFIX_CONF, "roaskit")

    def database(self, zone: str) -> str:
        """Catalog database of a zone."""
        return f"{self.prefix}_{zone}" if self.prefix else zone

    def name(self, zone: str, table: str) -> str:
        """Zone-qualified name of a table."""
        return f"{self.database(zone)}.{table}"

    def _ensure(self, zone: str) -> str:
        db = self.database(zone)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        return db

    def replace(self, df: DataFrame, zone: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace ``zone.table`` with ``df`` and return the rows as written.

        Earlier versions stay, since callers may still read them; see ``old_versions``.
        """
        db = self._ensure(zone)
        version = f"{table}__v{int(time.time() * 1000):013d}{uuid.uuid4().hex[:6]}"
        writer = df.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"{db}.{version}")
        return self.show(f"SELECT * FROM {db}.{version}", zone, table, version)

    def show(self, select: str, zone: str, table: str, version: str = "") -> DataFrame:
        """Let ``zone.table`` show the rows of a query, and return them. ``version`` names the versioned table behind it."""
        self._ensure(zone)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(zone, table)} TBLPROPERTIES ('version' = '{version}') AS {select}")
        return self.spark.sql(select)

    def append(self, folder: str, zone: str, table: str, load_id: str, schema: StructType) -> None:
        """Add the Parquet rows in ``folder`` to ``zone.table``, once for each ``load_id``; no row is copied.

        Columns are matched by name: the table's own ones count, and those that the folder
        lacks are null. A table that is not there yet gets the columns of ``schema``.
        Replacing the table later also replaces what was appended to it.
        """
        if not self.exists(zone, table):
            self.replace(self.spark.createDataFrame([], schema), zone, table)
        db, name = self.database(zone), self.name(zone, table)
        version = self.spark.sql(f"SHOW TBLPROPERTIES {name} ('version')").first()["value"]
        loads = version.replace(f"{table}__v", f"{table}__loads__v")
        columns = self.spark.table(f"{db}.{version}").schema
        if not self.exists(zone, loads):
            fields = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in columns)
            place = os.path.join(self.loads_path(zone, table), loads)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{loads} ({fields}, load_id string) USING parquet PARTITIONED BY (load_id) LOCATION '{place}'")
        self.spark.sql(f"ALTER TABLE {db}.{loads} ADD IF NOT EXISTS PARTITION (load_id = '{load_id}') LOCATION '{folder}'")
        names = ", ".join(f"`{c}`" for c in columns.names)
        self.show(f"SELECT {names} FROM {db}.{version} UNION ALL SELECT {names} FROM {db}.{loads}", zone, table, version)

    def old_versions(self, zone: str, table: str, days: float) -> list[str]:
        """Qualified names of the versions replaced at least ``days`` ago, whichever process wrote them.

        A retention job of the deployment drops them once nothing reads them any more.
        """
        db = self._ensure(zone)
        names = [row.tableName for row in self.spark.sql(f"SHOW TABLES IN {db} LIKE '{table}__v*'").collect()]
        stamps = sorted((int(m["stamp"]), n) for n in names if (m := _VERSION.match(n)) and m["name"] == table)
        latest = time.time() * 1000 - days * 86_400_000
        return [f"{db}.{name}" for (_, name), (replaced, _) in itertools.pairwise(stamps) if replaced <= latest]

    def read(self, zone: str, table: str) -> DataFrame:
        """Current version of a zone table, through its view."""
        return self.spark.table(self.name(zone, table))

    def exists(self, zone: str, table: str) -> bool:
        """Whether the zone table has been written."""
        return self.spark.catalog.tableExists(self.name(zone, table))

    def loads_path(self, zone: str, table: str) -> str:
        """Folder holding the appended loads of a zone table."""
        return os.path.join(warehouse_dir(self.spark), f"{self.database(zone)}.db", f"{table}__loads")

    def write_load(self, df: DataFrame, zone: str, table: str, load_id: str) -> str:
        """Write one load of rows as its own partition, once.

        Spark's committer writes ``_SUCCESS`` last; a partition that has it is
        complete and is left as it is. A partial write from a stopped run has
        no ``_SUCCESS`` and is written again in a new attempt folder.
        """
        self._ensure(zone)
        base = os.path.join(self.loads_path(zone, table), f"load_id={load_id}")
        if path := self._complete_attempt(base):
            return path
        path = os.path.join(base, f"attempt={uuid.uuid4().hex}")
        df.write.mode("errorifexists").parquet(path)
        return path

    def _complete_attempt(self, base: str) -> str | None:
        for attempt in sorted(list_dir(self.spark, base)):
            if "_SUCCESS" in list_dir(self.spark, os.path.join(base, attempt)):
                return os.path.join(base, attempt)
        return None

    def committed_loads(self, zone: str, table: str) -> dict[str, str]:
        """The folders of all complete loads of a zone table, by load id."""
        base = self.loads_path(zone, table)
        found = {name.removeprefix("load_id="): self._complete_attempt(os.path.join(base, name)) for name in sorted(list_dir(self.spark, base))}
        return {load_id: path for load_id, path in found.items() if path}
