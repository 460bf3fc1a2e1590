"""Stored tables that a batch replaces sale by sale: new files first, then one pointer to all of them.

Rows are kept by range of sale numbers, and a batch writes only the ranges it touches.  Readers follow the last commit, a
small file that names the folder of every range.  A batch that dies before its commit changes nothing, and a batch may
read what it replaces, since no file is ever written twice.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bopages.session import at_once

#: Sale numbers of a range.
SPAN = 100_000


class VersionedTables:
    """Tables with a column ``nr`` under one folder."""

    def __init__(self, spark: SparkSession, path: str, span: int = SPAN):
        self.spark, self.path, self.span = spark, path.rstrip("/"), span
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return sorted(f.getPath().getName() for f in self._files.listStatus(path)) if self._files.exists(path) else []

    def last_commit(self) -> dict:
        """``version``, ``batch`` and ``tables`` of the last commit; version 0 if there is none."""
        found = [name for name in self._names(f"{self.path}/commits") if name.endswith(".json")]
        if not found:
            return {"version": 0, "batch": None, "tables": {}}
        return json.loads(self.spark.read.text(f"{self.path}/commits/{found[-1]}", wholetext=True).first()[0])

    def read(self, name: str, ranges: list[int] | None = None) -> DataFrame | None:
        """The table as last committed, or only some ranges of it; None if it was never written."""
        return self._read(self.last_commit(), name, ranges)

    def _read(self, commit: dict, name: str, ranges: list[int] | None) -> DataFrame | None:
        table = commit["tables"].get(name)
        if table is None:
            return None
        folders = [folder for part, folder in table["ranges"].items() if ranges is None or int(part) in ranges]
        schema = StructType.fromJson(table["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def ranges(self, sales: DataFrame) -> list[int]:
        """Ranges that hold the sales; there are as many as files have to be written, not as sales."""
        return [row[0] for row in sales.select(F.floor(F.col("nr") / self.span).alias("part")).distinct().collect()]

    def replace(self, tables: dict[str, tuple[DataFrame, DataFrame]], batch: str) -> None:
        """Replace the rows of some sales in some tables: ``{name: (rows, sales)}``; all at once, or none.

        ``batch`` names what was read, so that a repeated batch can be told (``last_commit``).
        """
        commit = self.last_commit()
        version = commit["version"] + 1
        touched = {id(sales): self.ranges(sales) for sales in {id(sales): sales for _, sales in tables.values()}.values()}

        def write(name: str) -> dict:
            rows, sales = tables[name]
            ranges = touched[id(sales)]
            stored = self._read(commit, name, ranges)
            if stored is not None:
                rows = rows.unionByName(stored.join(sales.select("nr").distinct(), "nr", "left_anti"), allowMissingColumns=True)
            folder = f"{self.path}/{name}/{version:010d}-{uuid.uuid4().hex[:8]}"
            rows.withColumn("part", F.floor(F.col("nr") / self.span)).repartition("part", F.pmod(F.hash("nr"), F.lit(8))).write.partitionBy("part").parquet(folder)
            written = {part.removeprefix("part="): f"{folder}/{part}" for part in self._names(folder) if part.startswith("part=")}
            kept = {part: old for part, old in commit["tables"].get(name, {"ranges": {}})["ranges"].items() if int(part) not in ranges}
            return {"schema": json.loads(rows.schema.json()), "ranges": kept | written}

        changed = dict(zip(tables, at_once(write, tables)))
        commit["tables"] = commit["tables"] | changed
        self._write_commit(commit | {"version": version, "batch": batch})

    def _write_commit(self, commit: dict) -> None:
        """Write the pointer under another name first: it appears whole or not at all."""
        name = f"{self.path}/commits/{commit['version']:010d}"
        out = self._files.create(self._path(f"{name}.tmp"), True)
        out.writeBytes(json.dumps(commit))
        out.close()
        if not self._files.rename(self._path(f"{name}.tmp"), self._path(f"{name}.json")):
            raise RuntimeError(f"another batch has committed {name}")
