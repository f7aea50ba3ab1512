"""Keyed state kept between micro-batches as versioned Parquet tables.

``foreachBatch`` delivers each batch at least once. ``BatchState`` makes the
effect of a batch all-or-nothing and replay-safe:

* every table a batch changes is written to a new version folder (a folder that
  is being read is never overwritten);
* a commit marker naming the batch id and the version of every table is
  written last;
* readers see the tables named by the newest marker, and a batch id that
  already has a marker is skipped.

A batch interrupted before its marker leaves only unreferenced folders; the
retry writes fresh ones. The store lives under a shared folder (the session's
checkpoint root on a cluster). Where a transactional table format is
installed, ``commit`` is the one place to replace with ``MERGE INTO``.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from rowtide.session import list_names, read_note, remove_folder, write_note


class BatchState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._commits_path = os.path.join(root, "_commits")
        self._last: dict | None = None
        self._written: set[str] = set()

    def _marker_names(self) -> list[str]:
        return [n for n in list_names(self.spark, self._commits_path) if n.startswith("batch-")]

    def last(self) -> dict | None:
        """The newest commit marker: names are listed, and only that one marker is read.

        A marker appears in one step, so it is whole or absent. There is one file per batch id, so a long-running stream does not
        re-read its whole history on restart. The marker is cached in memory;
        one query owns a state folder at a time.
        """
        if self._last is None and (names := self._marker_names()):
            self._last = json.loads(read_note(self.spark, os.path.join(self._commits_path, names[-1])))
        return self._last

    def is_applied(self, batch_id: int) -> bool:
        last = self.last()
        return last is not None and batch_id <= last["batch"]

    def table(self, name: str, schema: str) -> DataFrame:
        """The committed version of a table, or an empty one with ``schema``."""
        last = self.last()
        if last is None or name not in last["tables"]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(last["tables"][name])

    def partition(self, name: str, column: str, value: str, schema: str) -> DataFrame:
        """One partition of a committed partitioned table, or an empty frame with ``schema``."""
        last = self.last()
        cols = [c.split()[0] for c in schema.split(", ")]
        if last is None or name not in last["tables"]:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(last["tables"][name])
        return df.where(df[column] == value).select(*cols)

    def write_partitioned(self, name: str, df: DataFrame, *columns: str) -> str:
        # Named like a partition, so that several of these folders can be read as one table.
        path = os.path.join(self.root, name, f"version={uuid.uuid4().hex[:16]}")
        df.write.mode("errorifexists").partitionBy(*columns).parquet(path)
        self._written.add(path)
        return path

    def release(self, paths: list[str]) -> None:
        """Remove folders no committed state needs any more, if this object wrote them.

        Folders written by an earlier run are left alone, so only what this
        process created in this run is ever removed.
        """
        for path in paths:
            if path in self._written:
                remove_folder(self.spark, path)
                self._written.discard(path)

    def outputs(self) -> list[str]:
        """Output folders of every committed batch, in batch order."""
        names = self._marker_names()
        if not names:
            return []
        markers = self.spark.read.text([os.path.join(self._commits_path, n) for n in names]).collect()
        records = sorted((json.loads(r[0]) for r in markers), key=lambda c: c["batch"])
        return [c["output"] for c in records if c.get("output")]

    def write(self, name: str, df: DataFrame) -> str:
        path = os.path.join(self.root, name, f"v-{uuid.uuid4().hex[:16]}")
        df.write.mode("errorifexists").parquet(path)
        self._written.add(path)
        return path

    def commit(self, batch_id: int, tables: dict[str, str], output: str | None = None) -> None:
        last = self.last()
        merged = dict(last["tables"]) if last else {}
        merged.update(tables)
        record = {"batch": batch_id, "tables": merged, "output": output}
        write_note(self.spark, os.path.join(self._commits_path, f"batch-{batch_id:015d}"), json.dumps(record))
        self._last = record
