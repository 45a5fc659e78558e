"""Versioned table folders with an all-or-nothing publish.

A run writes every output into a fresh folder ``runs/<run id>/`` and then
creates one commit marker ``_commits/<run id>``. Readers only see the newest
committed run, so a run that stops part way leaves the previous outputs in
place, and a rerun publishes a complete new set. Nothing is deleted: folders of
earlier runs stay for the operator to expire.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from grantlens.sources.fs import list_names, path_exists, read_text_file, write_text_file


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_run(self) -> StoreRun:
        run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return StoreRun(self, run_id)

    def committed_runs(self) -> list[str]:
        return sorted(list_names(self.spark, f"{self.root}/_commits"))

    def current_run(self) -> str | None:
        runs = self.committed_runs()
        return runs[-1] if runs else None

    def artifacts(self, run_id: str | None = None) -> dict[str, str]:
        """Artifact name -> path in a committed run (the newest by default)."""
        run_id = run_id or self.current_run()
        if run_id is None:
            return {}
        text = read_text_file(self.spark, f"{self.root}/_commits/{run_id}")
        return json.loads(text)["artifacts"] if text else {}

    def path(self, name: str) -> str:
        found = self.artifacts()
        if name not in found:
            raise FileNotFoundError(f"no committed artifact {name!r} under {self.root}")
        return found[name]

    def read_parquet(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


class StoreRun:
    """One run's outputs; nothing is visible until ``commit``."""

    def __init__(self, store: TableStore, run_id: str):
        self.store = store
        self.run_id = run_id
        self.base = f"{store.root}/runs/{run_id}"
        self.written: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def write(self, name: str, writer: Callable[[str], None]) -> str:
        """Call ``writer(path)`` for a fresh path of this run and record it."""
        path = self.path(name)
        if path_exists(self.store.spark, path):
            raise FileExistsError(path)
        writer(path)
        self.written[name] = path
        return path

    def write_parquet(self, name: str, df: DataFrame) -> DataFrame:
        path = self.write(name, lambda p: df.write.mode("errorifexists").parquet(p))
        return self.store.spark.read.parquet(path)

    def commit(self) -> None:
        marker = f"{self.store.root}/_commits/{self.run_id}"
        write_text_file(self.store.spark, marker, json.dumps({"artifacts": self.written}, sort_keys=True))


class AppendLog:
    """Insert-only tables grown by numbered batches, one commit per batch.

    Batch ``key`` writes its parts (one per named table) into fresh folders and
    then creates the marker ``_log/<key>`` listing them. A batch whose marker
    exists is already applied, so applying it again is a no-op, and a batch
    that stopped before its marker is simply applied again into new folders.
    Readers union the parts of committed batches only.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _markers(self) -> list[str]:
        return sorted(n for n in list_names(self.spark, f"{self.root}/_log") if not n.endswith(".tmp"))

    def applied(self) -> list[str]:
        return self._markers()

    def is_applied(self, key: str) -> bool:
        return path_exists(self.spark, f"{self.root}/_log/{key}")

    def parts(self, table: str, after: str = "") -> list[str]:
        found = []
        for key in self._markers():
            if key <= after:
                continue
            text = read_text_file(self.spark, f"{self.root}/_log/{key}")
            entry = json.loads(text) if text else {}
            if table in entry.get("parts", {}):
                found.append(entry["parts"][table])
        return found

    def append(self, key: str, parts: dict[str, DataFrame], meta: dict | None = None) -> None:
        attempt = uuid.uuid4().hex[:8]
        written = {}
        for table, df in parts.items():
            path = f"{self.root}/parts/{table}/{key}-{attempt}"
            df.write.mode("errorifexists").parquet(path)
            written[table] = path
        write_text_file(
            self.spark, f"{self.root}/_log/{key}", json.dumps({"parts": written, "meta": meta or {}}, sort_keys=True)
        )

    def read(self, table: str, schema, after: str = "") -> DataFrame:
        """The union of the parts of ``table``, of batches with keys beyond ``after``."""
        paths = self.parts(table, after)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
