"""Keyed tables with versioned, all-or-nothing updates.

A store is a folder. Its content is split into partitions (by a column such
as the day, or one partition when none is given); each partition's rows sit
in one folder, and a version is a small manifest naming the folder of every
partition. An upsert writes new folders only for the partitions it touches,
then writes the new manifest, then appends the version to the ``_versions``
log. Readers follow the latest logged version, so they only ever see a
complete version, and a run that dies half-way leaves the previous version
current. Rows whose key the update does not carry are kept byte for byte.
One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_LOG = "_versions"
_LOG_SCHEMA = "version bigint, manifest string, note string, schema string"
_PART = "_part"


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None without one; any other trouble is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class _Snapshot(NamedTuple):
    version: int
    manifest: dict
    schema: T.StructType
    note: str | None


class KeyedStore:
    """A versioned table keyed by ``keys``, optionally partitioned by ``partition_by``.

    ``partition_by`` must be one of the key columns, so that a key lives in
    exactly one partition. With ``partition_prefix`` the partition is the
    first that many characters of the column (a geohash prefix, say), which
    keeps the number of partitions bounded for fine-grained keys.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str],
                 partition_by: str | None = None, partition_prefix: int | None = None):
        if partition_by is not None and partition_by not in keys:
            raise ValueError("the partition column must be part of the key")
        if partition_prefix is not None and partition_by is None:
            raise ValueError("a partition prefix needs a partition column")
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.partition_by = partition_by
        self.partition_prefix = partition_prefix

    def _part_id(self) -> Column:
        # Hex digests are safe folder names whatever the partition value holds.
        if self.partition_by is None:
            return F.lit("all")
        value = F.col(self.partition_by).cast("string")
        if self.partition_prefix is not None:
            value = F.substring(value, 1, self.partition_prefix)
        return F.coalesce(F.sha2(value, 256), F.lit("null"))

    def _log(self) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.root}/{_LOG}", _LOG_SCHEMA)

    def _snapshot(self) -> _Snapshot | None:
        """The current version, its manifest and schema, read once."""
        log = self._log()
        if log is None:
            return None
        latest = log.orderBy(F.desc("version")).first()
        if latest is None:  # a first run died before it logged its version
            return None
        rows = self.spark.read.parquet(latest["manifest"]).collect()
        return _Snapshot(int(latest["version"]), {r["part"]: r["path"] for r in rows},
                         T.StructType.fromJson(json.loads(latest["schema"])), latest["note"])

    def version(self) -> int:
        """The current version number; 0 for a store that does not exist yet."""
        snap = self._snapshot()
        return 0 if snap is None else snap.version

    def last_note(self) -> str | None:
        """The note of the current version (the batch or run that wrote it)."""
        snap = self._snapshot()
        return None if snap is None else snap.note

    def partitions(self) -> dict[str, str]:
        """Folder of each partition in the current version (empty before the first)."""
        snap = self._snapshot()
        return {} if snap is None else dict(snap.manifest)

    def read(self) -> DataFrame | None:
        """The current content, or None when nothing was committed yet."""
        snap = self._snapshot()
        return None if snap is None else self._scan(snap.manifest, snap.schema)

    def read_touched(self, rows: DataFrame) -> DataFrame | None:
        """The current content of only the partitions that ``rows`` falls in."""
        snap = self._snapshot()
        if snap is None:
            return None
        touched = [r[0] for r in rows.select(self._part_id()).distinct().collect()]
        return self._scan(snap.manifest, snap.schema, touched)

    def _scan(self, manifest: dict[str, str], schema: T.StructType,
              parts: list[str] | None = None) -> DataFrame:
        paths = [p for part, p in manifest.items() if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _folder(self, version: int) -> str:
        return f"{self.root}/v{version:08d}-{uuid.uuid4().hex}"

    def _write_version(self, version: int, folder: str, content: DataFrame,
                       keep: dict[str, str], note: str, schema: T.StructType,
                       parts: list[str] | None = None) -> DataFrame:
        data = f"{folder}/data"
        written = content.withColumn(_PART, self._part_id())
        written.write.mode("errorifexists").partitionBy(_PART).parquet(data)
        if parts is None:
            # The written folder names list the partitions; reading them back
            # avoids computing the content a second time. Empty content writes none.
            try:
                listed = self.spark.read.parquet(data).select(_PART).distinct().collect()
            except AnalysisException:
                listed = []
            parts = [r[0] for r in listed]
        manifest = dict(keep)
        manifest.update({part: f"{data}/{_PART}={part}" for part in parts})
        manifest_path = f"{folder}/_manifest"
        self.spark.createDataFrame(sorted(manifest.items()), "part string, path string") \
            .coalesce(1).write.parquet(manifest_path)
        entry = self.spark.createDataFrame(
            [(version, manifest_path, note, schema.json())],
            _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/{_LOG}")
        return self._scan(manifest, schema)

    def commit(self, content: DataFrame, note: str = "") -> DataFrame:
        """Replace the whole content with ``content`` as the next version."""
        version = self.version() + 1
        return self._write_version(version, self._folder(version), content, {}, note,
                                   content.schema)

    def upsert(self, updates: DataFrame, note: str = "") -> DataFrame:
        """Replace the rows whose key occurs in ``updates`` and keep all others.

        Only the partitions that ``updates`` touches are rewritten; a store
        that does not exist yet is created with ``updates`` as its content.
        """
        snap = self._snapshot()
        if snap is None:
            return self.commit(updates, note)
        version = snap.version + 1
        folder = self._folder(version)
        # The updates are computed once and staged inside the new version's
        # folder; listing their partitions and merging then read the staged copy.
        staged = f"{folder}/_updates"
        updates.select(*snap.schema.fieldNames()).write.parquet(staged)
        updates = self.spark.read.schema(snap.schema).parquet(staged)
        touched = [r[0] for r in updates.select(self._part_id()).distinct().collect()]
        current = self._scan(snap.manifest, snap.schema, touched)
        kept = current.join(updates.select(*self.keys).distinct(), self.keys, "left_anti")
        untouched = {p: path for p, path in snap.manifest.items() if p not in touched}
        return self._write_version(version, folder, kept.unionByName(updates), untouched, note,
                                   snap.schema, touched)
