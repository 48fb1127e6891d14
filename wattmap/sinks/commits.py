"""Append-only versioned outputs with commit manifests.

Every write goes to a fresh version folder; only after it succeeds is a
manifest ``_commits/<number>`` written that names the current version of every
key. Readers take the newest manifest, so:

* a rerun replaces a key's contents (the new version wins) without ever
  deleting earlier files;
* a job that stops mid-write leaves an uncommitted folder that nobody reads,
  and the restart writes it again;
* restart logic asks ``is_committed(key)`` to skip finished work.

Each log has one writer at a time. Folders and manifests go through the Hadoop file system API, so the same code
works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_JOIN = ","  # between the versions that one key consists of


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        marker_dir = self._Path(f"{self.root}/_commits")
        self._fs = marker_dir.getFileSystem(self._conf)
        self._fs.mkdirs(marker_dir)

    @staticmethod
    def new_version() -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"

    def data_path(self, version: str) -> str:
        return f"{self.root}/data/{version}"

    def commits(self) -> dict[str, str]:
        """Newest committed version per key."""
        names = [st.getPath().getName() for st in self._fs.listStatus(self._Path(f"{self.root}/_commits"))]
        names = [n for n in names if not n.startswith("_")]
        if not names:
            return {}
        file = self._fs.open(self._Path(f"{self.root}/_commits/{max(names)}"))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        finally:
            file.close()

    def is_committed(self, key: str) -> bool:
        return key in self.commits()

    def commit(self, keys, version: str) -> None:
        """Make ``version`` the current one of every key, all at once."""
        self.commit_all(dict.fromkeys([keys] if isinstance(keys, str) else keys, version))

    def commit_all(self, versions: dict[str, str]) -> None:
        """Like :meth:`commit`, with a version for each key."""
        name = self.new_version()
        part = self._Path(f"{self.root}/_commits/_{name}")
        file = self._fs.create(part)
        file.write(json.dumps(self.commits() | versions).encode())
        file.close()
        self._fs.rename(part, self._Path(f"{self.root}/_commits/{name}"))

    def write(self, df: DataFrame, keys, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version and commit it for ``keys``; returns the version."""
        version = self.store(df, partition_by)
        self.commit(keys, version)
        return version

    def store(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version that nobody reads until it is committed."""
        version = self.new_version()
        df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(self.data_path(version))
        return version

    def read(self, key: str, schema=None) -> DataFrame | None:
        """The newest committed contents of ``key``, or None if there are none."""
        versions = self.versions(key)
        if not versions:
            return None
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(*map(self.data_path, versions))

    def versions(self, key: str) -> list[str]:
        """The versions that make up the contents of ``key``; several if rows were added to it."""
        return self.commits().get(key, "").split(_JOIN) if self.is_committed(key) else []

    def extended(self, key: str, version: str) -> str:
        """What to commit for ``key`` so that the rows of ``version`` are added to its contents."""
        return _JOIN.join([*self.versions(key), version])
