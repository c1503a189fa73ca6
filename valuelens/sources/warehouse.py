"""Persistent tables without a table format: snapshots and keyed upserts on Parquet.

* :func:`write_snapshot` writes one partition per as-of date with dynamic
  partition overwrite, so a rerun replaces only its own date; Spark's commit
  protocol stages task output and moves a partition in only when the job
  commits, so a failed run leaves no partial snapshot.
* :class:`KeyedTable` keeps a per-key table as numbered versions.  An upsert
  writes the merged table as the next version and publishes it last; readers
  take the newest published version, so a crash never exposes a half-written
  table.  Each version records the named batches applied so far, which makes
  a replayed one a no-op.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file atomically (temporary name, then rename)."""
    fs, hpath, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, hpath):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath, _ = _fs(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Atomically publish ``source`` under the name ``target`` (same file system)."""
    fs, src, jvm = _fs(spark, source)
    if not fs.rename(src, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not publish {source} as {target}")


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


def write_snapshot(df: DataFrame, path: str, partition_col: str = "as_of_date") -> None:
    """Replace the partitions present in ``df`` and leave all other partitions untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_snapshot(spark: SparkSession, path: str, partition_col: str, value) -> DataFrame:
    return spark.read.parquet(path).filter(F.col(partition_col) == F.lit(value))


class KeyedTable:
    """A table with one row per key, updated by merges and stored as versions.

    Layout: ``<root>/v=<n>/`` holds version ``n`` and ``<root>/_published/<n>``
    (a small JSON file listing the applied batch ids) publishes it.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str] = ("customer_id",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)

    def _published(self) -> list[int]:
        return sorted(int(n) for n in list_names(self.spark, f"{self.root}/_published") if n.isdigit())

    def version(self) -> int | None:
        found = self._published()
        return found[-1] if found else None

    def applied_batches(self) -> set[str]:
        v = self.version()
        if v is None:
            return set()
        return set(json.loads(read_text(self.spark, f"{self.root}/_published/{v}"))["batches"])

    def read(self, version: int | None = None) -> DataFrame | None:
        """The newest published version, or a given one that :meth:`write` has written."""
        v = self.version() if version is None else version
        return None if v is None else self.spark.read.parquet(f"{self.root}/v={v}")

    def replace(self, df: DataFrame, batch_id: str | Sequence[str] = ()) -> int:
        """Publish ``df`` as the next version, recording ``batch_id`` (none, one or several) as applied."""
        version = self.write(df)
        self.publish(version, batch_id)
        return version

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next version, which readers do not see before :meth:`publish`."""
        v = self.version()
        nxt = 0 if v is None else v + 1
        target = f"{self.root}/v={nxt}"
        if path_exists(self.spark, target):
            # Output of a run that died before publishing: write beside it.
            nxt = max([nxt] + [int(n[2:]) + 1 for n in list_names(self.spark, self.root) if n.startswith("v=")])
            target = f"{self.root}/v={nxt}"
        df.write.mode("errorifexists").parquet(target)
        return nxt

    def publish(self, version: int, batch_id: str | Sequence[str] = ()) -> None:
        """Make a written version the newest one."""
        ids = {batch_id} if isinstance(batch_id, str) else set(batch_id)
        batches = sorted(self.applied_batches() | ids)
        write_text(self.spark, f"{self.root}/_published/{version}", json.dumps({"batches": batches}))

    def merge(self, updates: DataFrame, combine=None, batch_id: str | Sequence[str] | None = None) -> bool:
        """Merge ``updates`` (one row per key) into the table unless ``batch_id`` was applied.

        Without a ``batch_id`` every call merges; ``combine`` must then bear repeats.

        ``combine(current, updates)`` returns the rows of keys present in
        ``updates`` after the merge, where ``current`` holds the existing rows
        of those keys (a left join of updates to the table, columns prefixed
        ``old_``).  Without ``combine`` the updates replace the rows of their
        keys.  Untouched keys are carried over.  Returns False for a replayed
        batch.
        """
        ids = {batch_id} if isinstance(batch_id, str) else set(batch_id or ())
        if batch_id is not None and ids <= self.applied_batches():
            return False
        current = self.read()
        cols = updates.columns
        if combine is None:
            kept = None if current is None else current.join(updates.select(*self.key), on=self.key, how="left_anti").select(*cols)
            merged = updates if kept is None else updates.unionByName(kept)
            # Rows that are carried over again and again would gather in a few large files.
            self.replace(merged.repartition(*self.key), ids)
            return True
        if current is None:
            nulls = [F.lit(None).cast(updates.schema[c].dataType).alias(f"old_{c}") for c in cols if c not in self.key]
            merged = combine(updates.select(*cols, *nulls))
            self.replace(merged.select(*cols), ids)
            return True
        old = current.select(*self.key, *[F.col(c).alias(f"old_{c}") for c in cols if c not in self.key])
        touched = combine(updates.join(old, on=self.key, how="left")).select(*cols)
        untouched = current.join(updates.select(*self.key), on=self.key, how="left_anti").select(*cols)
        self.replace(touched.unionByName(untouched), ids)
        return True
