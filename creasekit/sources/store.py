"""Layered table store: Parquet folders per table, versioned replaces, batch commits done once.

Layout of a table `t` under the store root:

* `t/<version>/` holds the data of the last replace() (part files) and,
  below it, every committed batch `b-<batch_id>` appended since;
* `_versions/t/<version>` is an empty object per completed replace; the
  current version is the greatest name.  A replace writes a new version
  folder and only then creates its pointer, so readers switch from the old
  to the new version at once and a failed replace is never seen.  Old
  versions stay in place until the operator removes them.

Batch ids are chosen by the caller from its input (a source batch, a stream
epoch), so a job stopped after any write and rerun finds its earlier batches
committed and skips them: every table write is applied exactly once.

Two commit modes for batches:

* "rename" (HDFS, local disks): a batch is written under `_staging/` and
  renamed into the version folder.  Readers, batch or streaming, only ever
  see whole batches.
* "marker" (object stores, where rename is a copy): a batch is written to
  its own attempt folder inside the version's hidden `_attempts/` and is
  committed by creating the object `_commits/t/<version>/b-<batch_id>`,
  naming the attempt, without overwrite.  Creating one object is atomic, so
  the first attempt to commit wins; readers list the commit objects and read
  exactly the committed attempts.

Declared NOT NULL columns are counted with observe() during the write
itself, and a violating write is never committed.

File-system calls go through the Hadoop FileSystem of the path, so the same
code runs on any URI the cluster can reach.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import NOT_NULL, STAR_TABLES, WORK_TABLES

FIRST_VERSION = "v0000000000000000000-initial"


class TableStore:
    def __init__(self, spark: SparkSession, root: str, commit: str = "rename",
                 external: dict[str, list[str]] | None = None,
                 schemas: dict[str, T.StructType] | None = None, enforce_not_null: bool = True):
        if commit not in ("rename", "marker"):
            raise ValueError("commit must be 'rename' or 'marker'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.commit = commit
        self.external = dict(external or {})
        self.schemas = {**STAR_TABLES, **WORK_TABLES, **(schemas or {})}
        self.enforce_not_null = enforce_not_null
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # -- file-system helpers ---------------------------------------------
    def _exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._Path(p)))

    def _list(self, p: str) -> list[str]:
        if not self._exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._Path(p)))

    def _write_marker(self, p: str, text: str) -> bool:
        """Create a small object; False when it already exists."""
        path = self._Path(p)
        if self._fs.exists(path):
            return False
        try:
            out = self._fs.create(path, False)
        except Exception:
            if self._fs.exists(path):  # another writer was first
                return False
            raise
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        return True

    # -- versions ----------------------------------------------------------
    def version(self, table: str) -> str:
        """Name of the table's current version (the initial one until a replace)."""
        names = self._list(f"{self.root}/_versions/{table}")
        return names[-1] if names else FIRST_VERSION

    def path(self, table: str) -> str:
        """Folder of the table's current version; streams read it recursively."""
        return f"{self.root}/{table}/{self.version(table)}"

    def ensure(self, table: str) -> str:
        """Create the current version's folder if absent (a file stream needs it to exist)."""
        self._fs.mkdirs(self._Path(self.path(table)))
        return self.path(table)

    def _commit_dir(self, table: str) -> str:
        return f"{self.root}/_commits/{table}/{self.version(table)}"

    # -- reads -----------------------------------------------------------
    def data_paths(self, table: str, exclude_batch: str | None = None) -> list[str]:
        """Folders and files that currently make up the table, from one listing of its folder."""
        version = self.version(table)
        base = f"{self.root}/{table}/{version}"
        paths = list(self.external.get(table, [])) if version == FIRST_VERSION else []
        names = self._list(base)
        if self.commit == "rename" and f"b-{exclude_batch}" not in names:
            return paths + ([base] if names else [])  # Spark lists the batches below it
        if any(n.startswith("part-") for n in names):
            paths.append(base + "/part-*")
        return paths + self._batch_paths(table, [b for b in self.batches(table) if b != exclude_batch])

    def _batch_paths(self, table: str, committed: list[str]) -> list[str]:
        if self.commit == "rename" or not committed:
            return [f"{self.path(table)}/b-{b}" for b in committed]
        attempts = self.spark.read.text([f"{self._commit_dir(table)}/b-{b}" for b in committed]).collect()
        return [f"{self.path(table)}/_attempts/{r.value}" for r in attempts]

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        schema = self.schemas[table]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)

    def read(self, table: str, exclude_batch: str | None = None) -> DataFrame:
        """The table's rows; exclude_batch leaves out one committed batch.

        Leaving out a batch lets a rerun recompute that batch against the
        state it was first computed from.
        """
        return self._scan(table, self.data_paths(table, exclude_batch))

    def read_batches(self, table: str, batch_ids: list[str]) -> DataFrame:
        """Rows of the given batches, as far as they are committed."""
        committed = set(self.batches(table))
        return self._scan(table, self._batch_paths(table, [b for b in batch_ids if b in committed]))

    def batches(self, table: str) -> list[str]:
        """Committed batch ids of the current version, in name order."""
        names = self._list(self.path(table) if self.commit == "rename" else self._commit_dir(table))
        return [n[2:] for n in names if n.startswith("b-")]

    def committed(self, table: str, batch_id: str) -> bool:
        if self.commit == "rename":
            return self._exists(f"{self.path(table)}/b-{batch_id}")
        return self._exists(f"{self._commit_dir(table)}/b-{batch_id}")

    # -- writes ----------------------------------------------------------
    def _write_checked(self, table: str, df: DataFrame, target: str) -> None:
        """Write df to target; raise ConstraintViolation when a NOT NULL column holds NULL.

        The NULL counts are observed during the write, so checking costs no
        extra pass; the caller commits only after this returns.
        """
        conformed = _conform(df, self.schemas[table])
        cols = NOT_NULL.get(table, []) if self.enforce_not_null else []
        if not cols:
            conformed.write.mode("errorifexists").parquet(target)
            return
        obs = Observation(f"not_null_{table}_{uuid.uuid4().hex[:8]}")
        observed = conformed.observe(obs, *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        observed.write.mode("errorifexists").parquet(target)
        bad = {c: n for c, n in obs.get.items() if n}
        if bad:
            from ..operators.checks import ConstraintViolation
            raise ConstraintViolation(f"{table}: NULL in NOT NULL columns {bad}")

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the whole table (its batches included) with df, atomically for readers."""
        version = f"v{time.time_ns():019d}-{uuid.uuid4().hex[:8]}"
        self._write_checked(table, df, f"{self.root}/{table}/{version}")
        self._fs.mkdirs(self._Path(f"{self.root}/_versions/{table}"))
        if not self._publish(lambda: self._write_marker(f"{self.root}/_versions/{table}/{version}", "")):
            raise OSError(f"{table}: version {version} could not be committed")

    def append(self, table: str, df: DataFrame, batch_id: str) -> bool:
        """Append df as batch `batch_id`, exactly once; False when already committed."""
        if self.committed(table, batch_id):
            return False
        attempt = f"{table}-{batch_id}-{uuid.uuid4().hex[:12]}"
        if self.commit == "rename":
            staging = f"{self.root}/_staging/{attempt}"
            self._write_checked(table, df, staging)
            self._fs.mkdirs(self._Path(self.path(table)))
            commit = lambda: bool(self._fs.rename(self._Path(staging),
                                                  self._Path(f"{self.path(table)}/b-{batch_id}")))
        else:
            self._write_checked(table, df, f"{self.path(table)}/_attempts/{attempt}")
            self._fs.mkdirs(self._Path(self._commit_dir(table)))
            commit = lambda: self._write_marker(f"{self._commit_dir(table)}/b-{batch_id}", attempt)
        done = self._publish(commit)
        if not done and not self.committed(table, batch_id):
            raise OSError(f"{table}: batch {batch_id} could not be committed")
        return done

    def _publish(self, commit: Callable[[], bool]) -> bool:
        """Make a finished write visible to readers."""
        return commit()

    def count(self, table: str) -> int:
        return self.read(table).count()

    # -- change-feed cursors ----------------------------------------------
    def unread_batches(self, consumer: str, table: str) -> list[str]:
        """Committed batches of `table` that `consumer` has not acknowledged."""
        done = set(self._list(f"{self.root}/_cursors/{consumer}/{table}/{self.version(table)}"))
        return [b for b in self.batches(table) if f"b-{b}" not in done]

    def acknowledge(self, consumer: str, table: str, batch_ids: list[str]) -> None:
        for b in batch_ids:
            self._write_marker(f"{self.root}/_cursors/{consumer}/{table}/{self.version(table)}/b-{b}", "done")

    def acknowledged(self, consumer: str, table: str) -> list[str]:
        return [n[2:] for n in self._list(f"{self.root}/_cursors/{consumer}/{table}/{self.version(table)}")]

    def start_cursor(self, consumer: str, table: str) -> None:
        """A new consumer starts after everything already committed."""
        self.acknowledge(consumer, table, self.batches(table))


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
