"""Files that tasks write and read themselves, in the folder that the whole cluster shares."""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


def _open_system(uri: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


@contextmanager
def new_file(folder: str, suffix: str):
    """Yield the URI of, and an output stream to, a file that no other task attempt writes.

    The name is new each time, so a repeated or killed task never spoils a file
    that counts; only files that a finished task has reported are ever read.
    """
    uri = f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
    system, path = _open_system(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path, compression=None) as stream:
        yield uri, stream


def open_file(uri: str):
    """A file with random access."""
    system, path = _open_system(uri)
    return system.open_input_file(path)


def one_task_each(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame of a row per file, each in a partition of its own."""
    return spark.createDataFrame(rows, schema).repartition(max(len(rows), 1))
