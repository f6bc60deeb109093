"""Landed files: listing, framing into documents, lineage, load-once and rejects.

A landed file is a row (source, file_name, last_modified, body).  It comes
from a table of landed files, or from a directory read with the binaryFile
source (read_landed_dir), in batch or as a stream.  Documents are framed by
functions.framing; everything else is Spark expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.framing import with_documents
from ..functions.json_fields import as_date, match_number, utc_date
from ..schemas import MATCH_RAW

LANDED_COLUMNS = ["source", "file_name", "last_modified", "body"]

# The binaryFile source's fixed schema (a stream must be given it).
BINARY_FILE_SCHEMA = ("path string, modificationTime timestamp, length bigint, content binary")


def stage_files(df: DataFrame) -> DataFrame:
    """A managed-stage table (file_path, last_modified, body) as landed files."""
    return df.select(F.lit("stage").alias("source"), F.col("file_path").alias("file_name"),
                     "last_modified", "body")


def bucket_objects(df: DataFrame) -> DataFrame:
    """An object-store listing table (object_key, last_modified, body) as landed files."""
    return df.select(F.lit("bucket").alias("source"), F.col("object_key").alias("file_name"),
                     "last_modified", "body")


def read_landed_dir(spark: SparkSession, path: str, source: str, stream: bool = False,
                    max_files_per_trigger: int | None = None, only: list[str] | None = None,
                    contents: bool = True) -> DataFrame:
    """Files under a directory as landed files; file_name is the path below `path`.

    only names the files to open, if not all.  Without contents, the full path takes the body's
    place, and no file is read.

    Uses the binaryFile source (one row per file, content as bytes); with
    stream=True new files are picked up trigger by trigger, oldest first.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("binaryFile").option("recursiveFileLookup", "true")
    if stream:
        reader = reader.schema(BINARY_FILE_SCHEMA)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Paths may hold characters that a glob would take as its own.
    files = reader.load([re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in only] if only else path)
    root = path.rstrip("/") + "/"
    rel = F.regexp_replace("path", r"^[a-z]+:(//)?", "")
    rel_root = root.split(":", 1)[1] if ":" in root.split("/")[0] else root
    return files.select(
        F.lit(source).alias("source"),
        F.when(rel.startswith(rel_root), F.substring(rel, len(rel_root) + 1, 1 << 30))
         .otherwise(rel).alias("file_name"),
        F.col("modificationTime").alias("last_modified"),
        F.decode("content", "UTF-8").alias("body") if contents else F.col("path"))


def new_files_in(spark: SparkSession, path: str, source: str, history: DataFrame) -> DataFrame | None:
    """Files under a directory that the load history lacks by name and time, with their bodies; None without any.

    The directory is first listed without reading any file; then the new files alone are
    opened.  Their paths pass through the driver, as in every listing by Spark.
    """
    name = ["source", "file_name", "last_modified"]
    listed = read_landed_dir(spark, path, source, contents=False)
    new = [r["path"] for r in listed.join(history.select(*name), name, "left_anti").select("path").collect()]
    return read_landed_dir(spark, path, source, only=new) if new else None


def stage_listing(files: DataFrame, prefix: str = "") -> DataFrame:
    """Files under a path prefix (case-sensitive) with their UTF-8 byte size."""
    return (files.where(F.col("file_name").startswith(prefix))
            .select(F.col("file_name").alias("file_path"),
                    F.octet_length("body").cast("bigint").alias("size_bytes"), "last_modified"))


def with_hashkey(files: DataFrame) -> DataFrame:
    """Adds stg_file_hashkey, if absent: lower-case hex MD5 of the body's UTF-8 bytes."""
    if "stg_file_hashkey" in files.columns:
        return files
    return files.withColumn("stg_file_hashkey", F.md5(F.encode("body", "UTF-8")))


def framed(files: DataFrame) -> DataFrame:
    """Landed files with `docs`: their framed documents, NULL when the body is not JSON.

    Files framed before stay as they are, so one framing serves several readers.
    """
    if "docs" in files.columns:
        return files
    return with_documents(files)


def documents(files: DataFrame) -> DataFrame:
    """One row per framed document with lineage and the three roots as JSON text."""
    f = with_hashkey(framed(files))
    docs = f.select("source", "file_name", "last_modified", "stg_file_hashkey",
                    F.explode("docs").alias("_doc"))
    roots_text = F.from_json("_doc.doc", "meta string, info string, innings string")
    roots_any = F.from_json("_doc.doc", "meta variant, info variant, innings variant")
    is_match = F.col("_doc.is_match")
    return docs.select(
        "source", "file_name", F.col("_doc.row_number").alias("row_number"),
        is_match.alias("is_match"), F.col("_doc.match_type_number").alias("match_type_number"),
        *[F.when(is_match, roots_text[r]).otherwise(F.to_json(roots_any[r])).alias(r)
          for r in ("meta", "info", "innings")],
        "stg_file_hashkey", "last_modified")


def json_document_split(files: DataFrame) -> DataFrame:
    return documents(files).select("source", "file_name", "row_number", "is_match",
                                   "match_type_number", "meta", "info", "innings")


def file_lineage(files: DataFrame) -> DataFrame:
    return documents(files).select(
        "source", F.col("file_name").alias("stg_file_name"),
        F.col("row_number").alias("stg_file_row_number"), "stg_file_hashkey",
        F.col("last_modified").alias("stg_modified_ts"))


def raw_rows(files: DataFrame) -> DataFrame:
    """Match documents of the files shaped as raw-table rows; no de-duplication."""
    d = documents(files).where("is_match")
    return d.select("meta", "info", "innings", F.col("file_name").alias("stg_file_name"),
                    F.col("row_number").alias("stg_file_row_number"), "stg_file_hashkey",
                    F.col("last_modified").alias("stg_modified_ts"))


def loaded_keys(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Content keys that both the raw table and the files hold, once each.

    There are never more than the files have, so that loading a few files into a
    large raw table does not move all of its keys.
    """
    wanted = files.select("stg_file_hashkey")
    return raw.select("stg_file_hashkey").join(wanted, "stg_file_hashkey", "left_semi").distinct()


def load_once(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Files still to load: content not in raw, and one file per content key.

    The first file per key wins by last_modified, then source, then
    file_name.  Both the anti join and the choice work on hashes and names
    only; bodies are not moved.
    """
    keyed = with_hashkey(files).select("source", "file_name", "last_modified", "stg_file_hashkey")
    loaded = raw.select("stg_file_hashkey").distinct()
    fresh = keyed.join(loaded, "stg_file_hashkey", "left_anti")
    first = fresh.groupBy("stg_file_hashkey").agg(
        F.min(F.struct("last_modified", "source", "file_name")).alias("_f"))
    return first.select(F.col("_f.source").alias("source"), F.col("_f.file_name").alias("file_name"),
                        "stg_file_hashkey", F.col("_f.last_modified").alias("last_modified"))


def unseen_files(files: DataFrame, history: DataFrame) -> DataFrame | None:
    """Landed files that the load history lacks by name and time; None when there are none.

    Names and times alone decide.  Bodies are read only when a file is new, and then
    only of files at least as recent as the oldest new one.  Of the history only the
    entries of these files are compared, however long it has grown.
    """
    name = ["source", "file_name", "last_modified"]
    listed = files.select(*name).checkpoint(eager=True)
    seen = history.select(*name).join(listed, name, "left_semi")
    new = listed.join(seen, name, "left_anti").checkpoint(eager=True)
    oldest = new.agg(F.min("last_modified")).first()[0]
    if oldest is None:
        return None
    return files.where(F.col("last_modified") >= F.lit(oldest)).join(new, name, "left_semi")


def load_history(keyed: DataFrame, taken: DataFrame, raw: DataFrame) -> DataFrame:
    """What a load does with each file.

    keyed holds every file with its content key, taken the framed files that load_once
    chooses, raw the raw table before the load or its loaded_keys.
    """
    loaded = F.size(F.filter("docs", lambda d: d["is_match"]))
    bad = F.size(F.filter("docs", lambda d: ~d["is_match"]))
    parsed = F.col("docs").isNotNull()
    done = taken.select(
        "source", "file_name", F.when(parsed, loaded).otherwise(0).cast("bigint").alias("loaded_documents"),
        F.when(parsed, bad).otherwise(0).cast("bigint").alias("rejected_documents"),
        F.when(~parsed, "parse").when(bad > 0, "roots").alias("reject_reason"), F.lit(True).alias("_taken"))
    known = raw.select("stg_file_hashkey").distinct().withColumn("_known", F.lit(True))
    status = (F.when(F.col("_known"), "already_loaded").when(F.col("_taken").isNull(), "duplicate")
              .when(F.col("reject_reason").isNull(), "loaded")
              .when(F.col("loaded_documents") > 0, "partial").otherwise("rejected"))
    return (keyed.join(known, "stg_file_hashkey", "left").join(done, ["source", "file_name"], "left")
            .select("source", "file_name", "stg_file_hashkey", "last_modified", status.alias("status"),
                    F.coalesce("loaded_documents", F.lit(0)).alias("loaded_documents"),
                    F.coalesce("rejected_documents", F.lit(0)).alias("rejected_documents"), "reject_reason"))


def latest_history(history: DataFrame) -> DataFrame:
    """The last entry of each file; one that changed under its name has several."""
    entry = F.struct("last_modified", *[c for c in history.columns if c not in ("source", "file_name", "last_modified")])
    return (history.groupBy("source", "file_name").agg(F.max(entry).alias("_e"))
            .select(*[F.col(c) if c in ("source", "file_name") else F.col(f"_e.{c}") for c in history.columns]))


def chosen_files(files: DataFrame, raw: DataFrame, keyed: DataFrame | None = None) -> DataFrame:
    """The landed files (with bodies) that load_once chooses; keyed may hold their content keys."""
    choice = load_once(files if keyed is None else keyed, raw).select("source", "file_name")
    return files.join(choice, ["source", "file_name"], "left_semi")


def load_rejects(files: DataFrame) -> DataFrame:
    """Files that are not JSON ('parse') and documents without valid roots ('roots')."""
    f = framed(files)
    bad_files = f.where(F.col("docs").isNull()).select(
        "source", "file_name", F.lit(None).cast("bigint").alias("row_number"),
        F.lit("parse").alias("reason"))
    docs = f.where(F.col("docs").isNotNull()).select("source", "file_name",
                                                     F.explode("docs").alias("_d"))
    bad_docs = docs.where(~F.col("_d.is_match")).select(
        "source", "file_name", F.col("_d.row_number").alias("row_number"),
        F.lit("roots").alias("reason"))
    return bad_files.unionByName(bad_docs)


def late_documents(raw: DataFrame, files: DataFrame, days: int = 30) -> DataFrame:
    """Documents whose file landed more than `days` days after the match date."""
    info_date = F.get(F.from_json("info", "dates array<string>")["dates"], 0)
    r = raw.select(F.lit("raw").alias("source"), F.col("stg_file_name").alias("file_name"),
                   F.col("stg_file_row_number").alias("row_number"),
                   match_number("info").alias("match_type_number"),
                   as_date(info_date).alias("match_date"), F.col("stg_modified_ts").alias("ts"))
    d = documents(files).where("is_match").select(
        "source", "file_name", "row_number", "match_type_number",
        as_date(F.get(F.from_json("info", "dates array<string>")["dates"], 0)).alias("match_date"),
        F.col("last_modified").alias("ts"))
    both = r.unionByName(d)
    late = F.datediff(utc_date("ts"), F.col("match_date")).cast("bigint")
    return (both.withColumn("days_late", late).where(F.col("days_late") > days)
            .select("source", "file_name", "row_number", "match_type_number", "match_date",
                    "days_late"))


def empty_raw(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], MATCH_RAW)
