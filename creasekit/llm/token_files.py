"""Token-id files: blocks of ids split into bit or byte planes, each plane compressed by itself.

Layout of a file: the compressed planes of each block, one after the other; the
table of documents (ids, which ids are known, numbers of tokens), compressed; an
index as JSON (block size, plane kind, and for each block its place, its number of
ids and the sizes of its planes); the length of the index in 8 bytes; MAGIC.
Neighbouring ids share their high bits, so planes compress better than whole ids,
and any block can be read without the others.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from .common import read_table, stored, texts
from .files import new_file, one_task_each, open_file
from .tokens import default_tokenizer, encode_in_parts

MAGIC = b"IDPLANE1"


def planes(ids: np.ndarray, kind: str) -> list[bytes]:
    """The ids' byte planes, or bit planes, lowest first, up to the highest in use."""
    raw = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    used = int(ids.max()).bit_length() if len(ids) else 0
    if kind == "bytes":
        return [raw[:, k].tobytes() for k in range((used + 7) // 8)]
    bits = [raw[:, k // 8] >> (k % 8) & 1 for k in range(used)]
    return [np.packbits(b).tobytes() for b in bits]


def join_planes(parts: list[bytes], count: int, kind: str) -> np.ndarray:
    ids = np.zeros(count, dtype="<u4")
    for k, part in enumerate(parts):
        plane = np.frombuffer(part, dtype=np.uint8)
        if kind == "bytes":
            ids |= plane.astype("<u4") << np.uint32(8 * k)
        else:
            ids |= np.unpackbits(plane, count=count).astype("<u4") << np.uint32(k)
    return ids


class TokenFileWriter:
    """Writes documents' ids to a stream, holding one block of ids at a time."""

    def __init__(self, stream, block_size: int, kind: str):
        self.stream, self.block_size, self.kind = stream, block_size, kind
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.waiting, self.count, self.place = bytearray(), 0, 0
        self.blocks, self.doc_ids, self.known, self.lengths = [], [], [], []

    def _write(self, data: bytes) -> int:
        self.stream.write(data)
        self.place += len(data)
        return len(data)

    def _block(self, raw: bytes) -> None:
        ids, place = np.frombuffer(raw, dtype="<u4"), self.place
        self.blocks.append([place, len(ids), [self._write(self.compress(p)) for p in planes(ids, self.kind)]])

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id or 0)
        self.known.append(doc_id is not None)
        self.lengths.append(len(ids) // 4)
        self.count += len(ids) // 4
        self.waiting += ids
        size = 4 * self.block_size
        whole = len(self.waiting) // size * size
        for start in range(0, whole, size):
            self._block(bytes(self.waiting[start:start + size]))
        del self.waiting[:whole]

    def close(self) -> None:
        if self.waiting:
            self._block(bytes(self.waiting))
        table = (np.array(self.doc_ids, "<i8").tobytes() + np.array(self.lengths, "<i8").tobytes()
                 + np.array(self.known, np.uint8).tobytes())
        place = self.place
        index = {"kind": self.kind, "block_size": self.block_size, "ids": self.count, "blocks": self.blocks,
                 "documents": [place, self._write(self.compress(table)), len(self.doc_ids)]}
        text = json.dumps(index).encode()
        self._write(text + len(text).to_bytes(8, "little") + MAGIC)


class TokenFile:
    """Reads a token-id file; source is a file object with random access."""

    def __init__(self, source):
        self.source = source
        size = source.seek(0, 2)
        tail = self._read(size - 16, 16)
        if tail[8:] != MAGIC:
            raise ValueError("not a token-id file")
        length = int.from_bytes(tail[:8], "little")
        self.index = json.loads(self._read(size - 16 - length, length))
        self.expand = zstandard.ZstdDecompressor().decompress

    def _read(self, place: int, length: int) -> bytes:
        self.source.seek(place)
        return self.source.read(length)

    def block(self, k: int) -> np.ndarray:
        place, count, sizes = self.index["blocks"][k]
        raw, parts = self._read(place, sum(sizes)), []
        for size in sizes:
            parts.append(self.expand(raw[:size]))
            raw = raw[size:]
        return join_planes(parts, count, self.index["kind"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from start to before stop, reading only the blocks that hold them."""
        size = self.index["block_size"]
        held = [self.block(k) for k in range(start // size, -(-stop // size))] if stop > start else []
        first = start // size * size
        return np.concatenate([*held, np.zeros(0, "<u4")])[start - first:stop - first]

    def documents(self) -> Iterator[tuple[int | None, int, int, int]]:
        """doc_id, start in this file, number of ids and their CRC, block after block."""
        place, size, count = self.index["documents"]
        table = self.expand(self._read(place, size))
        doc_ids, lengths = np.frombuffer(table[:16 * count], "<i8").reshape(2, count)
        known = np.frombuffer(table[16 * count:], np.uint8)
        start, k, left = 0, 0, memoryview(b"")
        for doc_id, length, is_known in zip(doc_ids.tolist(), lengths.tolist(), known.tolist()):
            crc, missing = 0, 4 * length
            while missing:
                if not left:
                    left, k = memoryview(self.block(k).tobytes()), k + 1
                crc, taken = zlib.crc32(left[:missing], crc), min(missing, len(left))
                left, missing = left[taken:], missing - taken
            yield doc_id if is_known else None, start, length, crc
            start += length


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
                      block_size: int = 65_536, kind: str = "bytes") -> DataFrame:
    """Write every document's ids, each followed by end_id, in ascending doc_id order.

    documents needs doc_id and text; null and empty texts are the end id alone.
    Rows without an id come first, and repeated ids lie next to each other.
    Returns one row per file, in order: part, uri, ids, documents.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end, first = np.array([end_id], "<u4").tobytes(), next(batches, None)
        if first is None:
            return
        with new_file(folder, ".ids") as (uri, stream):
            writer, batch = TokenFileWriter(stream, block_size, kind), first
            while batch is not None:
                for doc_id, ids in zip(batch["doc_id"], encode_in_parts(tokenizer, texts(batch["text"]))):
                    writer.add(None if pd.isna(doc_id) else int(doc_id), ids + end)
                batch = next(batches, None)
            writer.close()
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "uri": [uri], "ids": [writer.count],
                            "documents": [len(writer.lengths)]})

    # The id travels as text's neighbour in one shuffle; the hash only splits ids that repeat very often.
    ordered = (documents.select(F.col("doc_id").cast("bigint"), "text").withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie"))
    ids = ordered.select(F.col("doc_id").cast("decimal(20,0)"), "text")  # keeps large ids exact beside nulls
    return stored(ids.mapInPandas(write, "part int, uri string, ids bigint, documents bigint"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read every file back: doc_id, start (ids of all documents before), n_tokens, ids_crc32."""
    rows, before = [], 0
    for file in files.orderBy("part").collect():  # one row per file
        rows.append((file.uri, before))
        before += file.ids

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, start in zip(batch["uri"], batch["before"]):
                with open_file(uri) as source:
                    found = pd.DataFrame(TokenFile(source).documents(),
                                         columns=["doc_id", "start", "n_tokens", "ids_crc32"], dtype=object)
                yield found.assign(doc_id=found["doc_id"].astype("Int64"), start=found["start"] + start)

    return one_task_each(files.sparkSession, rows, "uri string, before bigint").mapInPandas(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark, data_dir: str) -> DataFrame:
    """Every document's place in the token-id files, from the files themselves."""
    folder = new_work_dir(spark, "token-ids")
    return read_token_files(write_token_files(read_table(spark, data_dir, "documents"), folder, default_tokenizer()))
