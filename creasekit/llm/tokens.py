"""Token ids of whole texts, by a ready-made tokenizer file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .common import process_cache

CACHED_WORDS = 500_000  # about 100 MB a process

MARKER = "~"
# Tokenizers with this normalizer and this division leave each piece of a word to their model alone.
NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
DIVISION = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
# The same division for words of ASCII signs and Western European letters, in lower case.
ACCENTED = "À-ÖØ-öø-ÿ"
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{ACCENTED}]+|[0-9]|[^a-z0-9{ACCENTED}]+")


class TokenEncoder:
    """Encodes texts to token ids, as little-endian unsigned 32-bit integers in bytes.

    A tokenizer that drops white space encodes each word on its own, so every
    distinct word is encoded once and remembered.  Beyond cached_words only those
    of the texts at hand stay.  Other tokenizers get the whole texts.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._cached_words = cached_words
        parts = ["a", "b!", "C1", MARKER]
        together = self._ids(" \n ".join(parts))
        self.drops_white_space = (together == [i for p in parts for i in self._ids(p)]
                                  and len(self._ids(MARKER)) == 1)
        settings = json.loads(self._tokenizer.to_str())
        self._divides = settings["normalizer"] == NORMALIZER and settings["pre_tokenizer"] == DIVISION
        # Words with other signs, or with a token that is matched before the division, need the whole tokenizer.
        added = [f"(?i:{re.escape(t['content'])})" for t in settings["added_tokens"]]
        self._is_odd = re.compile("|".join([f"[^!-~{ACCENTED}]", *added])).search
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._as_bytes = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _piece(self, piece: str) -> bytes:
        ids = self._known.get(piece)
        if ids is None:
            tokens = self._model.tokenize(piece if piece.isascii() else piece.translate(self._as_bytes))
            ids = self._known[piece] = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        return ids

    def _learn(self, unseen: list[str]) -> None:
        """Encode words piece by piece, or many in one call, with a marker word between each two."""
        whole = []
        for word in unseen:
            if self._divides and not self._is_odd(word):
                self._known[word] = b"".join([self._piece(p) for p in PIECES.findall(word.lower())])
            elif MARKER in word:
                self._known[word] = np.array(self._ids(word), dtype="<u4").tobytes()
            else:
                whole.append(word)
        marker = self._ids(MARKER)[0]
        for start in range(0, len(whole), 500):
            part = whole[start:start + 500]
            ids = np.array(self._ids(f" {MARKER} ".join(part)), dtype="<u4")
            ends = np.append(np.flatnonzero(ids == marker), len(ids)).tolist()
            raw, begin = ids.tobytes(), 0
            for word, end in zip(part, ends, strict=True):
                self._known[word] = raw[4 * begin:4 * end]
                begin = end + 1

    def encode(self, batch: list[str]) -> list[bytes]:
        if not self.drops_white_space:
            found = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            return [np.array(e.ids, dtype="<u4").tobytes() for e in found]
        held = pc.ascii_split_whitespace(pa.array(batch, pa.large_string()))
        words = held.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, distinct))
        unseen = [w for w, i in zip(distinct, ids) if i is None]
        if len(self._known) + len(unseen) > self._cached_words:
            self._known = {w: i for w, i in zip(distinct, ids) if i is not None}
        self._learn(unseen)
        ids = list(map(self._known.__getitem__, distinct))
        places, ends = words.indices.to_numpy().tolist(), held.offsets.to_numpy().tolist()
        return [b"".join(map(ids.__getitem__, places[start:end])) for start, end in pairwise(ends)]


def encoder(path: str, cached_words: int = CACHED_WORDS) -> TokenEncoder:
    """The process's encoder for a tokenizer file; Spark reuses its Python processes."""
    return process_cache(f"{path} {cached_words}", lambda: TokenEncoder(path, cached_words))


def default_tokenizer() -> str:
    """The tokenizer file that documents are encoded with unless another is named."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_in_parts(path: str, batch: Iterable[str], chars: int = 1_000_000, cached_words: int = CACHED_WORDS):
    """The ids of each text in order, encoding about so many characters at a time."""
    part, size = [], 0
    for text in batch:
        part.append(text)
        size += len(text)
        if size >= chars:
            yield from encoder(path, cached_words).encode(part)
            part, size = [], 0
    yield from encoder(path, cached_words).encode(part) if part else ()
