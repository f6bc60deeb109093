"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of any prefix of a word ends with exactly one token, and that token
is found without merging anything: it is the token that ends there and can stand
behind the last token of the prefix before it.  A suffix automaton of the whole
vocabulary tells which tokens end at each byte.  Two tokens can stand side by
side if no merge across their border comes before the merges that formed them.
Following the last tokens back from the end of the word gives its ids, the same
as merging pairs in order, in time that grows with the word's length only.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import read_table, texts

# Words of byte-level vocabularies: contractions, letters, digits, other signs, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 500_000
LONGEST_REMEMBERED = 40
_SHIFT = 17


def byte_letters() -> dict[str, int]:
    """The letters by which vocabulary files write bytes: printable Latin-1 stands for itself, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class SuffixAutomaton:
    """Recognises every part of the words given to it.

    step maps state << 8 | byte to the next state, link is the state of the longest
    shorter ending, size the length of a state's longest part.
    """

    def __init__(self, held: list[bytes]):
        self.link, self.size = [-1], [0]
        moves: list[dict[int, int]] = [{}]
        for word in held:
            state = 0
            for byte in word:
                state = self._extend(moves, state, byte)
        self.step = {state << 8 | byte: target for state, own in enumerate(moves) for byte, target in own.items()}

    def _extend(self, moves: list[dict[int, int]], last: int, byte: int) -> int:
        known = moves[last].get(byte)
        if known is not None:
            return known if self.size[known] == self.size[last] + 1 else self._split(moves, last, byte, known)
        new = len(moves)
        moves.append({})
        self.size.append(self.size[last] + 1)
        self.link.append(0)
        while last >= 0 and byte not in moves[last]:
            moves[last][byte] = new
            last = self.link[last]
        if last >= 0:
            target = moves[last][byte]
            if self.size[target] != self.size[last] + 1:
                target = self._split(moves, last, byte, target)
            self.link[new] = target
        return new

    def _split(self, moves: list[dict[int, int]], last: int, byte: int, target: int) -> int:
        """A state of its own for the shorter parts of target, which now occur elsewhere too."""
        copy = len(moves)
        moves.append(dict(moves[target]))
        self.size.append(self.size[last] + 1)
        self.link.append(self.link[target])
        self.link[target] = copy
        while last >= 0 and moves[last].get(byte) == target:
            moves[last][byte] = copy
            last = self.link[last]
        return copy


class WordIds(dict):
    """Word -> ids, found when first asked for; forgets all when it is full, and never holds very long words."""

    def __init__(self, encode_word: Callable[[bytes], list[int]]):
        super().__init__()
        self.encode_word = encode_word

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_word(word.encode())
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class BytePairs:
    """Encodes and decodes as a byte-level vocabulary file says."""

    def __init__(self, definition: str):
        found = json.loads(definition)
        model, split = found["model"], found["pre_tokenizer"] or {}
        added = found["added_tokens"]
        usual = (model["type"] == "BPE" and not found["normalizer"] and split.get("type") == "ByteLevel"
                 and split.get("use_regex", True) and not split.get("add_prefix_space")
                 and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix",
                                                    "ignore_merges"))
                 and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip")))
        if not usual:
            raise ValueError("not a plain byte-level vocabulary")
        if len(model["vocab"]) + len(added) > 1 << _SHIFT:
            raise ValueError("too many tokens")
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in added}
        ids = {bytes(map(letters.__getitem__, word)): i for word, i in model["vocab"].items() if word not in self.special}
        self.bytes_of = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for word, i in [*ids.items(), *((word.encode(), i) for word, i in self.special.items())]:
            self.bytes_of[i] = word
        self.length = list(map(len, self.bytes_of))
        # merges[pair] is the merge's place; parts and born tell how and when a token came to be.
        self.merges, self.parts, self.born = {}, {}, dict.fromkeys(ids.values(), -1)
        for place, pair in enumerate(model["merges"]):
            left, right = (bytes(map(letters.__getitem__, w)) for w in (pair if isinstance(pair, list) else pair.split(" ")))
            self.merges[ids[left] << _SHIFT | ids[right]] = place
            if ids[left + right] not in self.parts:
                self.parts[ids[left + right]] = ids[left], ids[right]
                self.born[ids[left + right]] = place
        automaton = SuffixAutomaton(list(ids))
        self.step, self.link, self.size = automaton.step, automaton.link, automaton.size
        state_of = {}
        for word, i in ids.items():
            state = 0
            for byte in word:
                state = self.step[state << 8 | byte]
            state_of[state] = i
        # ending[state]: the longest token that the state's parts end with; shorter[token]: the next one.
        self.ending = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.size.__getitem__):
            self.ending[state] = state_of.get(state, self.ending[self.link[state]])
        self.shorter = [-1] * len(self.bytes_of)
        for state, i in state_of.items():
            self.shorter[i] = self.ending[self.link[state]]
        self._forget()

    def _forget(self) -> None:
        self._compiled = None
        self._words = WordIds(self.encode_word)
        self._pairs: dict[int, bool] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_compiled", "_words", "_pairs")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side.

        Undoes the later merge at the border again and again; the tokens would have
        joined if the two pieces now at the border merge before the merge undone last.
        """
        undone = len(self.merges)
        while True:
            if self.merges.get(left << _SHIFT | right, undone) < undone:
                return False
            if self.born[left] > self.born[right]:
                undone, left = self.born[left], self.parts[left][1]
            elif self.born[right] >= 0:
                # Of equal merges the left one comes first, hence the border's before this one.
                undone, right = self.born[right] + 1, self.parts[right][0]
            else:
                return True

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word: the last token of every prefix, followed back from the end."""
        step, link, size, pairs, length = self.step, self.link, self.size, self._pairs, self.length
        ending, shorter = self.ending, self.shorter
        last, state, matched = [-1], 0, 0
        for end, byte in enumerate(word, start=1):
            target = step.get(state << 8 | byte)
            while target is None:
                state = link[state]
                matched = size[state]
                target = step.get(state << 8 | byte)
            state = target
            matched += 1
            token = ending[state if matched == size[state] else link[state]]
            before = last[end - length[token]]
            while before >= 0:
                pair = before << _SHIFT | token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= REMEMBERED_PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = self.compatible(before, token)
                if fits:
                    break
                token = shorter[token]
                before = last[end - length[token]]
            last.append(token)
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= length[last[end]]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian unsigned 32-bit integers; special tokens in the text count as such."""
        if self._compiled is None:
            special = "|".join(regex.escape(w) for w in sorted(self.special, key=len, reverse=True))
            self._compiled = regex.compile(WORDS), regex.compile(f"({special})") if special else None
        words, special = self._compiled
        out = []
        for k, part in enumerate(special.split(text) if special else [text]):
            if k % 2:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            out += map(self._words.__getitem__, words.findall(part))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def vocabulary(spark, path: str):
    """Broadcast vocabulary of a file that the driver can read; its size does not depend on the data."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(BytePairs(file.read()))


def tokenized(column: str, shared) -> Column:
    """Struct of the whole texts' ids, as binary, and the text decoded from them; null counts as the empty text.

    Both come from one Python process, which holds the vocabulary once.
    """

    @F.pandas_udf("ids binary, decoded string")
    def run(held: pd.Series) -> pd.DataFrame:
        ids = [shared.value.encode(t) for t in texts(held)]
        return pd.DataFrame({"ids": ids, "decoded": list(map(shared.value.decode, ids))}, dtype=object)

    return run(column)


def token_digests(documents: DataFrame, path: str) -> DataFrame:
    """Encode every whole text of documents (doc_id, text), decode it again, and digest both.

    Returns one row per input row: doc_id, n_tokens, ids_sha256 (of the ids as
    little-endian unsigned 32-bit integers) and decoded_sha256 (of the decoded text in
    UTF-8).  Null texts count as empty.  path names a byte-level vocabulary file.
    """
    shared = vocabulary(documents.sparkSession, path)
    return documents.select("doc_id", tokenized("text", shared).alias("found")).select("doc_id", "found.*").select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def document_tokens(spark, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, by the byte-level vocabulary in TOKENIZER_DIR."""
    return token_digests(read_table(spark, data_dir, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
