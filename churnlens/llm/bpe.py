"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

Every node of the tree holds the smallest ``rank * width + position`` below it,
so the root names the leftmost pair of the lowest rank. A merge changes three
leaves and their ancestors, which costs a logarithmic number of updates. The
trees of many words are the rows of one matrix, so NumPy advances all of them
by one merge at a time.

Defined results: a null or empty text gives no tokens, and no tokens decode to
the empty text. Repeated rows are encoded alike. Other columns are untouched.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

NONE = np.iinfo(np.int64).max
#: Words merged together, texts split into words together, and encoded words a worker remembers.
ROWS, TEXTS, REMEMBERED = 1 << 15, 256, 500_000
CHUNK = re.compile(r"[^\t-\r ]+")
#: The vocabulary's split pattern for lower-case printable ASCII, where letters and digits are plain ranges.
ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class Bpe:
    """The vocabulary of one tokenizer file and its encoder for single words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        self.vocab = vocab
        self.size = max(vocab.values()) + 1
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.rules = Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.strings = {i: s for s, i in [*vocab.items(), *self.special.items()]}
        self.known: dict[str, bytes] = {}

    def ranked(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, width: int) -> np.ndarray:
        """``rank * width + position`` of each pair, or NONE where the pair has no merge."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.order[at] * width + position, NONE)

    def merge(self, words: list[list[int]]) -> list[np.ndarray]:
        """Merge the symbols of each word until no adjacent pair has a rule."""
        longest = max(map(len, words))
        width = 1 << max(1, (longest - 1).bit_length())
        symbols = np.full((len(words), width + 1), -1, np.int64)
        for row, word in enumerate(words):
            symbols[row, : len(word)] = word
        places = np.arange(width)
        tree = np.full((len(words), 2 * width), NONE, np.int64)
        tree[:, width:] = self.ranked(symbols[:, :-1], symbols[:, 1:], places, width)
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (len(words), 1))
        before = np.tile(np.arange(-1, width), (len(words), 1))
        rows = np.flatnonzero(tree[:, 1] != NONE)
        while len(rows):
            rank, here = np.divmod(tree[rows, 1], width)
            gone = after[rows, here]
            following = after[rows, gone]
            ahead = before[rows, here]
            symbols[rows, here] = self.merged[rank]
            symbols[rows, gone] = -1
            after[rows, here] = following
            before[rows, following] = here
            previous = np.maximum(ahead, 0)
            tree[rows, width + gone] = NONE
            tree[rows, width + here] = self.ranked(symbols[rows, here], symbols[rows, following], here, width)
            joined = self.ranked(symbols[rows, previous], symbols[rows, here], previous, width)
            tree[rows, width + previous] = np.where(ahead >= 0, joined, tree[rows, width + previous])
            changed = np.stack([gone, here, previous]) + width
            while changed[0, 0] > 1:
                changed >>= 1
                tree[rows, changed] = np.minimum(tree[rows, 2 * changed], tree[rows, 2 * changed + 1])
            rows = rows[tree[rows, 1] != NONE]
        return [row[row >= 0] for row in symbols]

    def pieces(self, chunk: str) -> list[str | int]:
        """The words of a text without white space, in the vocabulary's byte alphabet, and ids of special tokens."""
        if chunk.isascii() and chunk.isprintable() and "<|" not in chunk:
            return ASCII_WORD.findall(chunk.lower())
        found: list[str | int] = []
        for part in self.special_pattern.split(chunk) if self.special_pattern else [chunk]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                found += [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(part))]
        return found

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks that are not remembered yet, words of like length together."""
        split = [(chunk, self.pieces(chunk)) for chunk in chunks]
        words = sorted({p for _, pieces in split for p in pieces if isinstance(p, str)}, key=len)
        encoded: dict[str | int, bytes] = {i: int(i).to_bytes(4, "little") for i in self.special.values()}
        start = 0
        while start < len(words):
            width = 1 << max(1, (len(words[start]) - 1).bit_length())
            stop = start + 1
            while stop < len(words) and len(words[stop]) <= width and stop - start < max(1, ROWS * 8 // width):
                stop += 1
            batch = words[start:stop]
            symbols = [[*map(self.vocab.__getitem__, w[:-1]), self.vocab[w[-1] + self.end]] for w in batch]
            encoded.update((w, ids.astype("<u4").tobytes()) for w, ids in zip(batch, self.merge(symbols), strict=True))
            start = stop
        self.known.update((chunk, b"".join(map(encoded.__getitem__, pieces))) for chunk, pieces in split)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
        split = [CHUNK.findall(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(list({c for chunks in split for c in chunks}.difference(self.known)))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings joined by a blank, as for a vocabulary file that names no decoder."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def vocabulary(path: str) -> Bpe:
    return Bpe(path)


def encode(df: DataFrame, text: str, path: str, ids: str = "token_ids", back: str | None = None) -> DataFrame:
    """``df`` with the packed token ids (binary, four bytes a token) of ``text`` under the tokenizer file at ``path``.

    With ``back``, a column of that name holds the text decoded from the ids again.
    """
    added = [StructField(ids, BinaryType()), *([StructField(back, StringType())] if back else [])]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                part = batch.slice(start, TEXTS)
                found = bpe.encode([t or "" for t in part.column(text).to_pylist()])
                columns = [*part.columns, pa.array(found, pa.binary()), *([pa.array(map(bpe.decode, found), pa.string())] if back else [])]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, *(f.name for f in added)])

    return df.mapInArrow(encoded, StructType([*df.schema.fields, *added]))


def token_count(ids: Column) -> Column:
    return F.shiftright(F.octet_length(ids).cast("long"), 2)


def default_vocabulary() -> str:
    """The lower-cased word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
