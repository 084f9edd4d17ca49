"""Byte-level BPE encoding and decoding of whole texts.

Pre-tokens come from :mod:`churnlab.llm.pretokens`.  Each distinct one is
merged once, lowest rank first, and kept.  The encoder also keeps the byte
offset of every token.  With the offsets the decoder puts all tokens of a
batch in their places at once, and any stretch of tokens can be traced back
to its bytes.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from churnlab.llm.pretokens import pretoken_starts

# Pre-tokens kept at most, about 250 MB; when they are full, collecting starts anew.
KNOWN_PIECES = 1_000_000
# Texts that are encoded together in a task.
TEXTS = 256


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: the adjacent pair with the lowest rank is
    joined, the leftmost first, until no pair has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    waiting = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := piece[i : i + 2]) in ranks]
    heapq.heapify(waiting)
    while waiting:
        _, start, stop = heapq.heappop(waiting)
        middle = end[start]
        # Parts that were joined since have other ends; joined ones end at 0.
        if not middle or middle == n or end[middle] != stop:
            continue
        end[start], end[middle] = stop, 0
        if stop < n:
            before[stop] = start
            if (pair := piece[start : end[stop]]) in ranks:
                heapq.heappush(waiting, (ranks[pair], start, end[stop]))
        if start and (pair := piece[before[start] : stop]) in ranks:
            heapq.heappush(waiting, (ranks[pair], before[start], stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class ByteBpe:
    """Vocabulary of a rank file: one base64 token and its rank per line."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        size = max(self.ranks.values()) + 1
        self.lengths = np.zeros(size, np.int64)
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
            self.lengths[rank] = len(token)
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        texts = [text or "" for text in texts]
        whole = "".join(texts)
        ends = np.cumsum([len(text) for text in texts])
        cuts = pretoken_starts(whole, np.concatenate([[0], ends[:-1]]))
        bounds = [0, *np.searchsorted(cuts, ends).tolist()]
        at = [*cuts.tolist(), len(whole)]
        pieces = [whole[a:b] for a, b in zip(at, at[1:])]
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        known = self.known
        for piece in set(pieces).difference(known):
            known[piece] = array("i", merge(piece.encode("utf-8"), self.ranks)).tobytes()
        ids = list(map(known.__getitem__, pieces))
        return [b"".join(ids[a:b]) for a, b in zip(bounds, bounds[1:])]

    def offsets(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Byte offset of every token in its text; ``starts`` are the places
        in ``ids`` at which texts begin."""
        ends = np.cumsum(self.lengths[ids])
        offsets = np.concatenate([[0], ends])
        return offsets[:-1] - np.repeat(offsets[starts], np.diff(np.append(starts, len(ids))))

    def decode(self, ids: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts, one after the other, and where each ends."""
        lengths = self.lengths[ids]
        sizes = np.append(starts, len(ids))
        filled = np.diff(sizes) > 0
        last = sizes[1:][filled] - 1
        totals = np.zeros(len(starts), np.int64)
        totals[filled] = offsets[last] + lengths[last]
        ends = np.cumsum(totals)
        place = offsets + np.repeat(ends - totals, np.diff(sizes))
        source = np.repeat(self.first[ids] - place, lengths) + np.arange(int(lengths.sum()))
        return self.letters[source], ends


_LOADED: dict[str, ByteBpe] = {}


def byte_bpe(path: str) -> ByteBpe:
    """The vocabulary of this Python worker, loaded once."""
    if path not in _LOADED:
        _LOADED[path] = ByteBpe(path)
    return _LOADED[path]


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` in place of the text, and ``token_offsets``,
    the byte offset of each token in the UTF-8 text.

    Special tokens in a text are ordinary text.  A NULL or empty text has no
    tokens.  Other columns are carried along, apart from any named like the
    two new ones."""
    own = [c for c in docs.columns if c not in (text_col, "token_ids", "token_offsets")]
    ints = ArrayType(IntegerType())
    schema = docs.select(*own).schema.add("token_ids", ints).add("token_offsets", ints)
    names = schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                encoded = bpe.encode(part.column(len(own)).to_pylist())
                ids = np.frombuffer(b"".join(encoded), np.int32)
                ends = np.cumsum([0, *(len(e) // 4 for e in encoded)])
                offsets = bpe.offsets(ids, ends[:-1]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in (ids, offsets)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(own)], *lists], names=names)

    return docs.select(*own, text_col).mapInArrow(run, schema)


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with the column ``decoded``, the bytes of its tokens.

    NULL ids give empty bytes."""
    own = [c for c in encoded.columns if c != "decoded"]
    schema = encoded.select(*own).schema.add("decoded", BinaryType())
    names = schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                ids, offsets = part.column(own.index("token_ids")), part.column(own.index("token_offsets"))
                counts = np.array([len(x) if x.is_valid else 0 for x in ids], np.int64)
                letters, ends = bpe.decode(
                    ids.flatten().to_numpy(), offsets.flatten().to_numpy().astype(np.int64), np.cumsum(counts) - counts
                )
                bounds = pa.py_buffer(np.append(0, ends).astype(np.int32))
                decoded = pa.Array.from_buffers(pa.binary(), len(ends), [None, bounds, pa.py_buffer(letters)])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=names)

    return encoded.select(*own).mapInArrow(run, schema)
