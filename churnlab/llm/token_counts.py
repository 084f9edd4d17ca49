"""Token counts of whole texts by a byte-level BPE vocabulary.

Pre-tokens that have not been counted before are merged together: their bytes
lie one after the other in one array, and in every round each pre-token joins
its own pair of lowest rank, wherever that pair occurs in it.  Pre-tokens
without a ranked pair are finished, and what is left of them is their count.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from churnlab.llm.pretokens import pretoken_starts
from churnlab.llm.word_ids import byte_letters

# Pre-tokens kept at most, about 150 MB; when they are full, collecting starts anew.
KNOWN_PIECES = 1_000_000
# Texts that are counted together in a task.
TEXTS = 512
NO_RANK = np.int32(2**31 - 1)


class TokenCounter:
    """Counts tokens by the ``tokenizers`` JSON file at ``path``.

    The file's special tokens are found in texts and count as one token each,
    as the library does by default."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        self.special = [token["content"] for token in content["added_tokens"]]
        self.bytes = np.array([ids[letter] for letter in byte_letters()], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        # The first mention of a pair is its rank.
        self.keys, self.ranks = np.unique(keys, return_index=True)
        self.joined = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.known: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK).astype(np.int32)

    def merged_sizes(self, pieces: Sequence[bytes]) -> np.ndarray:
        """Tokens of each of the non-empty ``pieces``."""
        sizes = np.array([len(piece) for piece in pieces], np.int64)
        result = np.zeros(len(pieces), np.int64)
        symbols = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.arange(len(pieces))
        owner = np.repeat(piece, sizes)
        rank = np.full(len(symbols), NO_RANK)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inside] = self._rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            counts = np.diff(np.append(first, len(owner)))
            lowest = np.minimum.reduceat(rank, first)
            done = lowest == NO_RANK
            result[owner[first[done]]] = counts[done]
            chosen = (rank == np.repeat(lowest, counts)) & (rank != NO_RANK)
            # In a run such as "aaa" the pairs overlap; every second one is joined.
            run = np.flatnonzero(chosen)
            step = np.r_[True, (np.diff(run) > 1)]
            place = np.arange(len(run))
            run = run[(place - np.maximum.accumulate(np.where(step, place, 0))) % 2 == 0]
            symbols[run] = self.joined[rank[run]]
            stay = np.repeat(~done, counts)
            stay[run + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[run] = True
            symbols, owner, rank, changed = symbols[stay], owner[stay], rank[stay], np.flatnonzero(changed[stay])
            again = np.unique(np.concatenate([changed, changed[changed > 0] - 1]))
            rank[again] = NO_RANK
            again = again[again + 1 < len(owner)]
            again = again[owner[again] == owner[again + 1]]
            rank[again] = self._rank(symbols[again], symbols[again + 1])
        return result

    def count(self, texts: Sequence[str | None]) -> list[int]:
        """Tokens of each text; a NULL text has none."""
        counts, parts, owners = [0] * len(texts), [], []
        for number, text in enumerate(texts):
            rest = [text or ""]
            for special in self.special:
                cut = [part.split(special) for part in rest]
                counts[number] += sum(len(c) - 1 for c in cut)
                rest = [part for c in cut for part in c]
            parts += rest
            owners += [number] * len(rest)
        whole = "".join(parts)
        ends = np.cumsum([len(part) for part in parts])
        cuts = pretoken_starts(whole, np.concatenate([[0], ends[:-1]]))
        bounds = [0, *np.searchsorted(cuts, ends).tolist()]
        at = [*cuts.tolist(), len(whole)]
        pieces = [whole[a:b] for a, b in zip(at, at[1:])]
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        if new := list(set(pieces).difference(self.known)):
            self.known.update(zip(new, self.merged_sizes([piece.encode("utf-8") for piece in new]).tolist()))
        sizes = list(map(self.known.__getitem__, pieces))
        for owner, a, b in zip(owners, bounds, bounds[1:]):
            counts[owner] += sum(sizes[a:b])
        return counts


_LOADED: dict[str, TokenCounter] = {}


def add_token_counts(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``n_tokens``, a same-named one replaced.

    A NULL or empty text has 0 tokens."""
    own = [c for c in docs.columns if c != "n_tokens"]
    schema = docs.select(*own).schema.add("n_tokens", LongType())
    names = schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _LOADED:
            _LOADED[tokenizer] = TokenCounter(tokenizer)
        counter = _LOADED[tokenizer]
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                counts = counter.count(part.column(own.index(text_col)).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counts, pa.int64())], names=names)

    return docs.select(*own).mapInArrow(run, schema)
