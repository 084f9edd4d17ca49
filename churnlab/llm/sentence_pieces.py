"""SentencePiece encoding and decoding of whole texts by distinct chunks.

The library writes every space as a marker, and puts one before a text.  In
vocabularies whose pieces hold markers only at their start, no piece spans the
end of a word.  A text then falls into chunks, each a run of markers and the
word after it, and its ids are those of its chunks one after another.

Words repeat, so the distinct chunks of many texts make a small table.  The
library segments each of them once, and the ids of the texts are looked up by
the position of their chunks, all at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType

from churnlab.llm.grouped import text_slices

MARKER = "▁"
CHUNK = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
# Once a task has this many chunks, about 150 MB, it starts a new table.
KNOWN_CHUNKS = 1_000_000


class ChunkTable(dict):
    """Numbers the distinct chunks in the order in which they are first met."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []
        # Where the ids of every numbered chunk begin in ``ids``, and where the last ones end.
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.int32)

    def __missing__(self, chunk: str) -> int:
        number = self[chunk] = len(self)
        self.new.append(chunk)
        return number

    def add(self, ids: Sequence[list[int]]) -> None:
        """Append the ids of the new chunks."""
        ends = self.bounds[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        self.bounds = np.append(self.bounds, ends)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.int32))
        self.new = []


class PieceModel:
    """A SentencePiece model file and the chunks it has segmented so far."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        pieces = map(self.library.id_to_piece, range(self.library.vocab_size()))
        crossing = any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        if crossing or self.library.normalize("a  b ") != f"{MARKER}a{MARKER * 2}b{MARKER}":
            raise ValueError("pieces of this model can reach over the end of a word")
        self.marker = [self.library.piece_to_id(MARKER)]
        self.table = ChunkTable()

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text ends."""
        if len(self.table) > KNOWN_CHUNKS:
            self.table = ChunkTable()
        table = self.table
        chunks = [CHUNK.findall(" " + text) if text else [] for text in texts]
        last = np.cumsum([len(own) for own in chunks])
        numbers = np.fromiter(map(table.__getitem__, chain.from_iterable(chunks)), np.int64, last[-1])
        # The library adds the first marker itself, but not before an empty text.
        found = self.library.encode([chunk[1:] for chunk in table.new], num_threads=1)
        table.add([ids or self.marker for ids in found])
        starts = table.bounds[numbers]
        lengths = table.bounds[numbers + 1] - starts
        ends = np.cumsum(lengths)
        # An id stands in the table where its chunk begins, plus its place in the chunk.
        places = np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())
        return table.ids[places], np.append(0, ends)[last]


_LOADED: dict[str, PieceModel] = {}


def piece_model(path: str) -> PieceModel:
    """The model of this Python worker, loaded once."""
    if path not in _LOADED:
        _LOADED[path] = PieceModel(path)
    return _LOADED[path]


def encode_pieces(docs: DataFrame, model: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` in place of the text, as the library gives
    them without begin and end ids.

    A NULL or empty text has no tokens.  Other columns are carried along,
    apart from one named ``token_ids``.  Repeated rows stay, and an empty
    table gives an empty result."""
    own = [c for c in docs.columns if c not in (text_col, "token_ids")]
    schema = docs.select(*own).schema.add("token_ids", ArrayType(IntegerType()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, len(own)):
            ids, ends = piece_model(model).encode(part.column(len(own)).to_pylist())
            bounds = pa.array(np.append(0, ends), pa.int32())
            lists = pa.ListArray.from_arrays(bounds, pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*part.columns[: len(own)], lists], names=schema.names)

    return docs.select(*own, text_col).mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the column ``decoded``, the text of its ``token_ids``.

    NULL ids give an empty text."""
    own = [c for c in encoded.columns if c not in ("decoded", "token_ids")]
    schema = encoded.select(*own, "token_ids").schema.add("decoded", StringType())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_model(model).library
        for part in text_slices(batches, len(own)):
            lists = part.column(len(own))
            ids = lists.flatten().to_numpy().tolist()
            ends = np.cumsum(lists.value_lengths().fill_null(0)).tolist()
            texts = [library.decode(ids[a:b]) if b > a else "" for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(*own, "token_ids").mapInArrow(run, schema)
