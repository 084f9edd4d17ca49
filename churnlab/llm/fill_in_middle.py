"""Fill-in-the-middle texts, assembled from pieces.

A document is cut at word ends into prefix, middle and suffix, and the middle
is moved to the end, with a marker before each part.  A model trained on such
texts learns to write what belongs between two given parts.

Texts travel as pieces of bounded size, keyed by document and place in the
output.  The pieces of a document leave the task that cuts it one after the
other, so they can be written, or fed to a running digest, where they are: no
text is shuffled.  The original comes back in the same way: a marker tells which
part follows, and the pieces of a document are put in the order of its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnlab.llm.grouped import batches_of, text_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
# Where each part stands in the original.
PLACES = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
# Percent of the texts that are changed, and percent of these that begin with the suffix.
CHANGED, SUFFIX_FIRST = 50, 80
PIECE_BYTES = 1 << 16
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Columns of a piece after the document's id.
PIECE = "row_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, position bigint, piece binary"


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four draws below 2**32 from a digest of the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"h{i + 1}") for i in range(4)]


def unit_ends(text: np.ndarray) -> np.ndarray:
    """Where the units of a UTF-8 text end: a word with the white space before
    it is a unit, and so is white space at the end of the text."""
    white = WHITE[text]
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    return np.append(ends, len(text)) if len(text) else ends


def characters(text: np.ndarray) -> int:
    """Code points in a stretch of UTF-8: all bytes that continue none."""
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def _parts(text: np.ndarray, draws: list[int], marked: bool) -> tuple[tuple, list[tuple[bytes, np.ndarray]]]:
    """Units, form and part sizes of a text, and its parts in output order."""
    ends = unit_ends(text)
    n = len(ends)
    if not n or marked or draws[2] % 100 >= CHANGED:
        return (n, "plain", None, None), [(b"", text)]
    form = "spm" if draws[3] % 100 < SUFFIX_FIRST else "psm"
    first, second = (int(ends[cut - 1]) if cut else 0 for cut in sorted(h % (n + 1) for h in draws[:2]))
    own = {PREFIX: text[:first], MIDDLE: text[first:second], SUFFIX: text[second:]}
    sizes = characters(own[PREFIX]), characters(own[MIDDLE])
    return (n, form, *sizes), [(marker, own[marker]) for marker in ORDERS[form]]


def middle_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42) -> DataFrame:
    """The changed texts as pieces in order: within a partition, the pieces of a
    document follow each other by ``position``, and joined they are its new
    text in UTF-8.

    A piece also has the document's id, its number ``n`` of units, its ``form``
    (``psm``, ``spm``, or ``plain`` where the text stays as it is) and the
    characters of prefix and middle (NULL if plain).  Texts that are NULL,
    empty or hold a marker stay plain; an empty text is one empty piece.  Rows
    that repeat an id are changed each on its own, told apart by ``row_id``.
    ``docs`` must be a stored table, so that a repeated task numbers its rows
    alike.  Other columns are left out.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col),
        F.monotonically_increasing_id().alias("row_id"),
        F.array(*_draws(id_col, seed)).alias("draws"),
        text.rlike("<[PSM]>").alias("marked"),
        text.cast("binary").alias("text"),
    )
    schema = StructType([rows.schema[0], *StructType.fromDDL(PIECE)])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in text_slices(batches, 4):
            for doc, row_id, draws, marked, text in zip(*(c.to_pylist() for c in batch.columns)):
                facts, parts = _parts(np.frombuffer(text, np.uint8), draws, marked)
                position = 0
                for marker, part in parts:
                    for at in range(0, max(1, len(part)), PIECE_BYTES):
                        piece = part[at : at + PIECE_BYTES].tobytes()
                        yield doc, row_id, *facts, position, piece if at else marker + piece
                        position += 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(cut(batches), to_arrow_schema(schema), -1)

    return rows.mapInArrow(run, schema)


def original_pieces(pieces: DataFrame) -> DataFrame:
    """The original texts as pieces in order, from the result of
    :func:`middle_pieces` alone.

    The last piece of every document is empty and has the digest of the changed
    text in ``output_sha256``.  A task holds the pieces of one document at a time."""
    schema = StructType([*pieces.schema, *StructType.fromDDL("output_sha256 string")])

    def restore(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        last: list | None = None
        held: list[tuple[int, bytes]] = []

        def original() -> Iterator[tuple]:
            for position, piece in sorted(held, key=itemgetter(0)):
                yield *last, position, piece, None
            yield *last, len(PLACES) << 60, b"", digest.hexdigest()

        for batch in text_slices(batches, 7):
            for *facts, position, piece in zip(*(c.to_pylist() for c in batch.columns)):
                if last != facts:
                    if last:
                        yield from original()
                    last, held, digest, place = facts, [], hashlib.sha256(), 0
                digest.update(piece)
                # A text that holds markers of its own is plain.
                if facts[3] != "plain" and piece[:3] in PLACES:
                    place, piece = PLACES[piece[:3]], piece[3:]
                held.append(((place << 60) + position, piece))
        if last:
            yield from original()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(restore(batches), to_arrow_schema(schema), -2)

    return pieces.mapInArrow(run, schema)


def round_trip_digests(pieces: DataFrame) -> DataFrame:
    """One row per document of :func:`middle_pieces`: its facts, the digest of
    its changed text, and that of the original rebuilt from it."""
    kept = [f for f in pieces.schema if f.name not in ("row_id", "position", "piece")]
    schema = StructType([*kept, *StructType.fromDDL("output_sha256 string, restored_sha256 string")])

    def close(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for batch in text_slices(batches, 7):
            for doc, _, *facts, _, piece, changed in zip(*(c.to_pylist() for c in batch.columns)):
                digest.update(piece)
                if changed:
                    yield doc, *facts, changed, digest.hexdigest()
                    digest = hashlib.sha256()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(close(batches), to_arrow_schema(schema), -1)

    return original_pieces(pieces).mapInArrow(run, schema)
