"""Pack token sequences of fixed length with little padding.

Documents are cut into pieces of at most the sequence length.  The pieces
are dealt at random into groups of bounded size, and each group is packed on
its own by first-fit decreasing: the longest piece first, each into the
first sequence with room for it.  A group is a fair sample of all pieces, so
long and short ones meet in every group, and its last sequences are the only
ones left with much room.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from churnlab.llm.grouped import consecutive_groups
from churnlab.llm.word_ids import word_tokenizer
from churnlab.session import materialize

SEQUENCE = 4096
# Pieces that are packed together, on average.
GROUP = 8192
# Texts that are tokenized together in a task.
TEXTS = 512


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = SEQUENCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of ``length`` tokens and
    one shorter rest.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit
    integers).  Every document ends with ``end_id``; a NULL or empty text has
    that token alone.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer).encode
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, length):
                        piece = ids[4 * start : 4 * (start + length)]
                        rows.append((doc, start, len(piece) // 4, total, piece))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "doc_tokens", "ids"])

    texts = docs.select(F.col(id_col).cast("bigint"), text_col)
    return texts.mapInArrow(run, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary")


def first_fit(lengths: list[int], room: int) -> list[int]:
    """The first sequence with room for each of ``lengths``, in turn.

    The sequences are the leaves of a tournament tree in which every node
    holds the most room below it, so the first one that fits is found, and
    its room updated, in as many steps as the tree is high."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    tree = [room] * (2 * leaves)
    chosen = []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] < length:
                node += 1
        chosen.append(node - leaves)
        tree[node] -= length
        while node > 1:
            node //= 2
            most = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == most:
                break
            tree[node] = most
    return chosen


def pack(pieces: DataFrame, capacity: int = SEQUENCE, group: int = GROUP, seed: int = 11) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each piece
    in its sequence of at most ``capacity`` tokens.

    Only the column ``length`` (1 to ``capacity``) is read; all others are
    carried along, apart from any named like the two new ones.  The pieces of
    a sequence fill it from offset 0 without gaps.  Equal pieces are packed
    one by one.  An empty table gives an empty result.
    """
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Stored first: the random groups must not change when a task is repeated.
    stored = materialize(pieces.select(*own), "pieces")
    groups = max(1, math.ceil(stored.count() / group))
    dealt = stored.withColumn("__group", F.floor(F.rand(seed) * groups).cast("bigint"))
    schema = stored.schema.add("sequence_id", LongType()).add("offset", LongType())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in consecutive_groups(batches, "__group"):
            lengths = table["length"].to_numpy()
            order = np.argsort(-lengths, kind="stable")
            sizes = lengths[order]
            sequence = np.array(first_fit(sizes.tolist(), capacity), np.int64)
            # Within a sequence the pieces follow each other in packing order.
            by_sequence = np.argsort(sequence, kind="stable")
            before = np.cumsum(sizes[by_sequence]) - sizes[by_sequence]
            first = np.r_[True, np.diff(sequence[by_sequence]) > 0]
            start = np.maximum.accumulate(np.where(first, before, 0))
            table = table.take(pa.array(order[by_sequence]))
            ids = (table["__group"].to_numpy() << 32) + sequence[by_sequence]
            packed = table.select(own).append_column("sequence_id", pa.array(ids))
            yield from packed.append_column("offset", pa.array(before - start)).to_batches()

    return dealt.repartition("__group").sortWithinPartitions("__group").mapInArrow(run, schema)
