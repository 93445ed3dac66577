"""Packing documents into sequences of equal length and near-equal attention cost.

A piece of ``n`` tokens costs ``n`` for the layers that see tokens singly and
``n * n / balance`` for attention within the piece. Documents longer than a
sequence fill whole sequences first. The rests are assigned in descending order,
each to the cheapest sequence with room for it; a rest that fits nowhere is cut
over the cheapest ones with room. The sequences of a block hold exactly the
block's tokens: the part that would leave the last one short gets sequences of
power-of-two lengths, so nothing is padded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cellgrid.llm.tokens import encoded_documents

BLOCK_TOKENS = 2_000_000  # tokens packed together; bounds a task's memory
FIELDS = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def assign(sizes: np.ndarray, length: int, balance: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, size, sequence, offset)`` of documents with ``sizes`` tokens (all above 0)."""
    pieces, sequence = [], 0
    for doc in np.flatnonzero(sizes >= length):
        for start in range(0, int(sizes[doc]) - length + 1, length):
            pieces.append((int(doc), start, length, sequence, 0))
            sequence += 1
    rest = sizes % length
    total = int(rest.sum())
    room = np.array([length] * (total // length) + [1 << b for b in range(length.bit_length(), -1, -1)
                                                    if (total % length) >> b & 1], np.int64)
    offset, cost = np.zeros(len(room), np.int64), np.zeros(len(room))
    for doc in np.argsort(-rest, kind="stable")[:np.count_nonzero(rest)]:
        left = int(rest[doc])
        while left:
            fits = room >= left
            best = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            size = min(left, int(room[best]))
            pieces.append((int(doc), int(sizes[doc]) - left, size, sequence + best, int(offset[best])))
            room[best] -= size
            offset[best] += size
            cost[best] += size + size * size / balance
            left -= size
    return pieces


def pack_documents(df: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                   balance: float = 2048.0, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per piece: its document, place there, sequence, place there, and ids (little-endian 32-bit).

    ``tokenizer`` is a path the caller can read. ``end_id`` closes every document, so an empty
    or null text has one token. Each row of ``df`` counts as a document,
    repeated ids included. Each task packs its own documents, with no shuffle.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = df.sparkSession.sparkContext.broadcast(f.read())
    chosen = df.select(doc_id, text)
    kind = chosen.schema[doc_id].dataType.simpleString()

    def pack(batches):
        first = TaskContext.get().partitionId() << 40

        def block(held):
            nonlocal first
            keys = pa.concat_arrays([k for k, _, _ in held])
            ids, sizes = np.concatenate([i for _, i, _ in held]), np.concatenate([s for _, _, s in held])
            begins = np.cumsum(sizes) - sizes
            pieces = assign(sizes, length, balance)
            doc, start, size, sequence, offset = np.array(pieces, np.int64).T
            data = ids.astype("<u4").tobytes()
            at = (begins[doc] + start) * 4
            for k in range(0, len(doc), 4000):
                part = slice(k, k + 4000)
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(doc[part])), pa.array(start[part]), pa.array(size[part]),
                     pa.array(sizes[doc[part]]), pa.array(first + sequence[part]), pa.array(offset[part]),
                     pa.array([data[a:a + 4 * n] for a, n in zip(at[part], size[part])], pa.binary())],
                    names=[doc_id, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            first += int(sequence.max()) + 1

        held, tokens = [], 0
        for found in encoded_documents(batches, spec.value, end_id, text, doc_id):
            held.append(found)
            tokens += len(found[1])
            if tokens >= BLOCK_TOKENS:
                yield from block(held)
                held, tokens = [], 0
        if tokens:
            yield from block(held)

    return chosen.mapInArrow(pack, f"`{doc_id}` {kind}, {FIELDS}")
