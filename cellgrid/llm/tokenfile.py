"""Token files: Arrow files of equal-length sequences with masks.

A file's rows are sequences: ``ids`` and ``mask`` are fixed-size lists, so row *i*
of a batch lies at a known place and is read from the mapped file without a
copy. ``mask`` is false on the padding of a file's last sequence. ``documents``
lists, in the sequence where they start, each document's id, place and size.
Files hold ascending document ids, and no document crosses files.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgrid.llm.files import new_file, open_file, written
from cellgrid.llm.tokens import encoded_documents

ROWS = 1024  # sequences in a batch


def _schema(length: int, ids: pa.DataType) -> pa.Schema:
    document = pa.struct([("doc_id", pa.int64()), ("at", pa.int32()), ("tokens", pa.int64())])
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length)),
                      ("documents", pa.list_(document))])


def _batch(schema: pa.Schema, ids: np.ndarray, docs: list[tuple], length: int) -> pa.RecordBatch:
    """The sequences of ``ids``, padded at the end; docs: (id, place in ids, size), ascending."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[:len(ids)] = ids
    at = np.array([d[1] for d in docs], np.int64)
    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(at, np.arange(rows + 1) * length), pa.int32()),
        pa.StructArray.from_arrays([pa.array([d[0] for d in docs], pa.int64()), pa.array(at % length, pa.int32()),
                                    pa.array([d[2] for d in docs], pa.int64())], names=["doc_id", "at", "tokens"]))
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
         pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(ids)), length),
         lists.cast(schema.field("documents").type)], schema=schema)


def write_token_files(df: DataFrame, folder: str, tokenizer: str, length: int = 2048, end_id: int = 2,
                      text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Writes the ids of all documents and returns the manifest, a row per file.

    Null texts count as empty (their only id is ``end_id``); documents with
    equal ids are ordered by a hash of their text, a null id comes first. An empty
    table has no files. Ids take 16 bits if the vocabulary allows it.
    """
    with open(tokenizer, encoding="utf-8") as f:
        body = f.read()
    vocabulary = max(json.loads(body)["model"]["vocab"].values(), default=0)
    kind = np.uint16 if max(vocabulary, end_id) < 1 << 16 else np.uint32
    schema = _schema(length, pa.from_numpy_dtype(kind))
    spec = df.sparkSession.sparkContext.broadcast(body)
    order = [F.col(doc_id), F.xxhash64(text)]
    ordered = df.select(doc_id, text).repartitionByRange(*order).sortWithinPartitions(*order)

    def write(batches):
        found = encoded_documents(batches, spec.value, end_id, text, doc_id)
        first = next(found, None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}.arrow"
        held, docs, n_docs, n_ids = np.zeros(0, kind), [], 0, 0
        with new_file(path) as out, pa.ipc.new_file(out, schema) as writer:
            def put(size):
                nonlocal held, docs
                inside = [d for d in docs if d[1] < size]
                writer.write_batch(_batch(schema, held[:size], inside, length))
                held, docs = held[size:], [(k, at - size, n) for k, at, n in docs[len(inside):]]

            while first is not None:
                keys, ids, sizes = first
                places = len(held) + np.cumsum(sizes) - sizes
                docs += zip(keys.to_pylist(), places.tolist(), sizes.tolist())
                held = np.concatenate([held, ids.astype(kind)])
                n_docs, n_ids = n_docs + len(sizes), n_ids + len(ids)
                while len(held) > ROWS * length:
                    put(ROWS * length)
                first = next(found, None)
            put(len(held))
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "documents": [n_docs], "tokens": [n_ids]},
                                         schema=pa.schema([("part", pa.int32()), ("path", pa.string()),
                                                           ("documents", pa.int64()), ("tokens", pa.int64())]))

    return written(ordered.mapInArrow(write, "part int, path string, documents long, tokens long"), "tokens")


def read_documents(manifest: DataFrame) -> DataFrame:
    """The documents of the files: ``doc_id``, ``start`` (ids before it in all files) and ``ids`` (32-bit, little-endian)."""
    def read(batches):
        for rows in batches:
            for path, before in zip(rows.column("path").to_pylist(), rows.column("before").to_pylist()):
                with open_file(path) as source:
                    reader = pa.ipc.open_file(source)
                    waiting, at = [], 0  # the document that goes on in the next batch, in parts

                    def flush(done):
                        keys, starts, data = zip(*done)
                        return pa.RecordBatch.from_arrays(
                            [pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(data, pa.binary())],
                            names=["doc_id", "start", "ids"])

                    open_doc = None
                    for b in range(reader.num_record_batches):
                        batch = reader.get_batch(b)
                        ids = batch.column("ids").flatten().to_numpy()
                        length = len(ids) // batch.num_rows
                        done = []
                        if open_doc:
                            key, start, left = open_doc
                            waiting.append(ids[:left].astype("<u4").tobytes())
                            left -= min(left, len(ids))
                            open_doc = (key, start, left) if left else None
                            if not left:
                                done.append((key, start, b"".join(waiting)))
                                waiting = []
                        lists = batch.column("documents")
                        row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
                        docs = lists.flatten()
                        places = row * length + docs.field("at").to_numpy()
                        for key, place, size in zip(docs.field("doc_id").to_pylist(), places.tolist(), docs.field("tokens").to_pylist()):
                            data = ids[place:place + size].astype("<u4").tobytes()
                            if place + size > len(ids):
                                open_doc, waiting = (key, before + at + place, place + size - len(ids)), [data]
                            else:
                                done.append((key, before + at + place, data))
                        at += len(ids)
                        for k in range(0, len(done), 2000):
                            yield flush(done[k:k + 2000])

    return manifest.select("path", "before").mapInArrow(read, "doc_id long, start long, ids binary")
