"""Pack documents into fixed-length token sequences, neighbours in meaning side by side.

Each document's token counts are projected to a few dimensions, and the point's place on
a Hilbert curve becomes its sort key. Spark range-sorts the documents by that key and every
partition lays its documents end to end, cut into sequences of full length. What remains
at a partition's end becomes sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm import words
from rillet.session import new_work_path

DIMENSIONS = 4
BITS = 10
PIECES = ("doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of integer points (rows) with ``bits`` bits a dimension.

    Skilling's transform: undo the excess rotations from the highest bit down, Gray-encode,
    then interleave the bits.
    """
    x = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            inverted = (x[i] & q) != 0
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(inverted, x[0] ^ (q - 1), x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for v in x:
            key = key << 1 | ((v ^ turn) >> b & 1)
    return key


def curve_keys(ids: np.ndarray, offsets: np.ndarray, vocabulary: int, seed: int = 7) -> np.ndarray:
    """Hilbert key of each text from its token ids; every text holds at least one id."""
    axes = np.random.default_rng(seed).standard_normal((vocabulary, DIMENSIONS), dtype=np.float32)
    mean = np.add.reduceat(axes[ids], offsets[:-1], axis=0) / np.diff(offsets)[:, None]
    top = (1 << BITS) - 1
    return hilbert_key(np.clip((mean + 0.5) * top, 0, top).astype(np.int64))


def tokenised(docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Per document: doc_id, its curve key, and its ids with ``end_id`` last (16-bit where they fit)."""

    def run(batches):
        tokenizer = words.WordTokenizer.shared(tokenizer_json)
        kind = np.uint16 if max(tokenizer.size, end_id + 1) <= 1 << 16 else np.uint32
        for batch in words.slices(batches, "text"):
            ids, offsets = tokenizer.encode(words.texts_of(batch, "text"), end_id)
            keys = curve_keys(ids, offsets, max(tokenizer.size, end_id + 1))
            raw = pa.py_buffer(ids.astype(kind))
            ends = pa.py_buffer((offsets * kind().itemsize).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys),
                 pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, ends, raw]),
                 pa.array(np.full(batch.num_rows, kind().itemsize, np.int32))],
                names=["doc_id", "curve", "ids", "width"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id bigint, curve bigint, ids binary, width int"))


def powers_of_two(n: int) -> list[int]:
    """The powers of two that add up to ``n``, largest first."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


def _pack(batches, length: int):
    """Cut one partition's documents into pieces; what does not fill a sequence waits for more."""
    sequence = TaskContext.get().partitionId() << 40
    waiting: list[tuple] = []  # (doc_id, start, ids, doc_tokens) of the sequence being filled
    filled = 0

    def emit(pieces, number):
        at = 0
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids), ids.astype("<u4").tobytes(), total, number, at
            at += len(ids)

    def batch_of(rows):
        names = ("doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset")
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    for batch in words.slices(batches, "ids"):
        out: list[tuple] = []
        for doc, raw, width in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids", "width"))):
            ids = np.frombuffer(raw, np.uint16 if width == 2 else np.uint32)
            start = 0
            while start < len(ids):
                part = ids[start:start + length - filled]
                waiting.append((doc, start, part, len(ids)))
                start += len(part)
                filled += len(part)
                if filled == length:
                    out += emit(waiting, sequence)
                    sequence, waiting, filled = sequence + 1, [], 0
        if out:
            yield batch_of(out)
    out = []
    for size in powers_of_two(filled):
        pieces = []
        while size:
            doc, start, ids, total = waiting.pop(0)
            pieces.append((doc, start, ids[:size], total))
            if len(ids) > size:
                waiting.insert(0, (doc, start + size, ids[size:], total))
            size -= len(pieces[-1][2])
        out += emit(pieces, sequence)
        sequence += 1
    if out:
        yield batch_of(out)


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents laid into sequences of ``length`` tokens (a power of two).

    Returns doc_id, start (the document's tokens before the piece), length, token_ids
    (little-endian unsigned 32-bit), doc_tokens (with the closing ``end_id``), sequence_id
    and offset (the piece's place in its sequence). Each token lies in exactly one piece.

    Null and empty texts are the closing token alone. Repeated rows are packed once each.
    Copies share a key but still spread over partitions, as the id breaks ties. A null id
    stays null. An empty table gives no pieces.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "tokenised")
    # The range sort reads its input twice, once to sample keys, so the ids are kept.
    tokenised(docs, tokenizer_json, end_id, id_col, text_col).write.option("compression", "zstd").parquet(path)
    ordered = spark.read.parquet(path).repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    return ordered.mapInArrow(lambda batches: _pack(batches, length), PIECES)
