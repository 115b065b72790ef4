"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

A random hash family can miss a close pair. Here each table keeps the fingerprint bits that
one mask selects, and the masks come from a linear code: bit i has a random label of r + 1
bits, and mask v drops the bits whose label has an even inner product with v. For any r
differing bits some non-zero v is orthogonal to all of their labels, so for r = 4 every pair
within radius agrees in at least one of 31 tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm import words
from rillet.llm.components import components

BITS = 64
TILE_CELLS = 1 << 21


def covering_masks(radius: int, seed: int = 11) -> np.ndarray:
    """2^(radius + 1) - 1 masks such that any ``radius`` bits are all dropped by one of them."""
    labels = np.random.default_rng(seed).integers(1, 1 << (radius + 1), BITS)
    odd = lambda x: np.array([int(v).bit_count() & 1 for v in x], bool)
    one = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
    return np.array([one[odd(labels & v)].sum(dtype=np.uint64) for v in range(1, 1 << (radius + 1))], np.uint64)


def text_fingerprint_bits(text: str, size: int) -> tuple[np.ndarray, int]:
    """How many of the text's shingle hashes set each of the 64 bits, and the number of shingles.

    Words are separated by ASCII white space, and only A-Z are lower-cased. A text of fewer words
    than ``size`` is a single shingle.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    counts = np.zeros(BITS, np.int64)
    if not parts:
        return counts, 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - size + 1)
    digest = xxhash.xxh64_intdigest
    bounds = zip(starts[:n].tolist(), ends[min(size, len(parts)) - 1:].tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in bounds), np.uint64, n)
    for at in range(0, n, 1 << 16):
        block = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return counts, n


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id and its 64-bit SimHash ``fingerprint``; a bit is set in over half the hashes."""

    def run(batches):
        weight = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
        for batch in words.slices(batches, "text"):
            out = np.zeros(batch.num_rows, np.uint64)
            for i, text in enumerate(words.texts_of(batch, "text").to_pylist()):
                counts, n = text_fingerprint_bits(text, shingle_words)
                out[i] = weight[2 * counts > n].sum(dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id bigint, fingerprint bigint"))


def _forest(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Edges that connect the same values as all pairs within ``radius`` would, one per join.

    Search goes breadth-first from one value after another. A value once reached is compared with
    the unreached ones only, so a dense group costs little more than its size.
    """
    left, edges = values, []
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            tile = max(1, TILE_CELLS // len(left))
            near = np.bitwise_count(left[None, :] ^ front[:tile, None]) <= radius
            reached = near.any(axis=0)
            edges += zip(front[near.argmax(axis=0)[reached]].tolist(), left[reached].tolist())
            front, left = np.concatenate([front[tile:], left[reached]]), left[~reached]
    return edges


def close_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join distinct ``fingerprint`` values exactly as all pairs within ``radius`` do."""
    masks = covering_masks(radius)
    keys = F.array(*[F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(int(m.view(np.int64)))).alias("key"))
                     for i, m in enumerate(masks)])
    tables = distinct.select("fingerprint", F.explode(keys).alias("t")).select("t.band", "t.key", "fingerprint")

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            cols = [table.column(c).to_numpy() for c in ("band", "key", "fingerprint")]
            if held is not None:
                cols = [np.concatenate(x) for x in zip(held, cols)]
            band, key, value = cols
            starts = np.flatnonzero(np.concatenate([[True], (band[1:] != band[:-1]) | (key[1:] != key[:-1])]))
            edges = _bucket_edges(value, starts, radius)
            if edges:
                yield _edge_batch(edges)
            held = [c[starts[-1]:] for c in cols]
        if held is not None and len(held[2]) > 1:
            edges = _forest(held[2].view(np.uint64), radius)
            if edges:
                yield _edge_batch(edges)

    return (tables.repartition("band", "key").sortWithinPartitions("band", "key")
            .mapInArrow(run, "a bigint, b bigint").distinct())


def _bucket_edges(value: np.ndarray, starts: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Edges within every bucket but the last, which may go on in the next batch."""
    sizes = np.diff(starts)
    edges = []
    for at, n in zip(starts[:-1][sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        edges += _forest(value[at:at + n].view(np.uint64), radius)
    return edges


def _edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(edges, np.uint64).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pairs[:, i])) for i in (0, 1)], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per document: doc_id, fingerprint (64-bit) and component_id, the smallest doc_id it is linked to.

    Fingerprints that differ in at most ``radius`` bits are linked, and links chain. Documents without
    words (null, empty or blank) have fingerprint zero and are linked like any other. Repeated rows keep
    their own rows. Rows without an id are linked but give no name to a component, which is null only if
    none of its rows has an id. An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = words.kept(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    marked = spark.read.parquet(path)
    groups = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    nodes = spark.read.parquet(words.kept(groups, "distinct-fingerprints"))
    roots = components(close_links(nodes.select("fingerprint"), radius))
    named = nodes.join(roots, nodes.fingerprint == roots.node, "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    final = named.select("fingerprint", "root").join(least, "root").select("fingerprint", "component_id")
    return marked.join(final, "fingerprint").select("doc_id", "fingerprint", "component_id")
