"""Remove long passages that occur more than once, anywhere in a corpus, to the byte.

First, every window of the wanted length names an anchor: the shorter string inside it with the
least hash, the leftmost of them. Equal windows have equal anchors, so stretches of text that share an
anchor with no other cannot repeat and are dropped after one small aggregate. Stretches that
are equal as a whole repeat as a whole.

What remains differs in part. It is grouped by anchor, and each group's text gets a
run-length index: the Burrows-Wheeler transform, kept as runs of equal letters, with the
longest match sampled at both ends of every run. Between samples the match shrinks by one
letter at a time, so one pass over the text streams the longest match elsewhere at every
position. In repetitive text the runs, and with them the samples, are few.

An anchor in very many different stretches, such as one at the edge of a passage that half the
corpus quotes, would make an index too large for a task. The windows of such stretches are
counted one by one instead, which Spark spreads over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm import words

SEPARATOR = 0xFF  # never part of UTF-8
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
INDEX_BYTES = 3_000_000
CROWDED = 10_000
STRETCHES = "t1 bigint, t2 bigint, anchor bigint, content bigint, start int, windows int"


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 to base^n modulo 2^64, kept by the worker for the next slice."""
    held = words.worker_store().setdefault("powers", {})
    if base not in held or len(held[base]) <= n:
        steps = np.full(n + 1, base, np.uint64)
        steps[0] = 1
        held[base] = np.cumprod(steps, dtype=np.uint64)
    return held[base][:n + 1]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * MIX
    return h ^ h >> np.uint64(29)


def _prefix_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running hash up to each byte, and the factors that free a difference of two from its place."""
    n = len(text)
    up, down = _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum((text + np.uint64(1)) * down[:n], dtype=np.uint64, out=prefix[1:])
    return prefix, up


def _gram_hashes(prefix: np.ndarray, up: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on."""
    return _mixed((prefix[size:] - prefix[:-size]) * up[:len(prefix) - size])


def stretches(text: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of ``length`` bytes of each text into runs with the same anchor.

    ``text`` holds all texts end to end. Returns per run its text, anchor, hash of its whole content,
    first window and number of windows.
    """
    n = len(text)
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    prefix, up = _prefix_hashes(text)
    grams = _gram_hashes(prefix, up, anchor)
    # Sliding minimum: the running minima of fixed blocks, from the left and from the right.
    # Low bits hold the place, which tells apart repeats of an anchor and prefers the leftmost.
    span = length - anchor + 1
    place = np.uint64((1 << n.bit_length()) - 1)
    ranked = grams & ~place | np.arange(len(grams), dtype=np.uint64)
    blocks = np.concatenate([ranked, np.full(-len(grams) % span, ~np.uint64(0))]).reshape(-1, span)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(from_right[:n - length + 1], from_left[span - 1:len(grams)])
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    ends = offsets[1:][owner]
    change = np.ones(len(least), bool)
    change[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(change & (np.arange(len(least)) + length <= ends))
    stop = np.append(np.flatnonzero(change), len(least))
    after = np.minimum(stop[np.searchsorted(stop, first, "right")], ends[first] - length + 1)
    content = _mixed((prefix[after + length - 1] - prefix[first]) * up[first] + (after - first).astype(np.uint64))
    return (owner[first], grams[least[first] & place].view(np.int64), content.view(np.int64),
            first - offsets[:-1][owner[first]], after - first)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by doubling: suffixes sorted by 8 bytes, then 16, and so on; only ties are sorted again."""
    n = len(text)
    key = np.zeros(n, np.uint64)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:i + n]
    order = np.argsort(key)
    sorted_key = key[order]
    heads = np.ones(n, bool)
    heads[1:] = sorted_key[1:] != sorted_key[:-1]
    rank = np.zeros(n + 1, np.int64)  # the end of the text sorts first
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0)) + 1
    tied = np.flatnonzero(~(heads & np.append(heads[1:], True)))
    depth = 8
    while len(tied):
        suffix = order[tied]
        key = rank[suffix] << 32 | rank[np.minimum(suffix + depth, n)]
        by_key = np.argsort(key)
        order[tied], key = suffix[by_key], key[by_key]
        heads = np.ones(len(tied), bool)
        heads[1:] = key[1:] != key[:-1]
        rank[order[tied]] = np.maximum.accumulate(np.where(heads, tied, 0)) + 1
        tied = tied[~(heads & np.append(heads[1:], True))]
        depth *= 2
    return order


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, pair by pair."""
    padded = np.concatenate([text, np.zeros(64, np.uint8)])
    size = np.zeros(len(a), np.int64)
    limit = len(text) - np.maximum(a, b)
    open_ = np.arange(len(a))
    step = np.arange(32)
    while len(open_):
        at = size[open_]
        same = padded[(a[open_] + at)[:, None] + step] == padded[(b[open_] + at)[:, None] + step]
        whole = same.all(axis=1)
        size[open_] = np.minimum(at + np.where(whole, 32, same.argmin(axis=1)), limit[open_])
        open_ = open_[whole & (size[open_] < limit[open_])]
    return size


def longest_matches(text: np.ndarray) -> np.ndarray:
    """For each position, the longest string from there that also starts at another position."""
    n = len(text)
    if n < 2:
        return np.zeros(n, np.int64)
    order = suffix_order(text)
    letters = text[order - 1].astype(np.int16)
    letters[order == 0] = -1
    border = np.flatnonzero(letters[1:] != letters[:-1])  # a run ends here, and the next begins
    shared = common_prefix(text, order[border], order[border + 1])
    # Sampled at run ends: the match with the next suffix in order, and of the next one with this.
    reach = np.zeros(n, np.int64)
    np.maximum.at(reach, order[border], order[border] + shared)
    np.maximum.at(reach, order[border + 1], order[border + 1] + shared)
    return np.maximum(np.maximum.accumulate(reach) - np.arange(n), 0)


def repeated_windows(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, the starts of its windows that start anywhere else in any of the parts too."""
    text = np.frombuffer(bytes([SEPARATOR]).join(parts) + bytes([SEPARATOR]), np.uint8)
    found = np.flatnonzero(longest_matches(text) >= length)
    begin = np.cumsum([0, *(len(p) + 1 for p in parts)])
    # Later starts only match across the end of their part.
    last = begin[1:] - length
    return [found[a:b] - s for a, b, s in zip(np.searchsorted(found, begin), np.searchsorted(found, last), begin)]


def _runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Byte ranges covered by windows at sorted ``starts``."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, gap + 1)].tolist(), (starts[np.append(gap, len(starts) - 1)] + length).tolist()))


def _find_stretches(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    def run(batches):
        for batch in words.slices(batches, "text"):
            column = pa.array(words.texts_of(batch, "text"), pa.large_string())
            offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
            text = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
            owner, hashes, content, first, windows = stretches(text, offsets - offsets[0], length, anchor)
            rows = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [batch.column("t1").take(rows), batch.column("t2").take(rows), pa.array(hashes), pa.array(content),
                 pa.array(first.astype(np.int32)), pa.array(windows.astype(np.int32))],
                names=["t1", "t2", "anchor", "content", "start", "windows"])
    return texts.mapInArrow(run, STRETCHES)


def _index_groups(parts: DataFrame, length: int) -> DataFrame:
    """Spans that repeat in part. ``parts`` has t1, t2, anchor, content, start and piece (the stretch's bytes)."""

    def marked(held: list[tuple]):
        rows = [(r[0], r[1], r[4] + a, r[4] + b) for r, starts in zip(held, repeated_windows([r[5] for r in held], length))
                for a, b in _runs(starts, length)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                                             names=["t1", "t2", "begin", "end"])

    def run(batches):
        held, size, group, last = [], 0, None, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("t1", "t2", "anchor", "content", "start", "piece"))):
                if row[2:4] == last:
                    continue  # copies of a text bring the same stretch along
                if row[2] != group and size >= INDEX_BYTES:
                    yield from marked(held)
                    held, size = [], 0
                group, last = row[2], row[2:4]
                held.append(row)
                size += len(row[5])
        if held:
            yield from marked(held)

    return (parts.repartition("anchor").sortWithinPartitions("anchor", "content")
            .mapInArrow(run, "t1 bigint, t2 bigint, begin int, end int"))


def _count_windows(parts: DataFrame, length: int) -> DataFrame:
    """What ``_index_groups`` finds, by counting each window's hash."""

    def run(batches):
        for batch in words.slices(batches, "piece", INDEX_BYTES // 10):
            pieces = batch.column("piece").to_pylist()
            ends = np.cumsum([len(p) for p in pieces])
            hashes = _gram_hashes(*_prefix_hashes(np.frombuffer(b"".join(pieces), np.uint8)), length)
            owner = np.searchsorted(ends, np.arange(len(hashes)), "right")
            inside = np.flatnonzero(np.arange(len(hashes)) + length <= ends[owner])
            owner = owner[inside]
            start = batch.column("start").to_numpy()[owner] + inside - (ends - [len(p) for p in pieces])[owner]
            rows = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(rows) for c in ("t1", "t2", "anchor")), pa.array(hashes[inside].view(np.int64)),
                 pa.array(start.astype(np.int32))], names=["t1", "t2", "anchor", "window", "begin"])

    each = parts.mapInArrow(run, "t1 bigint, t2 bigint, anchor bigint, window bigint, begin int")
    repeated = each.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return each.join(repeated, ["anchor", "window"]).select("t1", "t2", "begin", (F.col("begin") + length).alias("end"))


def repeated_spans(texts: DataFrame, length: int = 400, anchor: int = 200, crowded: int = CROWDED) -> DataFrame:
    """Per distinct text with repeats: t1, t2 (its key, see ``text_key``) and spans, byte ranges that may overlap.

    ``texts`` has t1, t2 and text, a row for every occurrence of a text. Anchors of more than ``crowded``
    different stretches are not indexed; their windows are counted, with the same result.
    """
    spark = texts.sparkSession
    every = spark.read.parquet(words.kept(_find_stretches(texts, length, anchor), "stretches"))
    one = F.struct("t1", "t2", "start", "windows")
    distinct = every.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(one).alias("one"))
    shared = (distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.max("copies").alias("most"))
              .where("kinds > 1 OR most > 1").drop("most"))
    known = spark.read.parquet(words.kept(distinct.join(shared, "anchor"), "shared-anchors"))
    whole = (every.join(known.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
             .select("t1", "t2", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + (length - 1)).alias("end")).distinct())
    wanted = known.where("kinds > 1").groupBy(F.col("one.t1").alias("a1"), F.col("one.t2").alias("a2")).agg(
        F.collect_list(F.struct("anchor", "content", "one.start", "one.windows", "kinds")).alias("parts"))
    bytes_ = F.col("text").cast("binary")
    piece = lambda p: F.struct(p["anchor"].alias("anchor"), p["content"].alias("content"), p["start"].alias("start"),
                               p["kinds"].alias("kinds"), F.substring(bytes_, p["start"] + 1, p["windows"] + (length - 1)).alias("piece"))
    parts = (texts.join(wanted, (F.col("t1") == F.col("a1")) & (F.col("t2") == F.col("a2")))
             .select("t1", "t2", F.explode(F.transform("parts", piece)).alias("p")).select("t1", "t2", "p.*"))
    if known.where(F.col("kinds") > crowded).isEmpty():
        partly = _index_groups(parts, length)
    else:
        parts = spark.read.parquet(words.kept(parts, "parts"))
        many = parts.where(F.col("kinds") > crowded).dropDuplicates(["anchor", "content"])
        many = spark.read.parquet(words.kept(many, "crowded-parts"))
        partly = _index_groups(parts.where(F.col("kinds") <= crowded), length).union(_count_windows(many, length))
    return (whole.union(partly).groupBy("t1", "t2")
            .agg(F.collect_list(F.struct("begin", "end")).alias("spans")))


def text_key(text: str = "text") -> list:
    """Two independent 64-bit hashes that stand for a text."""
    return [F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2")]


def cut_repeats(docs: DataFrame, length: int = 400, anchor: int = 200, id_col: str = "doc_id", text_col: str = "text",
                extra: tuple[str, ...] = (), crowded: int = CROWDED) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Returns per document doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept (the bytes left,
    joined; a cut may fall inside a character) and, if any are named, the ``extra`` columns in a struct of that name. Matches never cross documents, but
    may lie in one and may overlap. All occurrences go, copies of a whole document included. Null texts
    are empty; texts shorter than ``length`` are kept as they are.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).select(*text_key(), "text")
    found = repeated_spans(texts.where(F.octet_length("text") >= length), length, anchor, crowded)
    found = spark.read.parquet(words.kept(found, "repeats")).withColumnsRenamed({"t1": "r1", "t2": "r2"})
    rows = docs.select(F.struct(F.col(id_col).cast("bigint").alias("doc_id"), *([F.struct(*extra).alias("extra")] if extra else [])).alias("row"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).select("row", *text_key(), "text")
    marked = rows.join(found, (F.col("t1") == F.col("r1")) & (F.col("t2") == F.col("r2")), "left")
    spans = F.array_sort("spans")
    # Spans in order join into runs: (runs so far, with the last one open).
    runs = F.aggregate(spans, F.array().cast("array<struct<begin:int,end:int>>"), _join_span)
    plain = marked.select("row.*", F.col("text").cast("binary").alias("body"), F.coalesce(runs, F.array()).alias("runs"))
    gaps = F.transform(F.sequence(F.lit(0), F.size("runs")), lambda i: F.struct(
        F.coalesce(F.get("runs", i - 1)["end"], F.lit(0)).alias("a"),
        F.coalesce(F.get("runs", i)["begin"], F.length("body")).alias("b")))
    removed = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["begin"])
    kept_bytes = F.aggregate(gaps, F.lit(b""), lambda out, g: F.concat(out, F.substring(F.col("body"), g["a"] + 1, g["b"] - g["a"])))
    return plain.select("doc_id", F.length("body").cast("bigint").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("runs").cast("bigint").alias("n_spans"), kept_bytes.alias("kept"), *(["extra"] if extra else []))


def _join_span(runs, span):
    last = F.element_at(runs, -1)
    longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], span["end"]).alias("end"))
    return (F.when(F.size(runs) == 0, F.array(span))
            .when(span["begin"] <= last["end"], F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer)))
            .otherwise(F.concat(runs, F.array(span))))
