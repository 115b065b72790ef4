"""Score texts with an n-gram language model smoothed by deleted interpolation.

The probability of a word after a context mixes the maximum-likelihood estimates of all orders:

    p_k(w | context) = weight * count(context w) / count(context) + (1 - weight) * p_(k-1)(w | shorter context)

down to a smoothed word frequency. The weight depends on the order and on how often the context
occurred, in buckets that double. The weights are learned by expectation-maximisation on
a twentieth of the texts, with counts from which those texts are deleted; the final counts hold all.

Counts stay distributed. Texts are cut into slices of a few megabytes. A slice asks for the counts of its own distinct n-grams,
each named by a 62-bit hash. Questions are sorted and sent by ranges of the hash, and each range is added up in one
task, which answers every slice in the order asked. So frequent n-grams cost one entry a slice, texts are
never shuffled word by word, and no table of n-grams has to fit into one machine.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm import words

COUNTED, WEIGHING, SCORED = 0, 1, 2
BUCKETS = 64
ENTRIES_PER_RANGE = 2_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
END, START = np.uint64(1), np.uint64(2)
CODED = "slice string, kind int, doc_ids array<bigint>, sizes array<int>, names binary, codes binary"
ANSWERS = "slice string, range bigint, counts binary, deleted binary, new_words bigint"
RESULT = "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def _row(schema: list[tuple], *values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, (_, t) in zip(values, schema)], names=[n for n, _ in schema])


def coded(docs: DataFrame) -> DataFrame:
    """Slices of texts of one kind as word numbers, with a 64-bit name for each number."""
    schema = [("slice", pa.string()), ("kind", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
              ("names", pa.binary()), ("codes", pa.binary())]

    def run(batches):
        for batch in batches:
            alike = (batch.filter(pc.equal(batch.column("kind"), kind)) for kind in (COUNTED, WEIGHING, SCORED))
            for part in words.slices(alike, "text"):
                offsets, codes, distinct = words.word_codes(pc.ascii_lower(words.texts_of(part, "text")))
                full = codes != pc.index(distinct, "").as_py()
                offsets, codes = np.concatenate([[0], np.cumsum(full)])[offsets], codes[full]
                codes = np.insert(codes, offsets[1:], len(distinct))
                names = np.array([*map(xxhash.xxh64_intdigest, distinct.to_pylist()), END], "<u8")
                yield _row(schema, uuid.uuid4().hex, part.column("kind")[0].as_py(), part.column("doc_id").to_pylist(),
                           np.diff(offsets) + 1, names.tobytes(), codes.astype("<u4").tobytes())

    return docs.mapInArrow(run, CODED)


def ngram_keys(names: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """Keys of the n-grams of each order that end at each word; the lowest two bits hold the order.

    ``first`` marks the first word of each text. Words before it count as a start mark.
    """
    keys, context = [], np.zeros(len(names), np.uint64)
    gram = names
    for k in range(1, order + 1):
        gram = (names ^ context) * FACTOR
        gram = (gram ^ gram >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        gram ^= gram >> np.uint64(32)
        keys.append(gram & ~np.uint64(3) | np.uint64(k))
        context = np.where(first, START, np.concatenate([[START], gram[:-1]])) * FACTOR
    return keys


def _slice_keys(row: dict, order: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sizes of a slice's texts, which words are first in one, and its n-gram keys."""
    sizes = np.array(row["sizes"], np.int64)
    names = np.frombuffer(row["names"], "<u8")[np.frombuffer(row["codes"], "<u4")]
    first = np.zeros(len(names), bool)
    first[np.cumsum(sizes) - sizes] = True
    return sizes, first, ngram_keys(names, first, order)


def _squeezed(values: np.ndarray) -> bytes:
    """Non-negative whole numbers in the fewest bytes that hold the largest."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _unsqueezed(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, f"<u{len(raw) // n}").astype(np.int64)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as differences, byte by byte, so that their leading zeros compress."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked_keys(raw: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view("<u8")[:, 0]
    return np.cumsum(steps, dtype=np.uint64)


def ngram_counts(slices: DataFrame, order: int, ranges: int) -> DataFrame:
    """Answers to every slice: how often its n-grams occur in the learned texts, range by range.

    ``deleted`` holds the part of that from texts kept for weighing. ``new_words`` adds up to the number of distinct words.
    """
    schema = [("slice", pa.string()), ("range", pa.int64()), ("kind", pa.int32()), ("keys", pa.binary()), ("times", pa.binary())]
    width = -(-(1 << 64) // ranges)

    def ask(batches):
        for batch in batches:
            for row in _rows(batch):
                keys, times = np.unique(np.concatenate(_slice_keys(row, order)[2]), return_counts=True)
                owner = keys // np.uint64(width) if ranges > 1 else np.zeros(len(keys), np.uint64)
                starts = np.flatnonzero(np.diff(owner, prepend=np.uint64(ranges)))
                asked = [(row["slice"], int(owner[a]), row["kind"], _packed_keys(keys[a:b]), _squeezed(times[a:b]))
                         for a, b in zip(starts, [*starts[1:], len(keys)])]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*asked), schema)], names=[n for n, _ in schema])

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [_unpacked_keys(r["keys"]) for r in rows]
        ends = np.cumsum([len(k) for k in keys])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        total, deleted = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        for row, end, n in zip(rows, ends, map(len, keys)):
            if row["kind"] != SCORED:  # a slice names each n-gram once
                times = _unsqueezed(row["times"], n)
                total[place[end - n:end]] += times
                if row["kind"] == WEIGHING:
                    deleted[place[end - n:end]] += times
        known = int(((total > 0) & (distinct & np.uint64(3) == 1)).sum())
        parts = [place[end - n:end] for end, n in zip(ends, map(len, keys))]
        return pa.table({
            "slice": table.column("slice"), "range": table.column("range"),
            "counts": pa.array([_squeezed(total[p]) for p in parts], pa.binary()),
            "deleted": pa.array([_squeezed(deleted[p]) if r["kind"] == WEIGHING else None for p, r in zip(parts, rows)], pa.binary()),
            "new_words": pa.array([known, *[0] * (len(rows) - 1)], pa.int64())})

    asked = slices.mapInArrow(ask, "slice string, range bigint, kind int, keys binary, times binary")
    return asked.repartition(ranges, "range").groupBy("range").applyInArrow(answer, ANSWERS)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch one at a time, as each may be large."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


class Estimates:
    """Word by word, the estimates of a slice that the model mixes.

    ``ratios[k]`` is count(n-gram) / count(context) for order k + 1, ``buckets[k]`` the context's bucket (0 if it never
    occurred), ``base`` the smoothed word frequency and ``known`` whether the word occurs in the learned texts.
    """

    def __init__(self, row: dict, answers: pa.Table, order: int, totals: dict, deleted: bool = False):
        self.sizes, first, keys = _slice_keys(row, order)
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        width = -(-(1 << 64) // totals["ranges"])
        owner = distinct // np.uint64(width) if totals["ranges"] > 1 else np.zeros(len(distinct), np.uint64)
        found = []
        for r in sorted(answers.to_pylist(), key=lambda r: r["range"]):
            n = int(np.searchsorted(owner, np.uint64(r["range"]), "right") - np.searchsorted(owner, np.uint64(r["range"])))
            counts = _unsqueezed(r["counts"], n)
            found.append(counts - _unsqueezed(r["deleted"], n) if deleted else counts)
        counts = np.concatenate(found)[place].reshape(order, -1)
        tokens, texts = (totals[c] - (totals[f"weighing_{c}"] if deleted else 0) for c in ("tokens", "texts"))
        self.known = counts[0] > 0
        self.base = (counts[0] + 0.5) / (tokens + 0.5 * (totals["words"] + 1))
        # Each word but the last of a text is followed by one, so a context occurs as often as the n-gram it is.
        contexts = [np.full(counts.shape[1], tokens)]
        contexts += [np.where(first, texts, np.concatenate([[0], c[:-1]])) for c in counts[:-1]]
        self.ratios = np.array([c / np.maximum(n, 1) for c, n in zip(counts, contexts)])
        self.buckets = np.array([np.frexp(n.astype(np.float64))[1] for n in contexts])


def mixed(base: np.ndarray, ratios: np.ndarray, buckets: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Probabilities by the smoothed word frequency alone and by each order up to the highest."""
    steps = [base]
    for ratio, bucket, weight in zip(ratios, buckets, weights):
        w = weight[bucket]
        steps.append(w * ratio + (1 - w) * steps[-1])
    return steps


def expected_uses(base: np.ndarray, ratios: np.ndarray, buckets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each order and bucket, how often the words are expected to come from its estimate, and from it or a lower one."""
    steps = mixed(base, ratios, buckets, weights)
    uses = np.zeros((2, *weights.shape))
    reached = np.ones(len(base))
    for k in range(len(ratios) - 1, -1, -1):
        w = weights[k][buckets[k]]
        taken = reached * w * ratios[k] / steps[k + 1]
        uses[0, k] = np.bincount(buckets[k], taken, BUCKETS)
        uses[1, k] = np.bincount(buckets[k], reached, BUCKETS)
        reached = reached - taken
    return uses


def learned_weights(estimates: DataFrame, order: int, rounds: int = 20, close: float = 0.002) -> np.ndarray:
    """Mixture weights by order and bucket, by expectation-maximisation until none moves by more than ``close``.

    Each bucket is given one more word that is half explained. So a bucket without evidence has 0.5, and none
    has 1, which would rule out new words. A context that never occurred has weight 0.
    """
    weights = np.full((order, BUCKETS), 0.5)
    weights[:, 0] = 0
    for _ in range(rounds):
        def run(batches):
            uses = np.zeros((2, order, BUCKETS))
            for batch in batches:
                for row in _rows(batch):
                    base = np.frombuffer(row["base"], "<f4").astype(np.float64)
                    uses += expected_uses(base, np.frombuffer(row["ratios"], "<f4").reshape(order, -1),
                                          np.frombuffer(row["buckets"], np.uint8).reshape(order, -1), weights)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(uses.size)), pa.array(uses.ravel())], names=["place", "uses"])

        sums = estimates.mapInArrow(run, "place bigint, uses double").groupBy("place").agg(F.sum("uses")).collect()
        uses = np.zeros(2 * order * BUCKETS)
        for place, value in sums:  # two for each order and bucket
            uses[place] = value
        taken, reached = uses.reshape(2, order, BUCKETS)
        moved = (taken + 0.5) / (reached + 1)
        moved[:, 0] = 0
        change, weights = np.abs(moved - weights).max(), moved
        if change < close:
            break
    return weights


def score_texts(docs: DataFrame, learn_from: Column, order: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log-probability (base 10) of each text, under a model learned from the rows that meet ``learn_from``.

    Words are separated by ASCII white space, only A-Z are lower-cased, and each text ends with an end mark,
    which counts as a word. Returns doc_id, learned (whether the row was learned from), n_tokens, n_known (words that occur in the
    learned texts), train_tokens (words learned from), base_score (by smoothed word frequencies alone) and score.

    Null, empty and blank texts are an end mark alone. Repeated rows are counted and scored once each, and a null id
    stays null. Without any row to learn from, all words are equally unknown. An empty table gives no rows.
    """
    if not 1 <= order <= 3:
        raise ValueError("order must be 1, 2 or 3")
    spark = docs.sparkSession
    weighing = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(20)) == 0
    kind = F.when(~F.coalesce(learn_from, F.lit(False)), SCORED).when(weighing, WEIGHING).otherwise(COUNTED)
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"), kind.alias("kind"))
    slices = spark.read.parquet(words.kept(coded(rows), "coded-texts"))

    size = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda n, x: n + x)
    seen = {r["kind"]: r for r in slices.groupBy("kind").agg(F.sum(size).alias("tokens"), F.sum(F.size("sizes")).alias("texts")).collect()}
    total = lambda c, *kinds: sum(seen[k][c] for k in kinds if k in seen)
    totals = {"ranges": 1 + total("tokens", *seen) * order // ENTRIES_PER_RANGE}
    for c in ("tokens", "texts"):
        totals[c], totals[f"weighing_{c}"] = total(c, COUNTED, WEIGHING), total(c, WEIGHING)
    answers = spark.read.parquet(words.kept(ngram_counts(slices, order, totals["ranges"]), "ngram-counts"))
    totals["words"] = answers.agg(F.sum("new_words")).first()[0] or 0

    def estimate(texts: pa.Table, answers: pa.Table) -> pa.Table:
        e = Estimates(texts.to_pylist()[0], answers, order, totals, deleted=True)
        return pa.table({"base": pa.array([e.base.astype("<f4").tobytes()], pa.binary()),
                         "ratios": pa.array([e.ratios.astype("<f4").tobytes()], pa.binary()),
                         "buckets": pa.array([e.buckets.astype(np.uint8).tobytes()], pa.binary())})

    answered = lambda part: part.groupBy("slice").cogroup(answers.drop("new_words").where(
        F.col("deleted").isNotNull() if part is held_back else F.lit(True)).groupBy("slice"))
    held_back = slices.where(F.col("kind") == WEIGHING)
    estimates = answered(held_back).applyInArrow(estimate, "base binary, ratios binary, buckets binary")
    weights = learned_weights(spark.read.parquet(words.kept(estimates, "estimates")), order)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        e = Estimates(row, answers, order, totals)
        starts = np.cumsum(e.sizes) - e.sizes
        add = lambda values: pa.array(np.add.reduceat(values, starts))
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "learned": pa.array([row["kind"] != SCORED] * len(starts)),
            "n_tokens": pa.array(e.sizes), "n_known": add(e.known.astype(np.int64)), "base_score": add(np.log10(e.base)),
            "score": add(np.log10(mixed(e.base, e.ratios, e.buckets, weights)[-1]))})

    scored = answered(slices).applyInArrow(score, RESULT)
    return scored.withColumn("train_tokens", F.lit(totals["tokens"]).cast("bigint"))
