"""Stretches of text that repeat with a period, such as a phrase said over and over.

A run is a stretch of words that repeats at least four times and can't be extended. Periods below
four are found by direct comparison. Longer ones are found by string synchronising sets: for scales
of 4, 8, 16, ... words, every word sequence of twice the scale is a context, and a hash of the
words inside it alone decides whether its first position is selected. So equal contexts are
selected alike, wherever they stand. A run whose period lies between one scale and the next holds a selected position
and the equal context one period later, and the distance of the two is the period proposed. It is then checked
word by word, so a hash collision can cost time but never changes the result.

Regions with a much shorter period would fill a set with useless positions. They are known from the smaller
scales, which supply their runs, and are left out of the larger ones.

A slice of texts is one array of word numbers. The work grows with n log^2 n for n words, however repetitive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm import words

REPEATS = 4
SHORT_PERIODS = (1, 2, 3)
EXCLUDED = np.uint64(2**64 - 1)
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` (a power of two) numbers from each position on."""
    hashes = _mixed(codes.astype(np.uint64) + np.uint64(1))
    size = 1
    while size < length:
        hashes = _mixed(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:])
        size *= 2
    return hashes


def synchronising_set(codes: np.ndarray, scale: int, periodic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Selected positions, ascending, and the hash of each one's context of ``2 * scale`` numbers.

    A position is selected if, of all windows of ``scale`` numbers that its context holds, the first or the
    last has the smallest hash. Windows marked ``periodic`` don't count.
    """
    windows = _window_hashes(codes, scale)
    contexts = _mixed(windows[:-scale] * np.uint64(0x9E3779B97F4A7C15) + windows[scale:])
    windows = np.where(periodic[:len(windows)], EXCLUDED, windows)
    least, size = windows, 1
    while size < scale:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:len(contexts)], windows[scale:])
    chosen = np.flatnonzero((least != EXCLUDED) & ((least == windows[:len(contexts)]) | (least == windows[scale:])))
    return chosen, contexts[chosen]


def _proposed(codes: np.ndarray, scale: int, periodic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods (``scale`` up to twice that) at which a context stands again."""
    if len(codes) < 2 * scale:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    chosen, contexts = synchronising_set(codes, scale, periodic)
    order = np.argsort(contexts, kind="stable")
    at, context = chosen[order], contexts[order]
    gap = np.diff(at)
    good = (context[1:] == context[:-1]) & (gap >= scale) & (gap < 2 * scale)
    at, gap = at[:-1][good], gap[good]
    order = np.lexsort((at, gap))
    return at[order], gap[order]


def _equal_prefix(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries agree, compared in growing blocks."""
    done, size, n = 0, 64, min(len(a), len(b))
    while done < n:
        unequal = a[done:done + size] != b[done:done + size] if done + size <= n else a[done:n] != b[done:n]
        if unequal.any():
            return done + int(unequal.argmax())
        done, size = done + len(unequal), size * 2
    return n


def _short_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    found = []
    for period in SHORT_PERIODS:
        if len(codes) <= period:
            break
        same = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        # A single repeated word has all of these periods; only the smallest counts.
        good = (lengths >= REPEATS * period) & ((period == 1) | (codes[starts] != codes[starts + 1]) | (
            codes[starts] != codes[np.minimum(starts + period - 1, len(codes) - 1)]))
        found += zip(starts[good].tolist(), lengths[good].tolist(), [period] * int(good.sum()))
    return found


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of several texts that lie end to end in ``codes``, ``sizes`` words each.

    Returns rows of text number, start in the text, length and period, sorted. The shortest run
    has four periods, whatever its length.
    """
    # A number of its own after each text keeps runs from crossing into the next.
    texts = np.arange(len(sizes))
    ends = np.cumsum(sizes)
    codes = np.insert(codes.astype(np.int64), ends, codes.max(initial=0) + 1 + texts)
    starts = ends - sizes + texts
    found = np.array(_short_runs(codes), np.int64).reshape(-1, 3)
    text = np.searchsorted(starts, found[:, 0], "right") - 1
    runs = np.column_stack([text, found[:, 0] - starts[text], found[:, 1:]])
    scale = 4
    while (sizes >= REPEATS * scale).any():
        # Only texts that can hold such a run go on.
        if (sizes < REPEATS * scale).any():
            stay = sizes >= REPEATS * scale
            codes = codes[np.repeat(stay, sizes + 1)]
            texts, sizes = texts[stay], sizes[stay]
            starts = np.cumsum(sizes + 1) - sizes - 1
        known = runs[(runs[:, 3] * REPEATS <= scale) & (runs[:, 2] >= scale) & np.isin(runs[:, 0], texts)]
        first = starts[np.searchsorted(texts, known[:, 0])] + known[:, 1]
        change = np.zeros(len(codes) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, first + known[:, 2] - scale + 1, -1)
        new, last = [], (0, 0)
        for at, period in zip(*(x.tolist() for x in _proposed(codes, scale, np.cumsum(change) > 0))):
            if period == last[0] and at < last[1]:
                continue
            end = at + _equal_prefix(codes[at:], codes[at + period:])
            begin = at - _equal_prefix(codes[:at][::-1], codes[:at + period][::-1])
            last = period, end
            if end + period - begin >= REPEATS * period:
                i = np.searchsorted(starts, begin, "right") - 1
                new.append((texts[i], begin - starts[i], end + period - begin, period))
        runs = np.concatenate([runs, np.array(new, np.int64).reshape(-1, 4)])
        scale *= 2
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _found(batch: pa.RecordBatch, shortest: int) -> pa.RecordBatch:
    """Runs and the collapsed text of each row of one slice."""
    offsets, codes, distinct = words.word_codes(words.texts_of(batch, "text"))
    empty = pc.index(distinct, "").as_py()
    full = codes != empty
    offsets, codes = np.concatenate([[0], np.cumsum(full)])[offsets], codes[full]
    runs = find_runs(codes, np.diff(offsets))
    runs = runs[runs[:, 2] >= shortest]
    # Of each run only the first period stays.
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, offsets[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, offsets[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
    stays = np.cumsum(change[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(stays)])[offsets]
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), distinct.take(pa.array(codes[stays]))), " ")
    each = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(runs[:, i])) for i in (1, 2, 3)], names=["start", "length", "period"])
    ends = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), each), texts],
        names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, shortest: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_words, its runs (start, length and period in words) and the collapsed text.

    Words are separated by ASCII white space and compared exactly. A run has at least four periods and
    ``shortest`` words; ``start`` counts from 0. Runs are ordered by start, then period. ``collapsed`` holds, joined by
    single spaces, the words that no run contains after its first period.

    Null, empty and blank texts have no words, no runs and an empty collapsed text. Repeated rows give a row
    each, a null id stays null, and an empty table gives no rows. A text is handled whole by one task.
    """
    def run(batches):
        for batch in words.slices(batches, "text"):
            yield _found(batch, shortest)

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"doc_id bigint, n_words bigint, runs {RUNS}, collapsed string"))


def run_digests(found: DataFrame) -> DataFrame:
    """Short columns in place of the runs and the collapsed text.

    Returns doc_id, n_runs, the run with the greatest length / period (start, length, period and
    exponent_milli, a thousand times that ratio; the first if equal, null without runs), and SHA-256 digests of
    all runs, a line each, and of the collapsed text.
    """
    first = F.get("runs", F.lit(0))
    stronger = lambda best, r: r["length"] * best["period"] > best["length"] * r["period"]
    best = F.aggregate("runs", first, lambda best, r: F.when(stronger(best, r), r).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period")))), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    short = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
                         F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return short.select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
