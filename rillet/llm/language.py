"""Language of each word, and so of each text, by a linear-chain conditional random field.

Every word is scored for each language by its letters: byte sequences of two to four, those
at its edges included (affixes), and the whole word (lexicon). Learned transition weights say
how rarely a text changes language between words. Forward-backward combines both, so a text
in two languages gets its words labelled apart, and the text's language is the one with the
largest share of it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm import words
from rillet.llm.samples import RANGE, hash_place

BUCKET_BITS = 18
CHAIN = 64
UNDETERMINED = "und"


@dataclass
class Model:
    """Learned weights: per hashed feature and language, and from one language to the next."""

    languages: list[str]
    features: np.ndarray
    transitions: np.ndarray


def word_features(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of distinct words end to end, and where each word's features start.

    Bucket 0 stands for no feature.
    """
    joined = pc.binary_join_element_wise("", pc.utf8_lower(distinct), " ", " ")
    offsets = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset:joined.offset + len(joined) + 1].astype(np.int64)
    text = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.uint64)
    offsets -= offsets[0]
    size = np.diff(offsets)
    end = np.repeat(offsets[1:], size)
    at = np.arange(len(text))
    shift = np.uint64(64 - BUCKET_BITS)
    spread = np.uint64(0x9E3779B97F4A7C15)
    padded = np.concatenate([text, np.zeros(4, np.uint64)])
    gram, columns = text, []
    for n in (2, 3, 4):
        gram = gram << np.uint64(8) | padded[n - 1:n - 1 + len(text)]
        columns.append(np.where(at + n <= end, ((gram + np.uint64(n << 40)) * spread) >> shift, 0))
    # The whole word's hash takes the place of a feature at the word's last byte.
    power = np.cumprod(np.full(max(1, int(size.max(initial=1))), 0x100000001B3, np.uint64), dtype=np.uint64)
    whole = np.add.reduceat(text * power[at - np.repeat(offsets[:-1], size)], offsets[:-1]) if len(size) else text
    lexicon = np.zeros(len(text), np.uint64)
    lexicon[offsets[1:] - 1] = (whole * spread) >> shift
    columns.append(lexicon)
    return np.stack(columns, axis=1).astype(np.int64).ravel(), offsets[:-1] * 4


def word_scores(model: Model, distinct: pa.Array) -> np.ndarray:
    """Each distinct word's score for each language."""
    features, starts = word_features(distinct)
    return np.add.reduceat(model.features[features], starts, axis=0)


def chains(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts of ``counts`` words into chains: first word and length of each chain."""
    parts = -(-counts // CHAIN)
    text = np.repeat(np.arange(len(counts)), parts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    first = (np.cumsum(counts) - counts)[text] + nth * CHAIN
    return first, np.minimum(CHAIN, counts[text] - nth * CHAIN)


def forward_backward(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray):
    """Word posteriors (steps, chains, languages) and expected transitions, for chains side by side."""
    steps = len(scores)
    potential = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    forward = np.empty_like(potential)
    backward = np.ones_like(potential)
    for t in range(steps):
        a = potential[t] if t == 0 else forward[t - 1] @ move * potential[t]
        forward[t] = a / a.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        b = (potential[t + 1] * backward[t + 1]) @ move.T
        backward[t] = np.where((t + 1 < lengths)[:, None], b / b.sum(axis=1, keepdims=True), 1)
    posterior = forward * backward
    posterior /= posterior.sum(axis=2, keepdims=True)

    def expected_moves() -> np.ndarray:
        after = potential[1:] * backward[1:]
        pair = np.einsum("tci,ij,tcj->tc", forward[:-1], move, after)
        inside = np.arange(1, steps)[:, None] < lengths[None, :]
        return move * np.einsum("tci,tcj,tc->ij", forward[:-1], after, inside / pair)

    return posterior, expected_moves


def fit(excerpts: list[str], languages: list[str], rounds: int = 40, seed: int = 3) -> Model:
    """Learn from excerpts of known language. A third of the chains are spliced from two excerpts,
    so that the model sees texts that change language."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    offsets, codes, distinct = words.word_codes(pa.array(excerpts, pa.string()))
    first, lengths = chains(np.diff(offsets))
    of = np.repeat(np.arange(len(excerpts)), np.diff(offsets))
    step = np.arange(CHAIN)[:, None]
    place = first + np.minimum(step, lengths - 1)
    rng = np.random.default_rng(seed)
    other = rng.permutation(len(first))
    shorter = np.minimum(lengths, lengths[other])
    spliced = (rng.random(len(first)) < 1 / 3) & (shorter > 1)
    cut = np.where(spliced, rng.integers(1, np.maximum(shorter, 2)), CHAIN)
    place = np.where(step < cut, place, place[:, other])
    lengths = np.where(spliced, lengths[other], lengths)
    code, truth = codes[place], label[of[place]]
    inside = step < lengths
    features, starts = word_features(distinct)
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(features))))
    k, size = len(names), 1 << BUCKET_BITS
    weights, moves = np.zeros((size, k)), np.zeros((k, k))
    seen = np.zeros((k, k))
    follows = inside[1:].ravel()
    np.add.at(seen, (truth[:-1].ravel()[follows], truth[1:].ravel()[follows]), 1)
    grown, grown_moves = np.full((size, k), 1e-6), np.full((k, k), 1e-6)
    for _ in range(rounds):
        scores = np.add.reduceat(weights[features], starts, axis=0)
        posterior, expected = forward_backward(scores[code], moves, lengths)
        posterior[~inside] = 0
        total = max(1, int(inside.sum()))
        gradient = np.empty((size, k))
        for i in range(k):
            missed = np.where(inside, (truth == i) - posterior[:, :, i], 0).ravel()
            by_word = np.bincount(code.ravel(), missed, len(starts)) / total
            gradient[:, i] = np.bincount(features, by_word[owner], size)
        gradient[0] = 0
        gradient -= 1e-7 * weights
        change = (seen - expected()) / total
        grown += gradient ** 2
        grown_moves += change ** 2
        weights += 0.3 * gradient / np.sqrt(grown)
        moves += 0.3 * change / np.sqrt(grown_moves)
    return Model(names, weights.astype(np.float32), moves.astype(np.float32))


def train(labelled: DataFrame, texts_per_language: int = 400, excerpt_chars: int = 3000, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang") -> Model | None:
    """Fit a model to at most about ``texts_per_language`` texts of each language, an excerpt from each.

    Rows without text or language are left out; None if nothing remains.
    """
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sizes = {r["lang"]: r["n"] for r in known.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, int(RANGE * min(1, texts_per_language / n)))])
    begin = (F.pmod(F.xxhash64(id_col), F.greatest(F.length(text_col) - excerpt_chars, F.lit(0)) + 1) + 1).cast("int")
    rows = (known.where(hash_place(F.col(id_col), 5) < F.element_at(share, F.col(lang_col)))
            .select(F.substring(F.col(text_col), begin, F.lit(excerpt_chars)).alias("excerpt"), F.col(lang_col).alias("lang"),
                    F.xxhash64(id_col, text_col).alias("place")).collect())
    rows.sort(key=lambda r: (r["place"], r["lang"], r["excerpt"]))
    return fit([r["excerpt"] for r in rows], [r["lang"] for r in rows])


def detect_language(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, lang_pred and score, the share of its words' probability that language has.

    Texts that are null or without a letter are ``und`` with score 0, as is everything without a model.
    Long texts are labelled whole, in chains of 64 words. Words without letters do not count.
    """

    def run(batches):
        names = np.array([*model.languages, UNDETERMINED] if model else [UNDETERMINED], object)
        for batch in words.slices(batches, "text"):
            n = batch.num_rows
            texts = words.texts_of(batch, "text")
            offsets, codes, distinct = words.word_codes(texts)
            share = np.zeros((n, len(names)))
            lettered = pc.match_substring_regex(distinct, r"\p{L}").to_numpy(zero_copy_only=False)
            if model and lettered.any():
                counts = np.diff(offsets)
                first, lengths = chains(counts)
                scores = word_scores(model, distinct)
                place = first + np.minimum(np.arange(CHAIN)[:, None], lengths - 1)
                code = codes[place]
                posterior, _ = forward_backward(scores[code], model.transitions, lengths)
                counted = (lettered[code] & (np.arange(CHAIN)[:, None] < lengths))[:, :, None]
                text = np.repeat(np.arange(n), -(-counts // CHAIN))
                per_chain = (posterior * counted).sum(axis=0)
                for i in range(per_chain.shape[1]):
                    share[:, i] = np.bincount(text, per_chain[:, i], n)
            total = share.sum(axis=1)
            best = np.where(total > 0, share.argmax(axis=1), len(names) - 1)
            score = np.where(total > 0, share.max(axis=1) / np.maximum(total, 1e-12), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id bigint, lang_pred string, score double"))
