"""Toxic text by a weighted grammar of clauses rather than by lists of bad words.

Small transducers rewrite a text's word classes one after another: an insult soon after a
negation is denied, one after a verb of saying is reported, one in a clause that names a
person is aimed at them, and threats likewise. Composed, they form one machine that reads each
text once. Which words insult, and what each kind of clause weighs, is learned from labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm import words
from rillet.llm.samples import bounded_sample

# Function words of English, German, French and Spanish that steer the grammar.
CLASSES = {
    "negation": "not never no isn't aren't wasn't don't nicht kein keine nie ne pas jamais nunca jamás tampoco",
    "report": "said says called calls wrote claimed quoted sagte sagt nannte schrieb dit disait appelle écrit "
              "dijo dice llamó escribió",
    "target": "you your you're he she they him her them du dich dir ihr sie er tu toi vous il elle ils tú usted "
              "ustedes él ella ellos",
    "threat": "kill hurt destroy beat burn shoot töten umbringen schlagen verletzen tuer frapper détruire matar "
              "golpear destruir",
}
SCOPE = 4
KINDS = ("insult", "aimed_insult", "denied_insult", "reported_insult", "threat", "aimed_threat")
# What a clause counts for until labels say otherwise.
PRIOR = np.array([2.0, 3.0, 0.5, 0.5, 0.3, 1.5])
STEMS = (4, 5, 6)


class Transducer:
    """Rewrites symbols one by one. ``step(state, symbol)`` gives the next state and the new symbol."""

    def __init__(self, step, start=0):
        self.step, self.start = step, start

    def then(self, other: Transducer) -> Transducer:
        """The composition: what this one writes, the other one reads."""
        def step(state, symbol):
            mine, written = self.step(state[0], symbol)
            its, result = other.step(state[1], written)
            return (mine, its), result
        return Transducer(step, (self.start, other.start))


def _denial(left, symbol):
    if symbol in ("end", "negation"):
        return (SCOPE if symbol == "negation" else 0), symbol
    return max(0, left - 1), "denied_insult" if left and symbol == "insult" else symbol


def _report(inside, symbol):
    if symbol in ("end", "report"):
        return int(symbol == "report"), symbol
    return inside, "reported_insult" if inside and symbol == "insult" else symbol


def _aim(named, symbol):
    if symbol in ("end", "target"):
        return int(symbol == "target"), symbol
    return named, f"aimed_{symbol}" if named and symbol in ("insult", "threat") else symbol


GRAMMAR = Transducer(_denial).then(Transducer(_report)).then(Transducer(_aim))


@dataclass
class Model:
    """``terms``: weight of each insulting word, or stem with a final ``*``; ``weights``: of each kind, then the bias."""

    terms: dict[str, float]
    weights: np.ndarray


def word_class(word: str, terms: dict[str, float], classes: dict[str, str]) -> tuple[str, float]:
    """The class of a bare, lower-case word and its weight."""
    weight = max([terms.get(word, 0.0), *(terms.get(word[:n] + "*", 0.0) for n in STEMS if len(word) > n)])
    return ("insult", weight) if weight else (classes.get(word, "word"), 1.0)


def clause_weights(symbols: list[tuple[int, str, float, bool]]) -> np.ndarray:
    """Sum of weights per kind of clause. ``symbols``: place, class, weight and whether the word ends a clause,
    for every word that is not plain."""
    out, state, last = np.zeros(len(KINDS)), GRAMMAR.start, -1
    for place, symbol, weight, ends in symbols:
        for _ in range(min(SCOPE, place - last - 1)):
            state, _ = GRAMMAR.step(state, "word")
        state, kind = GRAMMAR.step(state, symbol)
        if kind in KINDS:
            out[KINDS.index(kind)] += weight
        if ends:
            state, _ = GRAMMAR.step(state, "end")
        last = place
    return out


def clause_features(docs: DataFrame, terms: dict[str, float]) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and the weight of each kind of clause in the whole text."""
    classes = {w: kind for kind, listed in CLASSES.items() for w in listed.split()}

    def run(batches):
        for batch in words.slices(batches, "text"):
            offsets, codes, distinct = words.word_codes(words.texts_of(batch, "text"))
            known = []
            for w in distinct.to_pylist():
                bare = w.strip(".,;:!?\"'()[]*«»¿¡")
                known.append((*word_class(bare.lower(), terms, classes), bare != w and w[-1] in ".,;:!?"))
            bad = np.fromiter((k[0] in ("insult", "threat") for k in known), bool, len(known))
            special = np.fromiter((k[0] != "word" or k[2] for k in known), bool, len(known))
            found = np.zeros((batch.num_rows, len(KINDS)))
            hits = np.concatenate([[0], np.cumsum(bad[codes])])[offsets]
            for i in np.flatnonzero(np.diff(hits)):
                text = codes[offsets[i]:offsets[i + 1]]
                found[i] = clause_weights([(p, *known[text[p]]) for p in np.flatnonzero(special[text]).tolist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(found[:, k]) for k in range(len(KINDS)))],
                                             names=["doc_id", *KINDS])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, " + ", ".join(f"{k} double" for k in KINDS))


def learn_terms(labelled: DataFrame, evidence: float = 25.0, odds: float = 3.0) -> dict[str, float]:
    """Words and stems that mark toxic texts, with their log-odds.

    ``labelled`` has text and toxic (0 or 1). Equal texts count once. A term needs log-odds of ``odds``
    and a log-likelihood ratio of ``evidence``, which chance does not reach among a million terms.
    """
    texts = labelled.select(F.xxhash64("text").alias("t"), "text", "toxic").dropDuplicates(["t"])
    word = F.split(F.lower("text"), r"[^\p{L}']+")
    stems = lambda w: F.array(w, *[F.when(F.length(w) > n, F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEMS])
    terms = texts.select("toxic", F.explode(F.array_distinct(word)).alias("w")).where("length(w) > 2")
    # Words are counted before stems are cut, so a stem counts once for each of its words in a text.
    counted = terms.groupBy("w").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    each = (counted.select(F.explode(stems(F.col("w"))).alias("term"), "bad", "good").where("term IS NOT NULL")
            .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    total = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not total[0] or not total[1]:
        return {}
    weight = F.log((F.col("bad") + 0.5) / (total[0] + 1)) - F.log((F.col("good") + 0.5) / (total[1] + 1))
    share = total[0] / (total[0] + total[1])
    both = F.col("bad") + F.col("good")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / (both * expected))).otherwise(0.0)
    ratio = 2 * (part(F.col("bad"), share) + part(F.col("good"), 1 - share))
    found = each.select("term", weight.alias("weight"), ratio.alias("ratio")).where(
        (F.col("weight") >= odds) & (F.col("ratio") >= evidence))
    return {r["term"]: r["weight"] for r in found.collect()}


def fit_weights(features: np.ndarray, toxic: np.ndarray, strength: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards ``PRIOR`` where labels say little."""
    x = np.column_stack([np.log1p(features), np.ones(len(features))])
    centre = np.append(PRIOR, -3.0)
    weights = centre.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - strength * (weights - centre)
        curve = (x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def train(labelled: DataFrame, most_rows: int = 12_000) -> Model:
    """Learn from about ``most_rows`` rows of doc_id, text and toxic. Rows without text or label are left out.

    Without toxic or without clean examples only threats count, by their prior weights.
    """
    known = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.col("toxic").cast("int").alias("toxic"))
    sample = known.sparkSession.read.parquet(words.kept(bounded_sample(known, "doc_id", most_rows), "toxicity-sample"))
    terms = learn_terms(sample)
    marked = clause_features(sample.select(F.col("toxic").cast("bigint").alias("doc_id"), "text"), terms).collect()
    if not marked or len({r["doc_id"] for r in marked}) < 2:
        return Model(terms, np.append(PRIOR, -3.0))
    table = np.array([[float(v) for v in r] for r in marked])
    return Model(terms, fit_weights(table[:, 1:], table[:, 0]))


def toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, score (0 to 1) and the weight of each kind of clause found in the whole text.

    Null and empty texts have no clauses and get the score of a clean text. Repeated rows keep their own rows.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    total = F.lit(float(model.weights[-1]))
    for kind, weight in zip(KINDS, model.weights):
        total = total + F.log1p(kind) * float(weight)
    return clause_features(rows, model.terms).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"), *KINDS)
