"""Document fingerprints that tell which paragraphs differ: invertible Bloom lookup sketches.

A sketch is a small table of cells in three rows. Each paragraph digest is added to one cell of each row, and
a cell keeps only the count, the XOR of its digests and the XOR of their check sums. Subtracting two
documents' sketches cancels what they share. A cell left with a single digest gives that digest away; taking it out
of its other cells uncovers more, until all differing digests are recovered.

A fingerprint is a sketch just wide enough to give back all of its own digests, about 22 characters for each. Two
versions are compared at the wider one's width first, and at twice that whenever peeling gets stuck. The paragraphs
are sentences and lines.
"""

from __future__ import annotations

import re
from base64 import b64decode, b64encode
from collections.abc import Iterable
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm import words

PIECES = re.compile(r"[^.!?|\n]+[.!?|\n]?")
ROWS = 3
SMALLEST = 4
CELL = np.dtype([("n", "i1"), ("check", "<u2"), ("digest", "<u8")])
TURNS = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9
CHECK = 0xD6E8FEB86659FD93
WORD = (1 << 64) - 1


def paragraph_digests(text: str | None) -> set[int]:
    """Distinct 64-bit digests of a text's sentences and lines, without the white space around them."""
    parts = {p.strip() for p in PIECES.findall(text or "")} - {""}
    return {xxhash.xxh64_intdigest(p.encode("utf-8", "surrogatepass")) for p in parts}


class Sketch:
    """Three rows of ``width`` cells, each with the count, the XOR and the XORed check sums of its digests."""

    def __init__(self, width: int, digests: Iterable[int] = ()):
        self.width = width
        self.known: set[int] | None = None
        self.n, self.digest, self.check = ([0] * (ROWS * width) for _ in range(3))
        for d in digests:
            self.add(d, 1)

    def places(self, digest: int) -> list[int]:
        """The digest's cell in each row, counted through all rows."""
        w, (a, b, c) = self.width, TURNS
        return [((digest * a & WORD) >> 32) % w, w + ((digest * b & WORD) >> 32) % w, 2 * w + ((digest * c & WORD) >> 32) % w]

    def add(self, digest: int, sign: int) -> list[int]:
        places, check = self.places(digest), (digest * CHECK & WORD) >> 48
        n, digests, checks = self.n, self.digest, self.check
        for i in places:
            n[i] += sign
            digests[i] ^= digest
            checks[i] ^= check
        return places

    def minus(self, other: Sketch) -> Sketch:
        """The sketch of what two sketches of one width don't share; the other's digests count negative."""
        out = Sketch(self.width)
        out.n = [a - b for a, b in zip(self.n, other.n)]
        out.digest, out.check = ([a ^ b for a, b in zip(x, y)] for x, y in ((self.digest, other.digest), (self.check, other.check)))
        return out

    def peeled(self) -> set[int] | None:
        """All digests of the sketch, subtracted or not; None if some can't be recovered. The sketch is used up."""
        found, waiting = set(), [i for i, n in enumerate(self.n) if n in (1, -1)]
        while waiting:
            i = waiting.pop()
            digest, sign = self.digest[i], self.n[i]
            # Several digests may look like one by chance, but hardly in a cell of that one.
            if sign in (1, -1) and (digest * CHECK & WORD) >> 48 == self.check[i] and digest not in found and i in self.places(digest):
                found.add(digest)
                waiting += self.add(digest, -sign)
        return None if any(self.digest) or any(self.n) else found

    def digests(self) -> set[int]:
        """What a fingerprint was made of, recovered once."""
        if self.known is None:
            self.known = self.minus(Sketch(self.width)).peeled()
        return self.known

    def text(self) -> str:
        cells = np.zeros(len(self.n), CELL)
        cells["n"], cells["check"], cells["digest"] = np.array(self.n).astype(np.int8), self.check, np.array(self.digest, np.uint64)
        return b64encode(cells.tobytes()).decode()

    @classmethod
    def read(cls, fingerprint: str) -> Sketch:
        cells = np.frombuffer(b64decode(fingerprint), CELL)
        out = cls(len(cells) // ROWS)
        out.n, out.check, out.digest = (cells[c].tolist() for c in ("n", "check", "digest"))
        return out


def fingerprint(digests: set[int]) -> Sketch:
    """The narrowest sketch, of widths 4 to 7 times a power of two, that gives all of its digests back."""
    widths = (w for k in count() for w in range(SMALLEST << k, 2 * SMALLEST << k, 1 << k) if w >= len(digests) * 0.45)
    return next(s for s in (Sketch(w, digests) for w in widths) if max(s.n) < 128 and s.digests() == digests)


def differing(a: Sketch, b: Sketch) -> set[int]:
    """The digests that only one of two fingerprints' documents has, recovered from subtracted sketches."""
    width = max(a.width, b.width)
    found = None
    while found is None:
        first, second = (s if s.width == width else Sketch(width, s.digests()) for s in (a, b))
        found = first.minus(second).peeled()
        width *= 2
    return found


def likeness(a: Sketch, b: Sketch) -> float:
    """Share of paragraphs that two fingerprints' documents have in common (0 to 1); 1 if neither has any."""
    sizes = sum(a.n[:a.width]) + sum(b.n[:b.width])
    apart = len(differing(a, b))
    return (sizes - apart) / (sizes + apart) if sizes else 1.0


def compare_texts(rows: DataFrame, texts: list[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """Replace text columns by their fingerprints, and add the likeness of pairs of them as ``near_<a>_<b>``.

    Equal texts have equal fingerprints. Null and empty texts have no paragraphs; two such texts are fully alike.
    Paragraphs that a text repeats count once. Other columns and repeated rows stay as they are.
    """
    kinds = [T.StructField(f.name, T.StringType()) if f.name in texts else f for f in rows.schema.fields]
    schema = T.StructType([*kinds, *(T.StructField(f"near_{a}_{b}", T.DoubleType()) for a, b in pairs)])

    def run(batches):
        for batch in words.slices(batches, texts[0]):
            made = {c: [fingerprint(paragraph_digests(t)) for t in batch.column(c).to_pylist()] for c in texts}
            columns = [pa.array([s.text() for s in made[c]], pa.string()) if c in texts else batch.column(c) for c in batch.schema.names]
            near = [pa.array([likeness(x, y) for x, y in zip(made[a], made[b])], pa.float64()) for a, b in pairs]
            yield pa.RecordBatch.from_arrays([*columns, *near], names=schema.fieldNames())

    return rows.withColumns({c: F.col(c).cast("string") for c in texts}).mapInArrow(run, schema)
