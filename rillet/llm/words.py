"""Texts as word codes and token ids, worked out once per distinct word of an Arrow batch.

Splitting, hashing and tokenising every word on its own would dominate a job over
large text. Arrow splits a slice of texts and numbers its distinct words; whatever
is costly then runs on the distinct words alone, and NumPy spreads it over the text.
"""

from __future__ import annotations

import ctypes
import sys
from array import array
from collections.abc import Iterator
from types import ModuleType
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rillet.session import new_work_path

SLICE_BYTES = 4_000_000


def worker_store() -> dict:
    """Objects that stay with a Python worker from one task to the next."""
    return sys.modules.setdefault("rillet_worker_store", ModuleType("rillet_worker_store")).__dict__


def release_memory() -> None:
    """Give memory that finished work left free back to the system, as workers stay between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc alone has it
    if trim:
        trim(0)


def kept(df: DataFrame, name: str) -> str:
    """Write a frame to a fresh folder of the shared work folder, so that later steps do not redo it."""
    path = new_work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return path


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` in each; a longer value stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size.astype(np.int64)) // max_bytes
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for a, b in zip(starts, np.append(starts[1:], batch.num_rows)):
            yield batch.slice(int(a), int(b - a))
    release_memory()


def texts_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The column with nulls as empty texts."""
    return pc.fill_null(batch.column(column), "")


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: each text's first word (n + 1 offsets), codes, distinct words.

    White space at either end of a text gives an empty word.
    """
    split = pc.ascii_split_whitespace(texts)
    offsets = split.offsets.to_numpy().astype(np.int64)
    coded = split.flatten().dictionary_encode()
    return offsets - offsets[0], coded.indices.to_numpy(), coded.dictionary


def spread(codes: np.ndarray, lengths: np.ndarray, flat: np.ndarray) -> np.ndarray:
    """Concatenate, for each code, its run of ``flat``; run i holds ``lengths[i]`` values."""
    starts = np.cumsum(lengths) - lengths
    n = lengths[codes]
    ends = np.cumsum(n)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts[codes] - (ends - n), n) + np.arange(total)]


def _byte_letters() -> dict[int, int]:
    """How byte-level tokenizers write each byte as a character: printable ones as they are, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: 0x100 + i for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class WordTokenizer:
    """A byte-level ``tokenizers`` tokenizer for which white space only separates words.

    Since no token spans white space, a text's ids are those of its words in order, and each
    distinct word of a slice is encoded once. The words of the last slice stay known, so frequent ones are
    rarely encoded again and a worker never holds more than one slice's words. ``definition`` is the content
    of the tokenizer's JSON file, so that executors need not see the file. Without ``marks`` the names
    of special tokens inside a text are ordinary text.
    """

    def __init__(self, definition: str, marks: bool = True):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = not marks
        self.size = self.tokenizer.get_vocab_size()
        self.stop, self.comma = (self.tokenizer.token_to_id(p + "</w>") for p in ".,")
        self.known: dict[str, bytes] = {}

    @classmethod
    def shared(cls, definition: str, marks: bool = True) -> WordTokenizer:
        """The worker's tokenizer for this definition, with the words it already knows."""
        held = worker_store().setdefault("tokenizers", {})
        key = hash(definition), marks
        if key not in held:
            held[key] = cls(definition, marks)
        return held[key]

    def _encoded(self, words: list[str]) -> dict[str, bytes]:
        """Ids of distinct words, as unsigned 32-bit numbers. Small letters alone are one unit that normalising leaves as it is, so the model can encode them."""
        tokenize, ids = self.tokenizer.model.tokenize, {}
        for w in words:
            if w.isalpha() and w.islower() and is_normalized("NFC", w):
                letters = w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids[w] = array("I", [t.id for t in tokenize(letters)]).tobytes()
        others = [w for w in words if w not in ids]
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        ids.update((w, array("I", x.ids).tobytes()) for w, x in zip(others, encoded))
        return ids

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids end to end, and how many each word has.

        A final full stop or comma after a letter or digit is a token of its own, and ASCII capitals count as
        small letters, so such words share one encoding.
        """
        small = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
        pointed = pc.match_substring_regex(small, r"[\pL\pN][.,]$")
        stems = pc.if_else(pointed, pc.utf8_slice_codeunits(small, 0, -1), small).dictionary_encode()
        distinct = stems.dictionary.to_pylist()
        known = {w: self.known[w] for w in distinct if w in self.known}
        known.update(self._encoded([w for w in distinct if w not in known]))
        self.known = known
        ids = [known[w] for w in distinct]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        codes, pointed = stems.indices.to_numpy(), pointed.to_numpy(zero_copy_only=False)
        stop = pc.ends_with(small, ".").to_numpy(zero_copy_only=False)[pointed]
        ends = np.cumsum(lengths[codes])[pointed]
        return np.insert(spread(codes, lengths, flat), ends, np.where(stop, self.stop, self.comma)), lengths[codes] + pointed

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end (unsigned 32-bit), and where each text starts (n + 1 offsets).

        ``end_id`` closes every text, empty ones included.
        """
        offsets, codes, distinct = word_codes(texts)
        flat, lengths = self.word_ids(distinct)
        if end_id is not None:
            codes = np.insert(codes, offsets[1:], len(lengths))
            offsets = offsets + np.arange(len(offsets))
            flat, lengths = np.append(flat, np.uint32(end_id)), np.append(lengths, 1)
        token_offsets = np.concatenate([[0], np.cumsum(lengths[codes])])[offsets]
        return spread(codes, lengths, flat), token_offsets
