"""Remove word passages that stand earlier in the corpus, by recompression.

Recompression renames a text in rounds: a run of one repeated symbol gets a name,
then neighbouring pairs do, where every symbol is by its own value a left or a right
one and a left one followed by a right one becomes a pair. Names are hashes of what
they stand for, so they agree over the whole corpus without a common table. Whether
two symbols merge depends on their close neighbours alone: inside equal passages the
symbols are equal, apart from a few words at either end.

The least interior symbol of each window stands for it. Symbols shared between
places reveal repeated passages, and the passage around them, named as a whole,
verifies those; Spark groups the names (see ``repeats``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.repeats import window_owners, without_repeats
from tendero.llm.texts import SpanHashes, byte_view, mixed, word_hashes, word_spans

PASSAGE_WORDS = 20
MARGIN = 4  # words at a window's ends where symbols may depend on what is outside
LONGEST = 4  # words of a symbol after the two rounds
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def symbols(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and name of every symbol after naming runs of two and then pairs."""
    edge = np.zeros(len(words) + 1, bool)
    edge[firsts] = True
    same = np.zeros(len(words) + 1, bool)
    same[1:-1] = words[1:] == words[:-1]
    same &= ~edge
    doubled = same[1:-1] & ~same[:-2] & ~same[2:]  # word i begins a run of exactly two
    begins = np.ones(len(words), bool)
    begins[1:] = ~doubled
    starts = np.flatnonzero(begins)
    names = words[starts]
    double = np.append(doubled, False)[starts]
    names = np.where(double, mixed(names + np.uint64(2)), names)
    right = (mixed(names) >> np.uint64(40) & np.uint64(1)).astype(bool)
    pair = ~right[:-1] & right[1:] & ~edge[starts[1:]]
    begins = np.append(True, ~pair)
    paired = np.append(pair, False)
    following = np.append(names[1:], np.uint64(0))
    names = np.where(paired, mixed(names * np.uint64(3) + following), names)
    return starts[begins], names[begins]


class WordPassages:
    """Windows of ``window`` words; earlier starts in the same document count too."""

    same_document = True

    def __init__(self, window: int = PASSAGE_WORDS):
        if window < 2 * MARGIN + 2 * LONGEST:
            raise ValueError(f"passages must have {2 * MARGIN + 2 * LONGEST} words at least")
        self.window = window

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = byte_view(texts)
        starts, ends, firsts = word_spans(~_SPACES[data], offsets)
        return word_hashes(data, starts, ends), firsts

    def values(self, units: np.ndarray) -> np.ndarray:
        return units

    def anchors(self, units: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(units) < self.window:
            return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
        starts, names = symbols(units, firsts)
        ranks = np.full(len(units), np.iinfo(np.uint64).max)
        ranks[starts] = mixed(names) >> np.uint64(1)
        span = self.window - 2 * MARGIN - LONGEST + 1
        low, high, places = window_owners(ranks, span, firsts, self.window, MARGIN)
        around = SpanHashes(units).of(places - MARGIN, places + LONGEST + MARGIN)
        return low, high, around

    def kept(self, text: bytes, removed: np.ndarray | None) -> bytes:
        words = text.split()
        return b" ".join(words if removed is None else [w for w, gone in zip(words, removed.tolist()) if not gone])


def without_repeated_passages(documents: DataFrame, window: int = PASSAGE_WORDS) -> DataFrame:
    """Per document: its words, the removed word ranges, and the remaining words, space-joined.

    Every word inside a ``window``-word passage that also starts earlier (in a document with a
    smaller id, or before in the same one) goes, judged on the texts as given. See
    ``repeats.without_repeats`` for NULLs and equal ids.
    """
    return without_repeats(documents, WordPassages(window), np.dtype("<u8"))


def passage_report(documents: DataFrame) -> DataFrame:
    """Per document: words, removed words, and a digest of what remains."""
    found = without_repeated_passages(documents)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, r: total + r["stop"] - r["start"])
    return found.select("doc_id", F.col("n_units").alias("n_words"), removed.alias("n_removed"),
                        F.sha2("kept", 256).alias("kept_sha256"))
