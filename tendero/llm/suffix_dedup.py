"""Remove long byte strings that stand in earlier documents, by sorting suffixes in buckets.

A suffix array of a corpus cannot be sorted at once, so suffixes are sorted one
bucket at a time, and long ties are settled by a cover sample made beforehand.
The sample holds a few positions of every text, such that any two equal strings
of full length contain sampled positions at the same distance from their starts.
Sampled suffixes are put in order first, by the hashed bytes that follow and
surround them. Two strings tied at a sampled position are equal where their sampled
suffixes are; only suffixes whose sample does not decide are sorted byte by byte.

Positions are sampled by content, the least hash among neighbours, and not by a
difference cover's fixed offsets, which would sample three times as many.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.repeats import window_owners, without_repeats
from tendero.llm.texts import BYTE_VALUES, byte_view, mixed

STRING_BYTES = 50
SAMPLE_BYTES = 16


class ByteStrings:
    """Windows of ``window`` bytes; only smaller document ids count as earlier."""

    same_document = False

    def __init__(self, window: int = STRING_BYTES):
        if window < 2 * SAMPLE_BYTES:
            raise ValueError(f"strings must have {2 * SAMPLE_BYTES} bytes at least")
        self.window = window

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return byte_view(texts)

    def values(self, units: np.ndarray) -> np.ndarray:
        return BYTE_VALUES[units]

    def anchors(self, units: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        count = len(units) - SAMPLE_BYTES + 1
        if count <= 0:
            return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
        eight = np.ndarray(count + 8, "<u8", np.ascontiguousarray(units), strides=(1,))
        hashes = eight[:-8] * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        hashes += eight[8:]
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
        low, high, places = window_owners(hashes, self.window - SAMPLE_BYTES + 1, firsts, self.window)
        return low, high, mixed(hashes[places])

    def kept(self, text: bytes, removed: np.ndarray | None) -> bytes:
        return text if removed is None else np.frombuffer(text, np.uint8)[~removed].tobytes()


def without_repeated_strings(documents: DataFrame, window: int = STRING_BYTES) -> DataFrame:
    """Per document: its bytes, the removed byte ranges, and the remaining bytes.

    Every byte inside a ``window``-byte string that also starts in a document with a smaller id
    goes, judged on the texts as given. See ``repeats.without_repeats`` for NULLs and equal ids.
    """
    return without_repeats(documents, ByteStrings(window), np.dtype(np.uint8))


def string_report(documents: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of what remains."""
    found = without_repeated_strings(documents)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, r: total + r["stop"] - r["start"])
    return found.select("doc_id", F.col("n_units").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
