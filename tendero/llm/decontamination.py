"""Find benchmark passages in training documents by suffix arrays.

Every task builds sparse suffix arrays over the words of its documents, a run
of documents at a time: all word positions whose next words can begin a
benchmark window, sorted by the ten words that follow. Each benchmark suffix is
then located by binary search. The benchmark travels to the tasks in blocks of
a fixed size, one pass over the documents per block, so neither side needs to
fit anywhere and documents are never shuffled. Where consecutive suffixes of an item
follow each other in a document too, they are one longer match; the longest of each item
is returned with its place.

Words are maximal runs of letters A-Z (lower-cased), digits and non-ASCII
characters. A window is ``window`` consecutive words of one item, or the whole
item when it is shorter. NULL and wordless texts match nothing. Every input row
gives one output row, repeated rows too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.texts import byte_view, runs, word_hashes, word_spans
from tendero.session import checkpoint_dir

WINDOW = 10
BLOCK_BYTES = 16 << 20
_FILTER_BITS = 22

_FOLD = np.zeros(256, np.uint8)
_FOLD[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
_FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[128:] = np.arange(128, 256)

FOUND = ("STRUCT<n_words: BIGINT, hits: ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, "
         "items: ARRAY<STRING>, longest: ARRAY<STRUCT<item: STRING, start: BIGINT, item_start: BIGINT, words: BIGINT>>>")


def folded_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all the words of the texts, and the words before each text."""
    data, offsets = byte_view(column)
    data = _FOLD[data]
    starts, ends, firsts = word_spans(data != 0, offsets)
    return word_hashes(data, starts, ends), firsts


def _suffixes(words: np.ndarray, at: np.ndarray, stops: np.ndarray, window: int) -> np.ndarray:
    """The next ``window`` words from each position as one sortable key, zeros past the text."""
    keys = np.zeros((len(at), window), ">u8")
    for step in range(window):
        inside = at + step < stops
        keys[inside, step] = words[at[inside] + step]
    return keys.view(f"S{8 * window}").ravel()


def _slots(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Filter slots of the first ``length`` (one or two) words from each position."""
    key = words[at] if length == 1 else words[at] * np.uint64(3) ^ words[at + 1]
    return (key >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


class Passages:
    """One block of benchmark items, as sorted distinct windows with the items that hold them."""

    def __init__(self, items: list[str], texts: list[str | None], window: int):
        self.window = window
        words, firsts = folded_words(pa.array(texts, pa.large_string()))
        self.filters: dict[int, np.ndarray] = {}
        parts, owners, lengths, places = [], [], [], []
        for number, (first, stop) in enumerate(zip(firsts[:-1], firsts[1:])):
            length = min(window, stop - first)
            if not length:
                continue
            at = np.arange(first, stop - length + 1)
            parts.append(_suffixes(words, at, at + length, window))
            owners.append(np.full(len(at), number))
            lengths.append(np.full(len(at), length))
            places.append(at - first)
            head = min(length, 2)
            slots = self.filters.setdefault(head, np.zeros(1 << _FILTER_BITS, bool))
            slots[_slots(words, at, head)] = True
        self.items = np.array(items, object)
        if not parts:
            self.keys = np.zeros(0, f"S{8 * window}")
            self.lengths = np.zeros(0, np.int64)
            self.holders = self.places = np.zeros(0, np.int64)
            self.bounds = np.zeros(1, np.int64)
            return
        keys, owner = np.concatenate(parts), np.concatenate(owners)
        order = np.lexsort((owner, keys))
        keys, owner, length = keys[order], owner[order], np.concatenate(lengths)[order]
        self.places = np.concatenate(places)[order]
        fresh = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.keys, self.lengths, self.holders = keys[fresh], length[fresh], owner
        self.bounds = np.append(fresh, len(keys))

    def occurrences(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions where a window occurs, and the number of that window."""
        stop = np.repeat(firsts[1:], np.diff(firsts))
        can_start = np.zeros(len(words), bool)
        for head, slots in self.filters.items():
            at = np.flatnonzero(np.arange(len(words)) + head <= stop)
            can_start[at] |= slots[_slots(words, at, head)]
        at = np.flatnonzero(can_start)
        keys = _suffixes(words, at, stop[at], self.window)
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        low = np.searchsorted(keys, self.keys, "left")
        above = self.keys.copy().view(np.uint8).reshape(len(self.keys), -1)
        above[np.arange(above.shape[1]) >= 8 * self.lengths[:, None]] = 255
        high = np.searchsorted(keys, above.view(keys.dtype).ravel(), "right")
        counts = high - low
        which = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return at[low[which] + within], which

    def longest(self, hit: np.ndarray, window: np.ndarray) -> list[dict]:
        """The longest verbatim match of each item found: where it is in the text and in the item, and its words.

        Equal lengths go to the first place. ``hit`` are places in one text and ``window`` what stands there.
        """
        counts = self.bounds[window + 1] - self.bounds[window]
        held = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - self.bounds[window], counts)
        at, item, place = np.repeat(hit, counts), self.holders[held], self.places[held]
        order = np.lexsort((at, at - place, item))  # a match runs along one shift between text and item
        at, item, place = at[order], item[order], place[order]
        goes_on = (item[1:] == item[:-1]) & (at[1:] == at[:-1] + 1) & (place[1:] == place[:-1] + 1)
        first = np.flatnonzero(np.append(True, ~goes_on))
        words = np.diff(np.append(first, len(at))) - 1 + np.repeat(self.lengths[window], counts)[order][first]
        best = np.lexsort((place[first], at[first], -words, item[first]))
        best = best[np.append(True, np.diff(item[first][best]) > 0)]
        return [{"item": self.items[item[f]], "start": int(at[f]), "item_start": int(place[f]), "words": int(n)}
                for f, n in zip(first[best], words[best])]

    def search(self, texts: pa.Array) -> Iterator[tuple[int, list, list, list]]:
        """Per text: its words, the maximal hit word ranges, the items found, sorted, and their longest matches."""
        words, firsts = folded_words(texts)
        hit, window = self.occurrences(words, firsts) if len(self.keys) and len(words) else ([], [])
        if not len(hit):
            yield from ((int(n), [], [], []) for n in np.diff(firsts))
            return
        order = np.argsort(hit, kind="stable")
        hit, window = hit[order], window[order]
        cuts = np.searchsorted(hit, firsts)
        for first, stop, low, high in zip(firsts[:-1], firsts[1:], cuts[:-1], cuts[1:]):
            if low == high:
                yield int(stop - first), [], [], []
                continue
            begin = hit[low:high] - first
            end = np.maximum.accumulate(begin + self.lengths[window[low:high]])
            breaks = np.flatnonzero(begin[1:] > end[:-1]) + 1
            spans = [{"start": int(a), "stop": int(b)} for a, b in zip(
                begin[np.append(0, breaks)], end[np.append(breaks, len(end)) - 1])]
            longest = _longest_of_each(self.longest(begin, window[low:high]))
            yield int(stop - first), spans, [match["item"] for match in longest], longest


def _merge(spans: list[dict]) -> list[dict]:
    merged: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(dict(span))
    return merged


def _longest_of_each(matches: list[dict]) -> list[dict]:
    """One match per item id, by id: the longest, then the first."""
    best: dict[str, dict] = {}
    for match in sorted(matches, key=lambda m: (-m["words"], m["start"], m["item_start"])):
        best.setdefault(match["item"], match)
    return [best[item] for item in sorted(best)]


def _searcher(block: Passages, text: str, found: str):
    """A pass over Arrow batches that adds one block's findings to the ``found`` column."""
    kind = pa.struct([("n_words", pa.int64()),
                      ("hits", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                      ("items", pa.list_(pa.string())),
                      ("longest", pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()),
                                                      ("item_start", pa.int64()), ("words", pa.int64())])))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = batch.column(text), []
            for first, last in runs(byte_view(texts)[1]):
                rows += block.search(texts.slice(first, last - first))
            earlier = batch.column(found).to_pylist()
            rows = [{"n_words": n,
                     "hits": _merge(old["hits"] + spans) if old and old["hits"] else spans,
                     "items": sorted({*old["items"], *items}) if old else items,
                     "longest": _longest_of_each(old["longest"] + longest) if old else longest}
                    for (n, spans, items, longest), old in zip(rows, earlier)]
            place = batch.schema.get_field_index(found)
            yield batch.set_column(place, found, pa.array(rows, kind))
    return search


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  text: str = "text", item: str = "item_id", item_text: str = "text",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document row plus ``found``: its words, the word ranges that repeat benchmark
    windows verbatim, the items those windows come from (as strings, sorted), and the longest
    verbatim match of each of them: its first word in the document and in the item, and its length.

    Equal windows of several items count for all of them. A column of the documents that is
    already called ``found`` is replaced. Items with NULL ids are searched under ``""``.
    ``block_bytes`` bounds the benchmark text held by the driver and each task at one time.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    result = documents.withColumn("found", F.lit(None).cast(FOUND))
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect()
        block = Passages([r.item for r in rows], [r.text for r in rows], window)
        result = result.mapInArrow(_searcher(block, text, "found"), result.schema)
        if number + 1 < blocks:
            checkpoint_dir(spark)
            result = result.checkpoint()
    return result


def without_passages(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that repeat no benchmark window, with their own columns."""
    marked = documents.select(F.struct("*").alias("row"), F.col("text"))
    kept = find_passages(marked, benchmark, **options).where(F.size("found.hits") == 0)
    return kept.select("row.*")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark windows, items found and their digest."""
    found = find_passages(documents.select("doc_id", "text"), benchmark)
    hit = F.aggregate("found.hits", F.lit(0).cast("bigint"),
                      lambda total, span: total + span["stop"] - span["start"])
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"), F.col("found.hits").alias("hits"), F.col("found.longest").alias("longest"))
