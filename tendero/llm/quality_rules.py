"""Keep or drop documents by plain counts and by how far they stray from their language.

Every text is first judged by counts: enough words, and not mostly repeated ones. What
passes is compared with its language's reference, two histograms over all such
documents of the language: classes of characters, and its most common words. The
Jensen-Shannon distance to a reference is 0 for equal histograms and 1 for disjoint ones.
Short texts have ragged histograms, so each comparison asks for a minimum length.

References hold a few hundred numbers for each language that has at least a
thousandth of the documents, so there are at most a thousand of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.llm.texts import BYTE_VALUES, SpanHashes, byte_view, mixed, runs, word_spans
from tendero.session import checkpoint_dir

COMMON_WORDS = 200
LANGUAGE_SHARE = 0.001
CLASS_LIMIT, WORD_LIMIT = 0.3, 0.5  # greatest distances of kept documents
CLASS_LETTERS, COMPARED_WORDS = 200, 100  # shortest texts that are compared
FEWEST_WORDS, REPEATED_PERCENT = 50, 50

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CONTINUES = np.arange(256) & 0xC0 == 0x80  # later bytes of a character
# Classes: other symbols, lower and upper case, digits, blanks, line ends, punctuation, not ASCII.
_CLASSES = np.zeros(256, np.int64)
for _number, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                    b" \t", b"\n\r", b".,;:'\"?!()-", bytes(range(0xC0, 0x100))), start=1):
    _CLASSES[list(_members)] = _number
_CLASS_COUNT = 8


@dataclass
class Counts:
    """What the rules need to know of a run of texts; arrays have one entry per text."""

    words: np.ndarray
    word_chars: np.ndarray
    symbols: np.ndarray
    dup_lines: np.ndarray
    repeat_words: np.ndarray
    classes: np.ndarray
    hashes: np.ndarray  # of every word, text after text
    owners: np.ndarray  # the text of every word

    @property
    def failed(self) -> np.ndarray:
        return (self.words < FEWEST_WORDS) | (100 * self.repeat_words > REPEATED_PERCENT * self.words)


def _repeats(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per place, whether its text has the same hash before, and whether it has it twice or more."""
    keys = mixed(hashes + mixed(owners.astype(np.uint64)))
    _, first, where, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return again, times[where] > 1


def count(data: np.ndarray, offsets: np.ndarray) -> Counts:
    """Count words, characters, repeated lines and repeated three-word windows of each text."""
    texts = len(offsets) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(flags))
        return total[offsets[1:]] - total[offsets[:-1]]

    in_word = ~_SPACES[data]
    starts, ends, firsts = word_spans(in_word, offsets)
    owners = np.repeat(np.arange(texts), np.diff(firsts))
    spans = SpanHashes(BYTE_VALUES[data])
    hashes = spans.of(starts, ends)

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    line_owners = np.repeat(np.arange(texts), per_text(data == 0x0A) + 1)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    again, _ = _repeats(spans.of(line_starts[filled], line_ends[filled]), line_owners[filled])
    dup_lines = np.bincount(line_owners[filled][again], minlength=texts)

    windows = np.flatnonzero(owners[2:] == owners[:-2])
    _, found_twice = _repeats(SpanHashes(hashes).of(windows, windows + 3), owners[windows])
    steps = np.zeros(len(owners) + 1, np.int64)
    np.add.at(steps, windows[found_twice], 1)
    np.add.at(steps, windows[found_twice] + 3, -1)
    repeated = np.cumsum(steps)[:-1] > 0

    whole = ~_CONTINUES[data]
    places = np.repeat(np.arange(texts), np.diff(offsets))[whole] * _CLASS_COUNT + _CLASSES[data[whole]]
    return Counts(np.diff(firsts), per_text(in_word & whole), per_text(_SYMBOLS[data]), dup_lines,
                  np.bincount(owners[repeated], minlength=texts),
                  np.bincount(places, minlength=texts * _CLASS_COUNT).reshape(texts, _CLASS_COUNT), hashes, owners)


def distances(found: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts from the reference's shares; 1 for rows without counts."""
    total = found.sum(axis=1, keepdims=True)
    shares = found / np.maximum(total, 1)
    middle = (shares + reference) / 2

    def divergence(p: np.ndarray) -> np.ndarray:
        return (p * np.log2(np.where(p > 0, p, 1) / np.where(p > 0, middle, 1))).sum(axis=1)

    far = np.sqrt(np.clip((divergence(shares) + divergence(np.broadcast_to(reference, shares.shape))) / 2, 0, 1))
    return np.where(total[:, 0] > 0, far, 1.0)


def _counted(batch: pa.RecordBatch) -> Iterator[tuple[int, int, Counts]]:
    data, offsets = byte_view(batch.column("text"))
    for first, last in runs(offsets):
        begin = offsets[first]
        yield first, last, count(data[begin:offsets[last]], offsets[first:last + 1] - begin)


def _prepared(documents: DataFrame) -> DataFrame:
    lang = F.coalesce("lang", F.lit("")) if "lang" in documents.columns else F.lit("")
    return documents.select("doc_id", "text", lang.alias("lang"))


def language_references(documents: DataFrame) -> DataFrame:
    """Per language (``lang``; NULL is one too), the ``kind`` ('class' or 'word'), ``key`` and ``count``
    of its histograms' bins, over all documents that pass the plain counts.

    Words are kept by hash: the language's ``COMMON_WORDS`` most frequent ones, and under the
    key NULL how many words there are in all.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, codes = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str),
                                     return_inverse=True)
            classes = np.zeros((len(names), _CLASS_COUNT), np.int64)
            words: list[list[np.ndarray]] = [[] for _ in names]
            for first, last, counts in _counted(batch):
                good = ~counts.failed
                np.add.at(classes, codes[first:last][good], counts.classes[good])
                of_word = np.where(good, codes[first:last], -1)[counts.owners]
                for code in np.unique(of_word[of_word >= 0]).tolist():
                    words[code].append(counts.hashes[of_word == code])
            for code, name in enumerate(names.tolist()):
                size = int((codes == code).sum())
                keys, times = np.unique(np.concatenate(words[code] or [np.zeros(0, np.uint64)]), return_counts=True)
                kinds = ["documents"] + ["class"] * _CLASS_COUNT + ["word"] * len(keys)
                yield pa.record_batch([
                    pa.array([name] * len(kinds)), pa.array(kinds),
                    pa.array(np.concatenate([[0], np.arange(_CLASS_COUNT), keys.view(np.int64)])),
                    pa.array(np.concatenate([[size], classes[code], times]))], names=["lang", "kind", "key", "count"])

    checkpoint_dir(documents.sparkSession)
    bins = (_prepared(documents).select("text", "lang")
            .mapInArrow(run, "lang STRING, kind STRING, key BIGINT, count BIGINT")
            .groupBy("lang", "kind", "key").agg(F.sum("count").alias("count")).checkpoint())
    best = Window.partitionBy("lang", "kind").orderBy(F.desc("count"), "key")
    common = bins.withColumn("place", F.row_number().over(best)).where(F.col("place") <= COMMON_WORDS).drop("place")
    in_all = bins.where("kind = 'word'").groupBy("lang", "kind").agg(
        F.lit(None).cast("bigint").alias("key"), F.sum("count").alias("count"))
    return common.unionByName(in_all)


@dataclass
class Reference:
    """Shares of a language's character classes, and of its common words with all others last."""

    classes: np.ndarray
    words: np.ndarray
    shares: np.ndarray


def _read(references: DataFrame) -> dict[str, Reference]:
    """References of the languages with at least ``LANGUAGE_SHARE`` of all documents."""
    sizes = references.where("kind = 'documents'")
    least = F.col("count") >= sizes.agg(F.sum("count") * LANGUAGE_SHARE).scalar()
    rows: dict[str, list] = {}
    for row in references.join(sizes.where(least).select("lang"), "lang").collect():
        rows.setdefault(row["lang"], []).append(row)
    found = {}
    for lang, bins in rows.items():
        classes = np.zeros(_CLASS_COUNT)
        words = {}
        total = 0
        for row in bins:
            if row["kind"] == "class":
                classes[row["key"]] = row["count"]
            elif row["kind"] == "word" and row["key"] is None:
                total = row["count"]
            elif row["kind"] == "word":
                words[row["key"]] = row["count"]
        if total:
            keys = np.array(sorted(words), np.int64)
            counts = np.array([words[key] for key in keys.tolist()])
            found[lang] = Reference(classes / classes.sum(), keys, np.append(counts, total - counts.sum()) / total)
    return found


def _far_words(counts: Counts, chosen: np.ndarray, reference: Reference) -> np.ndarray:
    """Distance of the chosen texts' common-word histograms."""
    place = np.full(len(counts.words), -1)
    place[chosen] = np.arange(len(chosen))
    mine = place[counts.owners] >= 0
    keys = counts.hashes[mine].view(np.int64)
    at = np.minimum(np.searchsorted(reference.words, keys), len(reference.words) - 1)
    at = np.where(reference.words[at] == keys, at, len(reference.words))
    bins = len(reference.words) + 1
    flat = np.bincount(place[counts.owners[mine]] * bins + at, minlength=len(chosen) * bins)
    return distances(flat.reshape(-1, bins), reference.shares)


def judged(documents: DataFrame) -> DataFrame:
    """Per document its counts, ``base_failed``, the distances from its language and ``kept``.

    ``class_distance`` and ``word_distance`` are NULL where nothing is compared: the text is
    too short, or its language has no reference. Such a document is kept if it passes the
    plain counts. A NULL text is empty; every row is judged by itself, repeated ones too.
    """
    documents = _prepared(documents)
    references = _read(language_references(documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False).astype(str)
            for first, last, counts in _counted(batch):
                far = np.full((2, last - first), np.nan)
                for lang in np.unique(langs[first:last]).tolist():
                    reference = references.get(lang)
                    if reference is None:
                        continue
                    own = langs[first:last] == lang
                    chosen = np.flatnonzero(own & (counts.word_chars >= CLASS_LETTERS))
                    far[0, chosen] = distances(counts.classes[chosen], reference.classes)
                    chosen = np.flatnonzero(own & (counts.words >= COMPARED_WORDS))
                    far[1, chosen] = _far_words(counts, chosen, reference)
                strays = (far[0] > CLASS_LIMIT) | (far[1] > WORD_LIMIT)
                yield pa.record_batch(
                    [batch.column("doc_id").slice(first, last - first),
                     *map(pa.array, (counts.words, counts.word_chars, counts.symbols, counts.dup_lines,
                                     counts.repeat_words, counts.failed)),
                     *(pa.array(row, mask=np.isnan(row)) for row in far), pa.array(~counts.failed & ~strays)],
                    names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "class_distance", "word_distance", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(run, f"""
        doc_id {kind}, n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT,
        n_repeat_words BIGINT, base_failed BOOLEAN, class_distance DOUBLE, word_distance DOUBLE, kept BOOLEAN""")
