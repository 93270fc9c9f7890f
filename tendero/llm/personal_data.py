"""Find and mask personal data with patterns and a skip-chain conditional random field.

Patterns with checks (part sizes, Luhn sums, digit counts) find emails, IP
addresses, payment cards and phone numbers. They miss mentions of the same thing
written another way: a phone number without its country code, an email with
"(at)". So lookalike strings of a document become the nodes of a random field.
Neighbours in the text are linked in a chain. Lookalikes with the same characters,
however many and far apart, are one node, with a skip link to each pattern match that
has them too. Pattern matches keep their label; loopy message passing carries it to
their lookalikes, against what the word before each of them says: "order" tells that a
number only looks like a phone number. Link weights and words are learned from a
bounded sample of the documents.

A document without pattern matches gains nothing from the field, and strings that
resemble no other mention stay unlabelled.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SAMPLE_ROWS = 2000
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
# A match that cannot begin with a run of characters cannot begin inside it, which keeps the search linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOKALIKE = re.compile(r"(?P<number>[0-9](?:[ ().,/-]{0,2}[0-9]){8,})"
                        r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+ ?[(\[]at[)\]] ?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LONGEST_LOCAL = 1 << 10
_SIGNS = re.compile(r"[^0-9]")
_DIGITS = re.compile(r"[0-9]+")
_STOP = re.compile(r",|\. ")
_MOST_DIGITS = 19  # no number has more
_PREFIX = 3  # digits that another spelling adds, as in 0049 (0)40 for +49 40
_TAIL = 9  # last digits that make two numbers the same mention
_STATES = len(KINDS) + 1  # the last one: no personal data
_ROUNDS = 20
_WORD_BEFORE = re.compile(r"([^\W\d_]+)[^\w]*\Z")
_LONGEST_WORD = 40
_FEWEST_SEEN = 10  # times that a word must stand before a mention to say anything
_MOST_SAID = 4.0


class Span(NamedTuple):
    start: int
    kind: int
    end: int


class Weights(NamedTuple):
    """How strongly linked mentions share a label, how much a mention leans to none, and what words say.

    ``words`` holds, for the word before a mention, the log odds that personal data follows.
    """

    skip: float = 3.0
    chain: float = 0.0
    none: float = 1.0
    words: dict[str, float] = {}


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    past = 0
    for match in _AT_DOMAIN.finditer(text):
        reach = _LONGEST_LOCAL
        while True:  # the part before the sign, however long it is
            first = max(past, match.start() - reach)
            start = _LOCAL_END.search(text, first, match.start()).start()
            if start > first or first == past:
                break
            reach *= 4
        if start < match.start():
            past = match.end()
            yield Span(start, 0, past)


def pattern_spans(text: str) -> list[Span]:
    """Matches of every kind that pass its check, by start and kind; kinds may overlap."""
    spans = [*_emails(text)] if "@" in text else []
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append(Span(match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _SIGNS.sub("", match[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append(Span(match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= len(_SIGNS.sub("", match[0])) <= 15:
                spans.append(Span(match.start(), 3, match.end()))
    return sorted(spans)


def _signature(said: str) -> str:
    said = said.lower()
    if any(c.isalpha() for c in said):
        return re.sub(r" ?[(\[]at[)\]] ?", "@", said)
    return _SIGNS.sub("", said)[-_TAIL:]


def _numbers(text: str, start: int, end: int, known: dict[str, int]) -> Iterator[Span]:
    """The numbers in a stretch of digits and separators, from its end backwards.

    Separators alone do not tell where one number ends and the next begins, so the last digits
    of ``known`` numbers do, with how many digits those have. Digits before them belong to the
    same number if it can be that long with its prefixes written out, and no comma or full stop
    and space parts them. Without any known number, the stretch is one if it is short enough.
    """
    groups = [m.span() for m in _DIGITS.finditer(text, start, end)]
    digits = "".join([text[a:b] for a, b in groups])
    ends = [*accumulate(b - a for a, b in groups)]
    at = [place for place, past in enumerate(ends) if digits[max(0, past - _TAIL):past] in known]
    if not at and len(digits) <= _MOST_DIGITS:
        yield Span(start, len(KINDS), end)
    past = len(digits)
    while at:
        last = at.pop()
        if ends[last] > past:
            continue
        first = bisect_right(ends, ends[last] - _TAIL)
        past = ends[first - 1] if first else 0
        if ends[last] - past > _MOST_DIGITS:
            past = ends[last - 1] if last else 0
            continue
        while at and ends[at[-1]] > past:
            at.pop()
        low = at[-1] + 1 if at else 0
        for place in range(first, low, -1):
            if _STOP.search(text, groups[place - 1][1], groups[place][0]):
                low = place
                break
        before = ends[low - 1] if low else 0
        most = min(_MOST_DIGITS, known[digits[ends[last] - _TAIL:ends[last]]] + _PREFIX)
        if ends[last] - before <= most:
            first, past = low, before
        yield Span(groups[first][0], len(KINDS), groups[last][1])


def _mentions(text: str, spans: list[Span]) -> tuple[list[Span], list[str]]:
    """Pattern matches and the lookalikes between them, in text order, each with its signature."""
    known: dict[str, int] = {}
    for start, _, end in spans:
        signature = _signature(text[start:end])
        known[signature] = max(known.get(signature, 0), len(_SIGNS.sub("", text[start:end])))
    free, reached = [], 0
    for start, end in [*((s.start, s.end) for s in spans), (len(text), len(text))]:
        if start > reached:
            for match in _LOOKALIKE.finditer(text, reached, start):
                if match["number"]:
                    free += _numbers(text, *match.span(), known)
                else:
                    free.append(Span(match.start(), len(KINDS), match.end()))
        reached = max(reached, end)
    found = sorted([*spans, *free])
    return found, [_signature(text[start:end]) for start, _, end in found]


def _skips(signatures: list[str]) -> list[tuple[int, int]]:
    """Each mention linked to the previous one with its signature, so links never outnumber mentions."""
    last: dict[str, int] = {}
    links = []
    for place, signature in enumerate(signatures):
        if signature in last:
            links.append((last[signature], place))
        last[signature] = place
    return links


def _word_before(text: str, start: int) -> str:
    found = _WORD_BEFORE.search(text, max(0, start - _LONGEST_WORD), start)
    return found[1].lower() if found else ""


def field_labels(labels: np.ndarray, signatures: list[str], weights: Weights,
                 odds: np.ndarray | None = None) -> np.ndarray:
    """Each mention's likeliest label after loopy message passing.

    ``odds`` are what the words before the mentions say; one node takes their mean.
    ``labels`` are those of pattern matches, which stay, and "none" for lookalikes. Lookalikes
    with one signature are one node: it leans to none once, and its neighbours in the text pull
    by their share of its mentions. So neither their number nor their distance matters.
    """
    count = len(labels)
    fixed = labels < len(KINDS)
    shared: dict[str, int] = {}
    nodes = np.array([place if known else shared.setdefault(signature, place)
                      for place, (known, signature) in enumerate(zip(fixed.tolist(), signatures))])
    skips = [(place, shared[signatures[place]]) for place in np.flatnonzero(fixed).tolist()
             if signatures[place] in shared]
    chain = np.stack([nodes[:-1], nodes[1:]], axis=1)
    chain = chain[chain[:, 0] != chain[:, 1]]
    links = np.concatenate([np.array(skips, np.int64).reshape(-1, 2), chain])
    ends = np.concatenate([links, links[:, ::-1]])
    half = len(links)
    shares = np.bincount(nodes, minlength=count)[chain].max(axis=1, initial=1)
    strength = np.tile(np.append(np.full(len(skips), weights.skip), weights.chain / shares), 2)
    own = np.zeros((count, _STATES))
    own[:, -1] = weights.none
    if odds is not None:
        own[:, -1] -= np.bincount(nodes, odds, count) / np.maximum(np.bincount(nodes, minlength=count), 1)
    own[fixed] = np.where(np.arange(_STATES) == labels[fixed, None], 0, -50)
    messages = np.zeros((2 * half, _STATES))
    for _ in range(_ROUNDS):
        belief = own.copy()
        np.add.at(belief, ends[:, 1], messages)
        sent = belief[ends[:, 0]] - np.roll(messages, half, axis=0)
        total = np.logaddexp.reduce(sent, axis=1, keepdims=True)
        new = np.logaddexp(total, sent + np.log(np.expm1(strength) + 1e-12)[:, None])
        new -= new.max(axis=1, keepdims=True)
        moved = np.abs(new - messages).max(initial=0)
        messages = (messages + new) / 2
        if moved < 1e-3:
            break
    belief = own.copy()
    np.add.at(belief, ends[:, 1], messages)
    return belief.argmax(axis=1)[nodes]


def find_spans(text: str, weights: Weights) -> tuple[list[Span], list[Span]]:
    """The pattern matches of a text, and the spans that the random field adds."""
    spans = pattern_spans(text)
    if not spans:
        return [], []
    mentions, signatures = _mentions(text, spans)
    labels = np.array([m.kind for m in mentions])
    known = {signature for m, signature in zip(mentions, signatures) if m.kind < len(KINDS)}
    alike = [m.kind == len(KINDS) and signature in known for m, signature in zip(mentions, signatures)]
    if not any(alike):
        return spans, []
    odds = np.array([weights.words.get(_word_before(text, m.start), 0.0) for m in mentions])
    found = field_labels(labels, signatures, weights, odds)
    return spans, [Span(m.start, int(kind), m.end) for m, kind, like in zip(mentions, found, alike)
                   if like and kind < len(KINDS)]


def learn(texts: list[str | None]) -> Weights:
    """Link weights by how often linked pattern matches agree, as log odds against chance.

    Words get the log odds of standing before a pattern match, against standing before a
    lookalike that resembles none; rare words say nothing.
    """
    agree = defaultdict(lambda: [1, 1])
    words = defaultdict(lambda: [0, 0])
    for text in texts:
        spans = pattern_spans(text or "")
        mentions, signatures = _mentions(text or "", spans)
        known = [(m.kind, s) for m, s in zip(mentions, signatures) if m.kind < len(KINDS)]
        resembled = {signature for _, signature in known}
        for mention, signature in zip(mentions, signatures):
            if mention.kind < len(KINDS) or signature not in resembled:
                words[_word_before(text, mention.start)][mention.kind < len(KINDS)] += 1
        for name, links in (("skip", _skips([s for _, s in known])),
                            ("chain", zip(range(len(known)), range(1, len(known))))):
            for a, b in links:
                agree[name][known[a][0] == known[b][0]] += 1
    odds = {name: float(np.log(same / other * (len(KINDS) - 1))) for name, (other, same) in agree.items()}
    others, matches = (sum(counts[n] for counts in words.values()) + 2 for n in (0, 1))
    said = {word: float(np.clip(np.log((yes + 1) / matches) - np.log((no + 1) / others), -_MOST_SAID, _MOST_SAID))
            for word, (no, yes) in words.items() if word and yes + no >= _FEWEST_SEEN}
    return Weights(skip=max(odds.get("skip", 0), Weights().skip), chain=min(max(odds.get("chain", 0), 0), 0.5), words=said)


def with_spans(documents: DataFrame, weights: Weights, text: str = "text", column: str = "personal") -> DataFrame:
    """The rows with ``column`` (replaced if it exists): every span's kind, start, end (in code
    points, end exclusive) and whether the random field added it, by start and kind. A NULL text
    has none; equal texts have equal spans."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("added", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(text):
                spans, more = find_spans(value.as_py() or "", weights)
                rows.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "added": added}
                             for s, added in sorted([(s, False) for s in spans] + [(s, True) for s in more])])
            yield batch.set_column(batch.schema.get_field_index(column), column, pa.array(rows, kind))

    wide = documents.withColumn(column, F.lit(None).cast(
        "array<struct<kind: string, start: bigint, end: bigint, added: boolean>>"))
    return wide.mapInArrow(run, wide.schema)


def learned_weights(documents: DataFrame, rows: int = SAMPLE_ROWS) -> Weights:
    """Weights from at most ``rows`` documents, drawn by a hash of their ids."""
    sample = documents.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(rows)
    found = documents.select("doc_id", "text").join(F.broadcast(sample.distinct()), "doc_id")
    return learn([r.text for r in found.orderBy(F.xxhash64("doc_id"), "text").limit(rows).collect()])


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: pattern matches by kind, a digest of them, and all spans as text."""
    found = with_spans(documents.select("doc_id", "text"), learned_weights(documents)).drop("text")
    base = F.filter("personal", lambda s: ~s["added"])
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("personal")).alias("spans"))


def masked(documents: DataFrame, weights: Weights) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in ``[email]``.

    Overlapping spans are masked as one, named after the first. NULL texts stay NULL.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py()
                parts, past = [], 0
                for span in sorted(sum(find_spans(text or "", weights), [])):
                    if span.start >= past:
                        parts += [text[past:span.start], f"[{KINDS[span.kind]}]"]
                    past = max(past, span.end)
                rows.append("".join([*parts, text[past:]]) if parts else text)
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(rows, batch.schema.field(place).type))

    return documents.mapInArrow(run, documents.schema)
