"""Pattern matches against plain regular expressions, and what the random field adds.

All emails, addresses and numbers here are made up for the tests.
"""

import itertools
import random
import re
import time

import numpy as np

from tendero.llm.personal_data import (Weights, field_labels, find_spans, learn, learned_weights, luhn, masked,
                                       pattern_spans, personal_data_report)

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits or "0"),
                    "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((match.start(), order, match.end()))
    return sorted(found)


def test_matches_equal_plain_patterns():
    rng = random.Random(9)
    pieces = ["a@b.c", "@", ".", "x", "1", "23", "256", "1.2.3.4", "+", " ", "-", "(", ")", "4111111111111111",
              "+1 (040) 555-0631", "é", "_", "%", "00000000"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert [tuple(s) for s in pattern_spans(text)] == plain_spans(text), text
    long = "a" * 5000 + "@b.c"
    assert [tuple(s) for s in pattern_spans(long)] == [(0, 0, 5004)]


def test_labels_reach_distant_mentions_only():
    text = "call +1 (040) 555-0631 now. " + "word " * 500 + "again 1 040 555-0631; other 123456789012"
    spans, added = find_spans(text, Weights())
    assert [text[s.start:s.end] for s in spans] == ["+1 (040) 555-0631"]
    assert [text[s.start:s.end] for s in added] == ["1 040 555-0631"]
    assert find_spans("number 123456789012 and 123456789012", Weights()) == ([], [])


def test_every_repeat_of_a_number_is_found():
    bare = "then 1 040 555-0631; and 10.0.0.7 or "
    text = "call +1 (040) 555-0631 now. " + bare * 50
    for weights in (Weights(), Weights(skip=8.0), Weights(chain=0.5)):
        spans, added = find_spans(text, weights)
        assert len(spans) == 51
        assert [(text[s.start:s.end], s.kind) for s in added] == [("1 040 555-0631", 3)] * 50


def test_numbers_in_lists_are_told_apart():
    full = "call +49 40 555-0631 or +49 (40) 555-0632; card 4111 1111 1111 1111. "
    for listed, wanted in {
        "040 555-0631, 040 555-0632": ["040 555-0631", "040 555-0632"],
        "405550631, 405550632": ["405550631", "405550632"],
        "040/5550631/040/5550632": ["040/5550631", "040/5550632"],
        "040 555 0631 040 555 0632 040 555 0633": ["040 555 0631", "040 555 0632"],
        "040 555 0633, 0049 (0)40 555 0632, 12": ["0049 (0)40 555 0632"],
        "12, 040 555 0631": ["040 555 0631"],
        "040 555-0631 10.0.0.7": ["040 555-0631"],
        "10.0.0.7, 040 555-0631": ["040 555-0631"],
        "4111/1111/1111/1111, 040 5550631": ["4111/1111/1111/1111", "040 5550631"],
        "99999999999999405550631": [],
        "040 555 0633, 040 555 0634": [],
    }.items():
        text = full + "word " * 9 + listed
        assert [text[s.start:s.end] for s in find_spans(text, Weights())[1]] == wanted, listed


def test_words_before_a_number_decide():
    # Made-up messages: phone numbers follow "call", order numbers "order"; some orders end like a phone number.
    seen = [f"call +49 40 {555000 + i} or order {7_000_000_000 + 37 * i}" for i in range(300)]
    weights = learn(seen)
    assert weights.words["order"] < -2 and weights.words["call"] > 1
    text = "call +49 40 5550631 today. You may call 0405550631 about it; "
    for rest, wanted in ("or call 0405550631.", ["0405550631"] * 2), ("", ["0405550631"]):
        assert [text[s.start:s.end] for s in find_spans(text + rest, weights)[1]][:1] == wanted[:1]
    other = "call +49 40 5550631 today. We sent order 0405550631 out."
    assert find_spans(other, weights)[1] == [] and len(find_spans(other, Weights())[1]) == 1


def test_field_equals_exact_inference_on_small_cases():
    rng = random.Random(2)
    compared = 0
    for _ in range(300):
        count = rng.randint(2, 5)
        signatures = [rng.choice("ab") for _ in range(count)]
        labels = np.array([rng.choice([0, 3, 4, 4]) for _ in range(count)])
        odds = np.array([rng.uniform(-4, 2) for _ in range(count)])
        weights = Weights(skip=rng.uniform(1, 5))
        free = sorted({s for s, label in zip(signatures, labels) if label == 4})
        said = {s: np.mean([o for o, t, label in zip(odds, signatures, labels) if t == s and label == 4]) for s in free}
        scores = {}
        for chosen in itertools.product(range(5), repeat=len(free)):  # every labelling of the free nodes
            given = dict(zip(free, chosen))
            total = sum(weights.none - said[s] for s in free if given[s] == 4)
            total += sum(weights.skip for s, label in zip(signatures, labels) if label < 4 and given.get(s) == label)
            scores[chosen] = np.exp(total)
        found = field_labels(labels, signatures, weights, odds)
        for place, signature in enumerate(free):
            belief = np.zeros(5)
            for chosen, score in scores.items():
                belief[chosen[place]] += score
            best = np.sort(belief)
            if best[-1] > 1.01 * best[-2]:
                compared += 1
                assert {found[i] for i in range(count) if signatures[i] == signature and labels[i] == 4} == {belief.argmax()}
    assert compared > 200


def test_long_runs_take_linear_time():
    start = time.process_time()
    for run in ("7", "a", "1.", "7 ", "a@", "+1 ", "1(", "a1", "a ("):
        find_spans("x@y.zz +1 (040) 555-0631 " + run * (1_000_000 // len(run)), Weights())
    assert time.process_time() - start < 30


def test_report_and_masking(spark):
    rows = [(1, "mail a.b@c.de or a.b (at) c.de", "x"), (2, None, None), (3, "", None), (3, "", None),
            (4, "+1 (040) 555-0631 " * 3000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal string")
    found = {r.doc_id: r for r in personal_data_report(docs).collect()}
    assert (found[1].n_email, found[1].spans) == (1, "email:5:13,email:17:30")
    assert (found[2].n_email, found[2].spans) == (0, "")
    assert found[4].n_phone == 3000
    clean = masked(docs, learned_weights(docs))
    assert clean.columns == docs.columns and clean.count() == 5
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[1] == "mail [email] or [email]" and texts[2] is None and texts[3] == ""
    assert texts[4] == "[phone] " * 3000
    assert personal_data_report(docs.limit(0)).count() == 0
