"""Formatted chats read back exactly, and the loss mask covers the assistant's texts alone."""

import hashlib
import random

from tendero.llm.chat_format import (conversation_digests, escape, format_conversations, read_learned,
                                     read_turns, read_vocabulary, unescape)

# Made-up chat turns that hold control strings, broken ones and escapes.
PIECES = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "<\\|", "<", "|", "\\", "hi", " ", "\n", "é",
          "\U0001F600", "<|endoftext|>"]


def test_escaping_is_reversible():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 8)))
        assert unescape(escape(text)) == text
        assert "<|" not in escape(text)


def test_turns_and_mask_read_back(spark):
    rng = random.Random(2)
    rows, expected = [], {}
    for conv in range(60):
        turns = [(rng.choice(["user", "assistant", "system", "<|im_sep|>", None]),
                  rng.choice([None, "", "".join(rng.choices(PIECES, k=9))])) for _ in range(rng.randint(1, 9))]
        expected[conv] = [(role or "", text or "") for role, text in turns]
        rows += [(conv, turn, role, text, "extra") for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    result = format_conversations(chats, read_vocabulary())
    digests = {r.conv_id: r for r in conversation_digests(result).collect()}
    for row in result.collect():
        turns = expected[row.conv_id]
        assert read_turns(row.formatted) == turns
        learned = [text for role, text in turns if role == "assistant" and text]
        assert read_learned(row.formatted, row.starts, row.ends, row.loss) == learned
        assert digests[row.conv_id].loss_sha256 == hashlib.sha256("".join(learned).encode()).hexdigest()
        assert digests[row.conv_id].n_turns == len(turns)
    assert format_conversations(chats.limit(0), read_vocabulary()).count() == 0
