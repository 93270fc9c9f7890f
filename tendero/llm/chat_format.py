"""Chats as training text, with a loss mask over exactly the assistant's words.

A conversation becomes one string,
``<|im_start|>role<|im_sep|>text<|im_end|>`` per turn. Control strings inside a
role or text are escaped: every ``<`` that backslashes and a bar follow gets one
more backslash, which reading back takes away again. The whole string is encoded
once, with character offsets; the assistant texts' spans, sorted, are found among
the token spans by binary search. The three control strings are single tokens
on both sides of each text, so no token reaches over a text's edge.

A conversation is one document, gathered in one row; memory per task is a few
hundred of them.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
VOCABULARY = "byte_bpe_50k.json"
FORMATTED = ("conv_id BIGINT, formatted STRING, ids ARRAY<INT>, starts ARRAY<INT>, "
             "ends ARRAY<INT>, loss ARRAY<BOOLEAN>")
_CONVERSATIONS_AT_ONCE = 64


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's string, and where each learned text lies in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(starts: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in a span; both are sorted."""
    edges = np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2), "left")
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, edges[:, 0], 1)
    np.add.at(change, edges[:, 1], -1)
    return np.cumsum(change)[:-1] > 0


def tokenizer(vocabulary: str) -> Tokenizer:
    """A ``tokenizers`` vocabulary (its JSON text) with the three control tokens added."""
    found = Tokenizer.from_str(vocabulary)
    found.add_special_tokens([AddedToken(t, normalized=False) for t in (START, SEPARATOR, END)])
    return found


def format_conversations(turns: DataFrame, vocabulary: str) -> DataFrame:
    """One row per ``conv_id``: the string, its tokens with their offsets, and the loss mask.

    Turns go by ``turn``, equal ones by role and text; repeated rows stay repeated turns. A NULL
    role or text is empty. Other columns are not read.
    """
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = tokenizer(vocabulary)
        for batch in batches:
            for first in range(0, batch.num_rows, _CONVERSATIONS_AT_ONCE):
                part = batch.slice(first, _CONVERSATIONS_AT_ONCE)
                rendered = [render([(t["role"], t["text"]) for t in row])
                            for row in part.column("turns").to_pylist()]
                encoded = encoder.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                offsets = [np.array(e.offsets, np.int32).reshape(-1, 2) for e in encoded]
                masks = [loss_mask(o[:, 0], spans) for o, (_, spans) in zip(offsets, rendered)]
                yield pa.record_batch([
                    part.column("conv_id"), pa.array([text for text, _ in rendered]),
                    pa.array([e.ids for e in encoded], pa.list_(pa.int32())),
                    pa.array([o[:, 0] for o in offsets], pa.list_(pa.int32())),
                    pa.array([o[:, 1] for o in offsets], pa.list_(pa.int32())),
                    pa.array(masks, pa.list_(pa.bool_()))],
                    names=["conv_id", "formatted", "ids", "starts", "ends", "loss"])

    return conversations.mapInArrow(run, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that a formatted string was made from."""
    return [tuple(map(unescape, turn.removeprefix(START).split(SEPARATOR)))
            for turn in formatted.split(END)[:-1]]


def read_learned(formatted: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> list[str]:
    """The text under each unbroken run of the loss mask."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], loss, [False]]).astype(np.int8)))
    return [unescape(formatted[starts[a]:ends[b - 1]]) for a, b in zip(edges[::2], edges[1::2])]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text under the mask, read back from
    the formatted output."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = [batch.column(n) for n in ("conv_id", "formatted", "starts", "ends", "loss")]
            for conv_id, text, *arrays in zip(*columns):
                text = text.as_py()
                turns = read_turns(text)
                learned = "".join(read_learned(
                    text, *(a.values.to_numpy(zero_copy_only=False) for a in arrays)))
                listed = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((conv_id.as_py(), len(turns), hashlib.sha256(listed.encode()).hexdigest(),
                             len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            yield pa.record_batch(list(map(pa.array, zip(*rows))), names=[
                "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(run, "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, "
                                     "loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT")


def read_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The default vocabulary's JSON text, about two megabytes."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()
