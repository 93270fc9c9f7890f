"""Byte-level BPE over a published rank file, run by sentencepiece.

The rank file (one base64 token and its rank per line) is serialised directly
as a sentencepiece BPE model: every token becomes a piece written in the
byte-level alphabet, one printable character per byte, with its negative rank as
score and with identity normalisation. Sentencepiece then merges in rank order.
Texts are split by the vocabulary's split pattern first and every match is
encoded on its own; decoding looks the ids' bytes up and joins them.

The model is about a megabyte and travels inside the task. Memory per task is
one Arrow batch of texts plus a bounded cache of recent matches.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.texts import byte_view, runs

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"
CACHED_MATCHES = 150_000
_UNKNOWN = "⁇"
_LATIN_END = 0x250
Pass = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def byte_alphabet() -> str:
    """A printable character for each byte: Latin-1's own where it has one, else from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in shown else next(others)) for b in range(256))


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in rank order; ranks must run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[rank] for rank in range(len(ranked))]


def _field(number: int, value: bytes | str | int | float) -> bytes:
    """One protocol-buffer field: text and messages by length, floats fixed, integers below 128."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + bytes([value])
    value = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes(out) + bytes([value])


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A BPE model whose piece ids are the tokens' ranks, with one unknown piece after them."""
    alphabet = byte_alphabet()
    pieces = [_field(1, _field(1, token.decode("latin-1").translate(alphabet))
                     + _field(2, -float(rank))) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, _field(1, _UNKNOWN) + _field(2, 0.0) + _field(3, 2)))
    trainer = _field(3, 2) + b"".join(
        _varint(number << 3) + b"\xff" * 9 + b"\x01" for number in (41, 42, 43)) + _field(45, _UNKNOWN)
    trainer += _varint(40 << 3) + _varint(len(tokens))
    normalizer = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """All matches of a split pattern in a text.

    Texts in Latin letters only, the bulk of most corpora, take the standard library's faster
    matcher, with the pattern's letter, number and space classes listed in full.
    """
    spelled = pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"[^\p{White_Space}]")
    latin = "".join(map(chr, range(_LATIN_END)))
    narrow = spelled
    for name in ("L", "N", "White_Space"):
        listed = "".join(map(re.escape, regex.findall(rf"\p{{{name}}}", latin)))
        narrow = regex.sub(rf"(\[[^]]*)\\p{{{name}}}", lambda m: m[1] + listed, narrow)
        narrow = narrow.replace(rf"\p{{{name}}}", f"[{listed}]")
    beyond = re.compile(f"[^\0-{chr(_LATIN_END - 1)}]").search
    fast, full = re.compile(narrow).findall, regex.compile(spelled).findall
    return lambda text: full(text) if beyond(text) else fast(text)


class Encoder:
    """Encodes texts with a serialised model, each match of the split pattern by itself.

    Ids of recent matches are kept as packed integers, so a frequent word is merged once.
    """

    def __init__(self, model: bytes, pattern: str):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.matches = splitter(pattern)
        self.alphabet = byte_alphabet()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.matches(text) for text in texts]
        new = [*set().union(*split).difference(self.known)]
        shown = [match.encode().decode("latin-1").translate(self.alphabet) for match in new]
        packed = (struct.pack(f"{len(ids)}i", *ids) for ids in self.pieces.encode(shown, num_threads=1))
        self.known.update(zip(new, packed))
        rows = [np.frombuffer(b"".join(map(self.known.__getitem__, matches)), np.int32)
                for matches in split]
        if len(self.known) > CACHED_MATCHES:
            self.known.clear()
        return rows


def _encoding(tokens: list[bytes], text: str, ids: str, pattern: str) -> Pass:
    """A pass over Arrow batches that fills the ``ids`` column, a run of texts at a time."""
    model = sentencepiece_model(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model, pattern)
        for batch in batches:
            texts = batch.column(text)
            for first, last in runs(byte_view(texts)[1]):
                part = batch.slice(first, last - first)
                rows = encoder.encode([t or "" for t in part.column(text).to_pylist()])
                lengths = np.cumsum([0, *map(len, rows)], dtype=np.int32)
                flat = np.concatenate(rows)
                yield part.set_column(part.schema.get_field_index(ids), ids, pa.ListArray.from_arrays(
                    pa.array(lengths), pa.array(flat)))
    return run


def _decoding(tokens: list[bytes], ids: str, decoded: str) -> Pass:
    """A pass over Arrow batches that fills the ``decoded`` column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [b"".join(map(tokens.__getitem__, row or ()))
                    for row in (scalar.values.to_numpy(zero_copy_only=False).tolist()
                                if scalar.is_valid else () for scalar in batch.column(ids))]
            yield batch.set_column(batch.schema.get_field_index(decoded), decoded,
                                   pa.array(rows, pa.binary()))
    return run


def encode(documents: DataFrame, tokens: list[bytes], text: str = "text", ids: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The rows with their texts' token ids in column ``ids`` (replaced if it exists).

    NULL and empty texts give an empty list. Special tokens in a text are ordinary text. Every row
    is encoded by itself, repeated ones too.
    """
    wide = documents.withColumn(ids, F.lit(None).cast("array<int>"))
    return wide.mapInArrow(_encoding(tokens, text, ids, pattern), wide.schema)


def decode(encoded: DataFrame, tokens: list[bytes], ids: str = "ids",
           decoded: str = "decoded") -> DataFrame:
    """The rows with the bytes of their token ids in column ``decoded`` (replaced if it exists).

    A NULL list decodes to no bytes; NULL or unknown ids inside a list raise an error.
    """
    wide = encoded.withColumn(decoded, F.lit(None).cast("binary"))
    return wide.mapInArrow(_decoding(tokens, ids, decoded), wide.schema)


def encode_and_decode(documents: DataFrame, tokens: list[bytes], text: str = "text", ids: str = "ids",
                      decoded: str = "decoded", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``encode`` and then ``decode``, in one Python worker per task instead of two."""
    to_ids, to_bytes = _encoding(tokens, text, ids, pattern), _decoding(tokens, ids, decoded)
    wide = documents.withColumn(ids, F.lit(None).cast("array<int>")).withColumn(
        decoded, F.lit(None).cast("binary"))
    return wide.mapInArrow(lambda batches: to_bytes(to_ids(batches)), wide.schema)


def encoding_report(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its token count, a digest of its ids and one of the decoded bytes."""
    tokens = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encode_and_decode(documents.select("doc_id", "text"), tokens).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
