"""Token ids equal tiktoken's over the same rank file, and decoding gives the text back."""

import os
import random

import tiktoken

from tendero.llm.byte_bpe import (RANK_FILE, SPLIT_PATTERN, decode, encode, encode_and_decode, encoding_report,
                                  read_ranks)


def test_ids_equal_tiktoken_and_decode_back(spark):
    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    expected = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
    rng = random.Random(5)
    letters = [" ", " ", "\n", "'s", "'", "a", "the", "é", "\x1c", "\x85", " ", "\U0001F600", "Ж",
               "12", "²", "!", "⁇", "\0", "<|endoftext|>"]
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(400)]
    texts += [None, "", "  ", "ab " * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id long, text string")
    result = decode(encode(rows, tokens), tokens).collect()
    assert len(result) == 2 * len(texts)
    for row in result:
        assert row.ids == expected.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert sorted(encode_and_decode(rows, tokens).collect(), key=str) == sorted(result, key=str)
    assert encoding_report(rows.limit(0)).count() == 0
