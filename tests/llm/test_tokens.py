"""Token counts and byte pair encoding against the tokenizer libraries, on made-up texts."""

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerlake.llm.byte_pairs import PATTERN, BytePairs, decode_ids, encode_texts, read_ranks
from ledgerlake.llm.token_counts import count_tokens

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def made_up_texts():
    """Random words of several scripts, special strings and unusual white space, made up for the test."""
    rnd = random.Random(4)
    parts = ["the", "ing", "Über", "straße", "ΑΣ", "İx", "漢字", "é", "́", "1234", "don't", "!!", "<|endoftext|>", "<|startoftext|>x", "a\x1cb", "\xa0", " ",
             "　y", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x85", "🙂", "aaaaaaaa", "--------", "_", "​", "ﬁ", "\x00"]
    texts = ["".join(rnd.choice(parts) + rnd.choice(["", " ", " ", "\n"]) for _ in range(rnd.randint(1, 60))) for _ in range(400)]
    return [*texts, None, "", " ", "\n\n", "x" * 3000, "ab " * 20000, "".join(rnd.choice("abcdefgh") for _ in range(3000)), texts[0]]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, N_Tokens string").repartition(3)


def test_counts_are_those_of_the_library(spark):
    path, texts = os.path.join(FOLDER, "word_bpe_49k.json"), made_up_texts()
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in count_tokens(frame(spark, texts), path, limit=100, frequent=20).collect()}
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 100), repr(text)[:300]
    assert count_tokens(frame(spark, texts).limit(0), path).count() == 0


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark):
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"):
        ranks, texts = read_ranks(os.path.join(FOLDER, name)), made_up_texts()
        library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for r in decode_ids(encode_texts(frame(spark, texts), ranks), ranks).collect():
            text = texts[r.doc_id] or ""
            assert np.frombuffer(bytes(r.ids), "<u4").tolist() == library.encode_ordinary(text), repr(text)[:300]
            assert bytes(r.decoded).decode() == text and r.n_tokens == len(r.ids) // 4


def test_appends_and_edits_equal_a_new_encoding():
    pairs = BytePairs(read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")))
    rnd = random.Random(6)
    word = lambda n: "".join(rnd.choice(["th", "er", "ing", "a", "z", "ö", "aa"]) for _ in range(n)).encode()
    for _ in range(30):
        data, table = word(300), []
        pairs.extend(table, data[:100])
        pairs.extend(table, data)
        start = rnd.randint(0, len(data))
        end, new = rnd.randint(start, len(data)), word(rnd.randint(0, 5))
        got, changed = pairs.replace(table, data, start, end, new)
        whole = []
        pairs.extend(whole, changed)
        assert got == whole and b"".join(pairs.tokens[i] for i in pairs.ids(got)) == changed == data[:start] + new + data[end:]
