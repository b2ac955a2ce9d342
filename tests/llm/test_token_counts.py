"""Token counts against the tokenizers library, on whole texts and on every prefix."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from offerlens.llm.token_counts import PrefixCounter, count_tokens
from tokenizers import Tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
COUNTER = PrefixCounter(open(PATH, encoding="utf-8").read())

TEXTS = [
    "",
    " ",
    "The quick brown fox; it's we're they'll 'special' 'll 'r",
    "a   b\n\n  c \t\n d   ",
    "été naïve Straße 漢字かな交じり文 🙂👩‍👩‍👧 ½ ٣٤",
    "before <|endoftext|>after<|endoftext|><|endoftext|> <|endof",
    "======== -------- " + "x" * 300 + " " * 200 + "0123456789" * 20,
    "zero​width nbsp　ideographic\x85next\x1cfs ls",
]


def library(text):
    return len(LIBRARY.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("text", TEXTS)
def test_every_prefix(text):
    counts = COUNTER.prefix_counts(text)
    assert counts.tolist() == [library(text[:i]) for i in range(len(text) + 1)]


@given(st.text(st.sampled_from("aetnos  \n'rels<|endoftxt>09é漢.,-"), max_size=40))
@settings(max_examples=300, deadline=None)
def test_every_prefix_of_random_texts(text):
    assert COUNTER.prefix_counts(text).tolist() == [library(text[:i]) for i in range(len(text) + 1)]


def test_every_character_is_split_alike():
    odd = []
    for start in range(0, 0x30000, 64):
        chars = [chr(x) for x in range(start, start + 64) if not 0xD800 <= x < 0xE000]
        text = "".join(f"a{c}b1{c}2.{c}  {c}{c}\n" for c in chars)
        if COUNTER.prefix_counts(text)[-1] != library(text):
            odd += [hex(ord(c)) for c in chars if COUNTER.prefix_counts(t := f"a{c}b1{c}2.{c}  {c}{c}\n")[-1] != library(t)]
    assert odd == []


def test_documents(spark):
    words = random.Random(1).choices(["the", "password", "naïve", "running", "x1"], k=30_000)
    texts = [None, "", " ".join(words), " ".join(words), "short one"]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    rows = count_tokens(df, PATH, limit=10, keep_prefixes=True).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        text = text or ""
        assert row.n_bytes == len(text.encode()) and row.n_tokens == library(text)
        assert library(text[: row.limit_chars]) <= 10
        assert row.limit_chars == len(text) or row.prefix_tokens[row.limit_chars + 1] > 10
    assert count_tokens(df.limit(0), PATH).count() == 0
