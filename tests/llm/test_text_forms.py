"""Byte-pair encoding and fill-in-the-middle against direct computations on made-up texts."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from adcohort.llm import fill_in_middle
from adcohort.llm.byte_pairs import SPLIT, BytePairs, decode_tokens, encode_texts

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
needs_ranks = pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the vocabulary file")
SCHEMA = "doc_id long, text string, n string, form string, ids string"


def made_up_texts(seed, n, signs="ab  \n\t\x1c\x85é１½ﬁ😀12.,'s'tll<>中文字ไทย​"):
    draw = random.Random(seed)
    return ["".join(draw.choice(signs) for _ in range(draw.randrange(50))) for _ in range(n)]


def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@needs_ranks
def test_encoding_equals_the_library():
    pairs = BytePairs(RANKS)
    texts = [*made_up_texts(1, 3000), "x" * 20_000, " " * 3_000 + "a", "ab" * 3_000, "information " * 500]
    encode = library(pairs.ranks).encode_ordinary
    found = [ids for batch in pairs.encode(texts[i:i + 500] for i in range(0, len(texts), 500)) for ids in batch]
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encode(text)


def test_ranks_in_any_order(tmp_path):
    """Vocabularies that no training gives, where joins turn up after their turn."""
    draw = random.Random(5)
    for trial in range(30):
        tokens = {bytes([x]) for x in range(256)}
        while len(tokens) < 290:
            tokens.add(bytes(draw.choice(b"abc") for _ in range(draw.randrange(2, 6))))
        order = draw.sample(sorted(tokens), len(tokens))
        path = tmp_path / f"{trial}.tiktoken"
        path.write_bytes(b"".join(b"%s %d\n" % (base64.b64encode(t), i) for i, t in enumerate(order)))
        pairs = BytePairs(str(path))
        texts = made_up_texts(trial, 300, "abc")
        encode = library(pairs.ranks).encode_ordinary
        for text, ids in zip(texts, next(pairs.encode([texts])), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == encode(text)


@needs_ranks
def test_encoding_of_odd_rows(spark):
    texts = {i: text for i, text in enumerate(["Some text.", None, "", *made_up_texts(3, 200)])}
    rows = [(i, text, "clashing", None, "name") for i, text in [*texts.items(), (0, texts[0])]]
    docs = spark.createDataFrame(rows, SCHEMA)
    coded = docs.select("doc_id", encode_texts(docs.text, RANKS).alias("tokens"))
    found = coded.select("doc_id", "tokens", decode_tokens(coded.tokens, RANKS).alias("text")).collect()
    assert len(found) == len(rows) and all(bytes(r.text).decode() == (texts[r.doc_id] or "") for r in found)
    assert docs.limit(0).select(encode_texts(docs.text, RANKS)).count() == 0


def test_rank_index_is_exact():
    draw = np.random.default_rng(3)
    for n in (1, 2, 3, 50, 5000):
        for spread in (1, 40, 100_000):
            offsets = np.concatenate(([0], np.cumsum(draw.integers(1, spread + 1, n - 1))))
            index = fill_in_middle.RankIndex(offsets)
            assert (index.offsets(np.arange(n)) == offsets).all() and index.missed.dtype == np.int8
    assert len(fill_in_middle.RankIndex(np.arange(0, 90_000, 9)).starts) == 1


def expected_form(key, text, spm_rate):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    one, two, _, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:first], lines[first:second], lines[second:]))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if order % 100 < spm_rate:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_slicing(spark):
    texts = [*made_up_texts(2, 500, "ab\n\n é😀<PSM>"), None, "", "\n", "<P>", "a" * 70_000 + "\n" * 9_000 + "é" * 70_000]
    rows = [(i or None, t, "clashing", "name", "") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-3:], SCHEMA)
    for spm_rate in (50, 0):
        moved = fill_in_middle.rearrange(docs, spm_rate=spm_rate)
        found = moved.withColumn("restored", fill_in_middle.restore(moved.output, moved.form)).collect()
        assert len(found) == len(rows) + 3
        for r in found:
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected_form(r.doc_id, r.text, spm_rate)
            assert r.restored == (r.text or "")
    assert {r.form for r in fill_in_middle.rearrange(docs, rate=0).collect()} == {"plain"}
    assert fill_in_middle.rearrange(docs.limit(0)).count() == 0
