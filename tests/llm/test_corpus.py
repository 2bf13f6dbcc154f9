"""Corpus operators against direct computations on small, made-up rows."""

import collections
import hashlib
import math
import os
import random
import re
import sys
import tracemalloc

import pyarrow as pa
import pytest

import corpus_pipeline
from adcohort.llm import (decontamination, license_scan, near_duplicates, quality_classifier,
                          repeated_passages, segmentations, sharding, token_counts)
from adcohort.llm.suffix_groups import suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def prose(seed: int, n: int) -> str:
    """Invented words, so that texts share nothing by chance."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeilmnorstu") for _ in range(draw.randrange(2, 9))) for _ in range(n))


LONG = prose(1, 300)
TEXTS = {
    1: LONG, 2: LONG, 3: LONG.replace(LONG.split()[150], "changed"), 4: prose(2, 200),
    5: None, 6: "", 7: "one", 8: prose(3, 60) + " " + " ".join(LONG.split()[:90]) + " é😀",
    9: prose(4, 80) + " All rights reserved. Licensed under CC BY-NC 4.0.", 10: "a b c " * 40,
    11: "x" * 3000, None: prose(5, 70),
}


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    rows = [(i, t, None if i == 4 else "en", "s", len(t or ""), "clashing", "name") for i, t in TEXTS.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_near_duplicates_join_copies_and_edits(docs):
    keyed = docs.selectExpr("monotonically_increasing_id() as key", "doc_id", "text")
    classes = {r.doc_id: r for r in near_duplicates.duplicate_classes(keyed).collect()}
    assert [classes[i].class_id for i in (1, 2, 3, 4, 5, 8)] == [1, 1, 1, 4, 5, 8]
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS) - 2


def test_near_duplicates_equal_all_pairs(spark):
    # Made-up copies of one text with so many edits that most are alike, but under the limit.
    draw, base, texts = random.Random(5), prose(20, 150).split(), ["", "one", "one two"]
    for i in range(150):
        words = list(base if i % 3 else texts[-1].split())
        for _ in range(draw.randrange(1, 6)):
            words[draw.randrange(len(words) // (1 + i % 2)) if len(words) > 9 else 0] = draw.choice(("new", "word", str(i)))
        texts.append(" ".join(words if len(words) > 9 else base))
    bags = [collections.Counter(tuple(t.split()[k:k + 5]) for k in range(max(1, len(t.split()) - 4))) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if texts[a] == texts[b] or texts[b] and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    rows = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "key long, doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(rows).collect()}
    assert len(set(component)) > 10 and found == dict(enumerate(component))
    assert near_duplicates.duplicate_classes(rows.filter("false")).count() == 0


def test_texts_with_words_of_their_own_are_not_compared(spark):
    # Made-up edits of one text that share most shingles, but each has over a fifth of its own.
    base, rows = prose(60, 200).split(), []
    for i in range(40):
        words = list(base)
        for k in range(i % 20, 200, 20):
            words[k] = f"own{i}"
        rows.append((bytes([i]), " ".join(words), 196, bytes([i])))
    nodes = spark.createDataFrame(rows, "digest binary, text string, weight long, component binary")
    assert near_duplicates.leading_shingles(nodes.drop("text"), nodes.select("digest", "text")).count() == 0


def test_repeats_equal_brute_force(docs):
    keyed = docs.selectExpr("monotonically_increasing_id() as key", "doc_id", "text")
    texts = {i: (t or "").encode() for i, t in TEXTS.items()}
    starts = collections.Counter(t[k:k + 400] for t in texts.values() for k in range(len(t) - 399))
    for row in repeated_passages.without_repeats(keyed).collect():
        data, gone = texts[row.doc_id], set()
        for k in range(len(data) - 399):
            if starts[data[k:k + 400]] > 1:
                gone |= set(range(k, k + 400))
        rest = bytes(b for k, b in enumerate(data) if k not in gone)
        assert (row.n_removed, row.kept_sha256) == (len(gone), hashlib.sha256(rest).hexdigest())
    assert repeated_passages.cut_repeats(docs).columns == docs.columns


def test_rows_keep_their_keys_when_files_are_split_anew(spark, docs):
    items = spark.createDataFrame([(0, " ".join(TEXTS[4].split()[:40]))], "item_id long, text string")
    setting = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(setting)
    try:
        # The first scan runs in the call, the last one when the rows are collected.
        spark.conf.set(setting, "1g")
        results = [near_duplicates.keep_one(docs), repeated_passages.cut_repeats(docs),
                   decontamination.keep_clean(docs, items)]
        spark.conf.set(setting, "0")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        one, cut, clean = ({r.doc_id: r.text for r in x.collect()} for x in results)
    finally:
        spark.conf.set(setting, before)
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert one == {i: t for i, t in TEXTS.items() if i not in (2, 3)}
    assert cut.keys() == TEXTS.keys() and all(cut[i] == TEXTS[i] for i in (4, 5, 6, 7, 9, None)) and cut[1] == ""
    assert clean == {i: t for i, t in TEXTS.items() if i != 4}


def test_suffix_array_equals_sorting():
    draw = random.Random(3)
    for _ in range(2000):
        text = [draw.randrange(3) for _ in range(draw.randrange(12))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_license_places(docs):
    row = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (row[9].n_base, row[9].base_labels, row[9].labels) == (2, "cc-by,reserved", "cc-by,cc-by-nc-4.0,reserved")
    assert (row[9].first_word, row[9].last_word) == (80, 85)
    assert (row[5].n_words, row[5].n_base, row[5].labels) == (0, 0, "")


def test_leaks_with_changed_values(spark):
    item = "A train leaves the old station with 40 people and after 3 hours another 40 people get off near Paris today"
    other = item.replace("40", "75").replace("3 ", "9 ").replace("Paris", "Rome")
    uneven = item.replace("40", "75", 1)
    # Two equal numbers changed unlike, and too few words left as they were.
    chance = " ".join(item.replace("40", "75", 1).replace("40", "80").replace("3 ", "9 ").split()[6:18])
    table = spark.createDataFrame([(1, prose(7, 50) + ". " + item, 0), (2, prose(8, 50) + ". " + other, 0),
                                   (3, prose(9, 90), 0), (4, None, 0), (5, uneven, 0), (6, chance, 0)], "doc_id long, text string, item long")
    found = {r.doc_id: r.n_changed for r in decontamination.find_leaks(
        table, spark.createDataFrame([(0, item), (1, None)], "item_id long, text string")).collect()}
    assert found == {1: 0, 2: 4, 5: 1}


def test_leaks_quoted_in_part(spark):
    item = ("Ben keeps 12 red marbles in a small tin and finds nine green ones under the old bed "
            "so we ask how many of the 12 he gives to Ada")
    # The quoted part goes on with other text, where a number meets the item's second 12.
    part = " ".join(item.split()[:17]) + " while it rained all day and then some 30 " + prose(6, 9)
    table = spark.createDataFrame([(1, part)], "doc_id long, text string")
    items = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert [r.n_matched for r in decontamination.find_leaks(table, items).collect()] == [17]


def test_leaks_with_renamed_first_words(spark):
    items = {0: "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have?",
             1: "Eva sold six old red lamps. Eva kept two. Eva found four more lamps. Eva wants to know the sum."}
    texts = {0: items[0].replace("Tom", "Anna"), 1: items[1].replace("Eva", "Omar"),
             2: items[0].lower(), 3: "Yesterday " + items[1]}
    table = spark.createDataFrame([(i, prose(i, 30) + ". " + t) for i, t in texts.items()], "doc_id long, text string")
    found = decontamination.find_leaks(table, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.n_changed) for r in found.collect()} == {(0, 0, 3), (1, 1, 4), (2, 0, 0), (3, 1, 0)}


def test_shards_are_even_and_gapless(spark, docs):
    rows = spark.range(5000).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot', repeat('x', int(id % 97))) as text")
    placed = sharding.assign_shards(rows, shards=8, piece_rows=200).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in placed:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 8
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.assign_shards(docs).count() == len(TEXTS)


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the vocabulary file")
def test_tokens_and_segmentations(docs):
    from sentencepiece import SentencePieceProcessor

    library, merger = SentencePieceProcessor(model_file=MODEL), token_counts.load_merger(MODEL)
    draw = random.Random(1)
    for _ in range(2000):
        text = "".join(draw.choice("ab  \n▁é１ﬁ😀12.,eithn<s>") for _ in range(draw.randrange(40)))
        assert merger.count(text) == len(library.encode(text))
    samples = segmentations.sample_segmentations(docs, MODEL).collect()
    assert all(r.decoded for r in samples)
    by_doc = collections.defaultdict(set)
    for r in samples:
        assert tuple(r.pieces) not in by_doc[r.doc_id]
        by_doc[r.doc_id].add(tuple(r.pieces))
    assert len(by_doc[1]) == 3 and len(by_doc[6]) == 1


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the vocabulary file")
def test_rare_segmentations_are_drawn_too(spark):
    texts = spark.createDataFrame([(i, "Re.") for i in range(20)], "doc_id long, text string")
    assert segmentations.sample_segmentations(texts, MODEL).count() == 60
    for alpha in (1.5, 3.0):
        found = segmentations.Lattice(MODEL, alpha).sample("Lynd onthble.", 1, 1000)
        assert len(found) == len({tuple(ids) for ids, _, _ in found}) == 432
        assert sum(math.exp(log_share) for _, log_share, _ in found) == pytest.approx(1)


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the vocabulary file")
def test_pieces_may_cross_any_place_of_a_long_run():
    lattice = segmentations.Lattice(MODEL, 1.5)
    text = "information" * 400
    crossed = set()
    for key in range(3):
        for ids, log_share, _ in lattice.sample(text, key, 3):
            assert lattice.decode(ids) == text and -math.inf < log_share < 0
            ends = {0}
            for piece in ids:
                ends.add(max(ends) + len(lattice.shown[piece]))
            crossed |= set(range(32, len(text), 32)) - ends
    assert len(crossed) > 0.8 * len(text) / 32


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the vocabulary file")
def test_new_words_cost_little_more_than_known_ones():
    lattice, letters = segmentations.Lattice(MODEL, 1.5), random.Random(2)
    text = " ".join("".join(letters.choices("etaoinshrdlu", k=8)) for _ in range(10_000))
    calls = collections.Counter()
    sys.setprofile(lambda frame, event, arg: calls.update([event]))
    try:
        (ids, _, _), = lattice.sample(text, 1, 1)
    finally:
        sys.setprofile(None)
    assert lattice.decode(ids) == text
    # Words are drawn one by one, but not solved one by one or letter by letter.
    assert calls["call"] < 1.5 * 10_000


def test_spans_of_many_texts_take_little_memory():
    texts = [prose(i, 1000) for i in range(1000)]
    batch = pa.RecordBatch.from_pydict({"key": list(range(1000)), "text": texts})
    tracemalloc.start()
    try:
        assert sum(map(len, repeated_passages._spans(iter([batch])))) > 1000
        assert tracemalloc.get_traced_memory()[1] < 100_000_000
    finally:
        tracemalloc.stop()


def test_classifier_on_held_out_labels(spark):
    rows = [(i, prose(i, 60) if i % 2 else re.sub(r"(\w+) ", r"\1%% | ", prose(i, 60)), "en", "s") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scored = quality_classifier.score_documents(docs, labels).filter("doc_id >= 200").collect()
    assert sum(r.kept == bool(r.doc_id % 2) for r in scored) >= 0.9 * len(scored)


@pytest.mark.parametrize("laid_spans", [500, 2])
def test_repeats_of_any_length_equal_brute_force(spark, monkeypatch, laid_spans):
    monkeypatch.setattr(repeated_passages, "LAID_SPANS", laid_spans)
    draw, base, texts = random.Random(4), prose(30, 120).split(), ["x" * 700, "ab " * 150, "", "é" * 120]
    for i in range(25):
        words = list(base)
        for _ in range(4):
            words[draw.randrange(len(words))] = str(i)
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    starts = collections.Counter(t.encode()[k:k + 100] for t in texts for k in range(len(t.encode()) - 99))
    for row in repeated_passages.without_repeats(rows, 100).collect():
        data, gone = texts[row.key].encode(), set()
        for k in range(len(data) - 99):
            if starts[data[k:k + 100]] > 1:
                gone |= set(range(k, k + 100))
        rest = bytes(b for k, b in enumerate(data) if k not in gone)
        assert (row.n_removed, row.kept_sha256) == (len(gone), hashlib.sha256(rest).hexdigest())


def test_cleaning_cuts_passages_of_short_words(spark, tmp_path):
    passage = prose(40, 55)
    assert len(passage) < 400
    rows = [(i, f"{prose(41 + i, 60)} {passage} {prose(51 + i, 60)}") for i in range(3)]
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path)
    cut = corpus_pipeline.cut_repeats(spark, spark.read.parquet(path), "")
    for i, text in cut.collect():
        assert passage[3:-3] not in text and text.startswith(prose(41 + i, 60)) and text.endswith(prose(51 + i, 60))
