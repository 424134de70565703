"""Operations with Python in their tasks, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import sys
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from podium.llm import decontamination, near_dedup, packing, toxicity
from podium.llm.queries import tokenizer_path

DOCS = "doc_id bigint, text string"


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(words)]


def jaccard(a: str, b: str) -> float:
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.split(), b.split())]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    texts: list[str | None] = []
    for _ in range(12):
        base = prose(rng, 150)
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for at in rng.sample(range(150), edits):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", "one", "one", "two words"]
    known = [t or "" for t in texts]
    label = list(range(len(known)))
    for i in range(len(known)):
        for j in range(i):
            if known[i] == known[j] or (known[i] and known[j] and jaccard(known[i], known[j]) >= 0.8):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert {i: r.class_id for i, r in got.items()} == dict(enumerate(label))
    assert all(r.kept == (r.doc_id == r.class_id) for r in got.values())
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_of_near_copies_lose_no_link(spark, monkeypatch):
    # Copies of one text with ever more edits: many are unlike the first one, but like some other.
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 20)
    rng = random.Random(10)
    base = prose(rng, 120)
    texts = [" ".join(base)]
    for n in range(110):
        copy = texts[rng.randrange(len(texts))].split() if n % 3 else list(base)
        for at in rng.sample(range(120), rng.choice([1, 2, 3, 4, 6])):
            copy[at] = f"changed{n}"
        texts.append(" ".join(copy))
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and jaccard(texts[i], texts[j]) >= 0.8:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    assert 5 < len(set(label)) < 100
    got = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(label))


def test_shared_counts():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 60, n)) for n in (0, 5, 40, 1, 30, 59)]
    want = [[len(np.intersect1d(a, b)) for b in sets[2:]] for a in sets[:2]]
    assert near_dedup.shared_counts(sets[:2], sets[2:], width=7).tolist() == want


def test_registers_agree_as_often_as_texts_are_similar():
    # One text has 20 more shingles, ten times each: the similarity is 100 / 120.
    random_hashes = np.random.default_rng(9).integers(0, 2**63, (200, 120)).astype(np.uint64)
    pairs = [part for row in random_hashes for part in (row[:100], np.concatenate((row[:100], np.repeat(row[100:], 10))))]
    found = near_dedup.signatures(np.concatenate(pairs), np.cumsum([0, *map(len, pairs)]), near_dedup.BANDS * near_dedup.ROWS)
    assert abs((found[::2] == found[1::2]).mean() - 100 / 120) < 0.02


def test_passages_are_found_despite_edits(spark):
    rng = random.Random(5)
    items = [" ".join(prose(rng, 40)) for _ in range(5)]
    filler = [" ".join(prose(rng, 300)) for _ in range(6)]
    edited = items[1][:60] + "X" + items[1][62:]
    texts = [filler[0] + " " + items[0] + " end", edited.upper().replace(" ", ", "), filler[1] + items[2][20:190], *filler[2:], None, ""]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], DOCS)
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, ""), (10, "tiny")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert set(got) == {(0, 0), (1, 1), (2, 2)} and got[0, 0].edits == 0
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_passages_stay_inside_one_document(spark):
    rng = random.Random(12)
    items = [prose(rng, 14) for _ in range(8)]
    halves = [" ".join(part) for item in items for part in (prose(rng, 30) + item[:7], item[7:] + prose(rng, 30))]
    docs = [*enumerate(halves), (50, " ".join(items[0])), (50, " ".join(items[0]))]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    for order in (docs, docs[::-1]):
        leaks = decontamination.benchmark_leaks(spark.createDataFrame(order, DOCS).coalesce(1), benchmark)
        assert [(r.doc_id, r.item_id) for r in leaks.collect()] == [(50, 0)] * 2


def test_passages_of_13_words_are_found_wherever_they_start(spark):
    rng = random.Random(8)
    short = " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40))
    long = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=14)) for _ in range(40))
    items = [" ".join(prose(rng, 40)), " ".join(prose(rng, 40)), short, long]
    cut = [(i, item.split()[at : at + 13]) for i, item in enumerate(items) for at in range(28)]
    texts = [" ".join([*prose(rng, 50), *passage, *prose(rng, 50)]) for _, passage in cut]
    docs = spark.createDataFrame([*enumerate(texts), (999, " ".join(prose(rng, 500)))], DOCS)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert got == {(doc, i) for doc, (i, _) in enumerate(cut)}


def test_packing_round_trip(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(6)
    texts = [" ".join(prose(rng, rng.randint(1, 300))) for _ in range(60)] + [
        None, "", "Don't STOP, éÉ İx. Ⅷ 12,5!? ́ ΑΣ <|endoftext|>a.", "á. \tb c\x1cd", " ".join(prose(rng, 3000))]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = packing.pack_documents(docs, tokenizer_path()).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        cuts = range(0, len(ids), 2048)
        assert pieces == [(n, s, len(ids[s : s + 2048]), zlib.crc32(ids[s : s + 2048].tobytes())) for n, s in enumerate(cuts)]
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
    assert packing.pack_documents(docs.limit(0), tokenizer_path()).count() == 0


def test_word_memory_is_limited_in_bytes(monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(packing, "CACHE_BYTES", 200_000)
    with open(tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, plain = packing.WordTokenizer(definition), Tokenizer.from_str(definition)
    rng = random.Random(1)
    texts = ["".join(rng.choices("天地玄黄宇宙洪荒", k=400)) + f" word{n} Word{n}," for n in range(300)]
    for text, ids in zip(texts, tokenizer.ids(texts)):
        assert ids == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert sum(map(sys.getsizeof, [*tokenizer.known, *tokenizer.known.values()])) < 220_000


@pytest.mark.parametrize("seed", range(5))
def test_no_packing_beats_the_bound(seed):
    lengths = np.random.default_rng(seed).integers(1, 101, 60)
    bins, offsets, count = packing.best_fit(lengths, 100)
    assert packing.fewest_bins(lengths, 100) <= count <= packing.fewest_bins(lengths, 100) + 4
    assert np.bincount(bins, lengths).max() <= 100
    assert packing.fewest_bins(np.array([60, 60, 60]), 100) == 3


def test_unseen_misspellings_score_high(spark):
    # "grumfle" stands for an insult; its misspellings differ between training and test.
    rng = random.Random(7)
    vocabulary = prose(rng, 800)

    def text(ending: str | None) -> str:
        words = rng.choices(vocabulary, k=60)
        return " ".join([*words[:30], f"grumfle{ending}", *words[30:]] if ending is not None else words)

    ends = ["".join(rng.choices("abcdefgh", k=2)) for _ in range(80)]
    model = toxicity.train([text(e) for e in ends[:60]] + [text(None) for _ in range(60)], np.repeat([1, 0], 60))
    docs = [text(e) for e in ends[60:]] + [text(None) for _ in range(20)]
    rows = spark.createDataFrame([*enumerate(docs), (98, None), (99, "")], DOCS)
    got = {r.doc_id: r.score for r in toxicity.score_texts(rows, model).collect()}
    assert sum(got[i] >= 0.5 for i in range(20)) >= 18 and sum(got[i] >= 0.5 for i in range(20, 40)) <= 2
    assert got[98] == got[99] == 0
