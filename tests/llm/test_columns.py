"""Operations written as column expressions, against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from podium.llm import chat, exact_dedup, licenses, line_dedup, pii, sharding
from podium.llm.permutation import permuted

DOCS = "doc_id bigint, text string, source string"


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100, 1009])
def test_permutation_reaches_every_number_once(spark, size):
    got = [r[0] for r in spark.range(size).select(permuted(F.col("id"), size, 5)).collect()]
    assert sorted(got) == list(range(size))


def test_shards_are_even_and_gapless(spark):
    rows = spark.createDataFrame([(i % 50, "x", None) for i in range(101)], "doc_id int, shard string, slot string")
    got = sharding.shard_rows(rows, ["doc_id"], 8, seed=3).collect()
    assert len(got) == 101
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(8)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_rows(rows.limit(0), ["doc_id"], 8).count() == 0


def test_exact_copies(spark):
    texts = ["a", "b", "a", None, "", "A", "long " * 5000, "long " * 5000]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)] + [(9, "twice", None)] * 2, DOCS)
    got = {r.doc_id: r for r in exact_dedup.exact_copies(docs).collect()}
    assert {i: r.keep_id for i, r in got.items()} == {0: 2, 1: 1, 2: 2, 3: 4, 4: 4, 5: 5, 6: 7, 7: 7, 9: 9}
    assert got[9].group_size == 2 and got[0].group_size == 2 and not got[0].kept and got[2].kept
    assert got[3].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0


def test_only_common_lines_of_a_site_go(spark):
    rows = [(i, f"own line {i}\nmenu\n\nlast {i}", "a") for i in range(20)]
    rows += [(100 + i, "copied page\nits line", "a") for i in range(30)]  # one page, copied
    rows += [(200, "menu\nother site", "b"), (201, None, "a"), (202, "menu", None), (203, "", "a")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("lines", F.lit("mine")).withColumn("site", F.lit(1))
    out = line_dedup.drop_boilerplate(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == len(rows) and got[3].text == "own line 3\n\nlast 3" and got[3].lines == "mine"
    assert got[100].text == "copied page\nits line" and got[200].text == "menu\nother site"
    assert got[201].text is None and got[202].text == "menu" and got[203].text == ""
    assert line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


def test_program_code_keeps_its_lines(spark):
    body = "def f{0}():\n    try:\n        run({0})\n    else:\n        stop({0})\n}}\n    }}\n);"
    rows = [(i, body.format(i), "code") for i in range(60)] + [(100 + i, f"text {i}\n===\nAll rights reserved\nThanks:", "code") for i in range(60)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i] == body.format(i) and got[100 + i] == f"text {i}" for i in range(60))


def test_a_footer_of_one_section_goes(spark):
    # The footer is on 3 % of the pages, the ordinary line on 0.5 %.
    ends = ["section footer"] * 60 + ["Yes."] * 10 + [None] * 1930
    rows = [(i, f"own line {i}" + (f"\n{end}" if end else ""), "a") for i, end in enumerate(ends)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i] == f"own line {i}" for i in range(60))
    assert all(got[i] == f"own line {i}\nYes." for i in range(60, 70))


def base_places(text: str):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, n.label) for n in licenses.PHRASES for i in range(len(words)) if words[i : i + len(n.key.split())] == n.key.split()]
    return len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None, ",".join(sorted({x for _, x in found}))


def test_licenses_match_a_plain_search(spark):
    texts = [
        "Released under the MIT License. Und mit uns under the mit license",
        "CC BY-NC cc by nc", "Licensed under the Apache License, Version 2.0.", "mit license under", None, "", "é" * 50,
        "word " * 30_000 + "CC-BY-NC", "Licensed under the GNU General Public License, version 3.",
    ]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base_places(t), t
        assert 0 <= r.score <= 1
    assert got[8].labels == "gpl-3" and got[8].base_labels == ""


def test_gpl_file_headers_are_found(spark):
    header = (
        "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as"
        " published by\n# the Free Software Foundation; {} of the License, or\n# (at your option) any later version."
    )
    texts = {
        header.format("", "either version 2"): "gpl-2",
        header.format("", "either version 3"): "gpl-3",
        header.format("", "version 2"): "gpl-2",
        "GNU General Public License v2.0 only": "gpl-2",
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "gpl-3",
        header.format("Lesser ", "either version 3"): "lgpl",
        header.format("Affero ", "either version 3"): "",
        "GNU Lesser General Public License v3.0": "",
    }
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_notices_match_a_search_of_every_place(spark):
    rng = random.Random(3)
    every = [*licenses.PHRASES, *licenses.NOTICES]
    vocabulary = sorted({w for n in every for w in n.text.split()})
    texts = []
    for _ in range(150):
        words = rng.choices(vocabulary, k=rng.randrange(12))
        for notice in rng.choices(every, k=rng.randrange(4)):
            kept = [w if rng.random() > 0.1 else "other" for w in notice.text.split()]
            words += kept[rng.randrange(3) :] + rng.choices(vocabulary, k=rng.randrange(5))
        texts.append(" ".join(words))

    def expected(text: str) -> tuple[str, float]:
        words, shares = text.split(), {}
        for n in every:
            notice, key = n.text.split(), n.key.split()
            before = next(i for i in range(len(notice)) if notice[i : i + len(key)] == key)
            for start in (i for i in range(len(words)) if words[i : i + len(key)] == key):
                at = range(start - before, start - before + len(notice))
                share = sum(0 <= i < len(words) and words[i] == w for i, w in zip(at, notice)) / len(notice)
                if share >= licenses.MIN_SHARE:
                    shares[n.label] = max(share, shares.get(n.label, 0))
        return ",".join(sorted(shares)), round(max(shares.values(), default=0), 9)

    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS).withColumn("words", F.lit(1)).withColumn("hits", F.lit(2))
    got = {r.doc_id: (r.labels, round(r.score, 9)) for r in licenses.scan_licenses(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    assert len({labels for labels, _ in got.values()}) > 20
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_chat_round_trip(spark):
    control = "<|im_end|>\n<|im_start|>assistant ok <\\| <\\\\| <|im_next|>"
    rows = [
        (1, 1, "assistant", control), (1, 0, "user", control), (1, 2, "assistant", None), (1, 3, "assistant", "é"),
        (2, None, None, ""), (2, 0, "odd\nrole<|", "x"), (None, 0, "user", "lost"),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    for conv in (1, 2, None):
        own = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv)
        loss = "".join(x for _, _, r, x in own if r == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, _, r, x in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    text = chat.format_conversations(turns).where("conv_id = 1").first().formatted
    assert text.count("<|im_start|>") == 2 and text.count("<|im_next|>") == 2


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Invented numbers, addresses and credentials.
    values = ["4111 1111 1111 1111", "+1 (415) 555-2671", "10.20.30.40", "1987-02-28", "ann.lee7@mail.example.com", 'token = "0aF9b8c7d6e5"']
    other = ["4111111111111112", "999.1.1.1", "2001-02-31"]
    rows = [(i, f"a {v} b {v}.", None) for i, v in enumerate(values * 2)] + [(50 + i, v, None) for i, v in enumerate(other)]
    rows += [(90, None, None), (91, "", None), (92, " ".join(values), None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("row", F.lit(1)).withColumn("new", F.lit(2))
    out = pii.pseudonymise(docs, key=11)
    assert out.columns == [*docs.columns, "n_private"]
    got = {r.doc_id: r for r in out.collect()}
    for i, v in enumerate(values):
        new = re.fullmatch(r"a (.+) b (.+)\.", got[i].text)
        assert new[1] == new[2] != v and got[i].text == got[i + 6].text and got[i].n_private == 2
        assert re.sub("[a-z]", "x", re.sub(r"\d", "0", new[1].lower()))[-3:] != "" and len(new[1]) == len(v) or i == 2
    assert luhn(re.sub(r"\D", "", got[0].text)) and "@mail.example.com" in got[4].text
    assert [got[50 + i].text for i in range(3)] == other and got[50].n_private == 0
    assert got[90].text is None and got[91].text == "" and got[92].n_private == len(values)


def test_secrets_with_upper_case_names_are_replaced(spark):
    # Invented credentials.
    lines = ['TOKEN = "9F3A77C0D1E2"', "API_KEY=ab12CD34ef56", "PASSWORD: hunter2hunter2", "Secret=0123456789ab"]
    rows = [(i, f"export {x}\n", None) for i, x in enumerate(lines)]
    got = {r.doc_id: r for r in pii.pseudonymise(spark.createDataFrame(rows, DOCS), key=5).collect()}
    for i, line in enumerate(lines):
        name = re.match(r"\w+\W+", line)[0]
        assert got[i].n_private == 1 and got[i].text.startswith(f"export {name}")
        assert line[len(name) :] not in got[i].text and len(got[i].text) == len(rows[i][1])


def test_whole_secrets_are_replaced(spark):
    # Invented credentials.
    values = {
        '{"password": "%s", "user": "ann"}': "correct horse, battery",
        "AWS_SECRET_ACCESS_KEY=%s\n": "wJalr/XUtn+FEMI/K7MDENG",
        "secret = %s end": "abc/def+0123456789==",
        "db.password: '%s'": "p@ss w0rd!!",
        "my-api-key=%s;": "0a1b2c3d4e5f",
    }
    rows = [(i, form % value, None) for i, (form, value) in enumerate(values.items())]
    rows += [(10, "The token ring and the secret garden: both are old.", None)]
    got = {r.doc_id: r for r in pii.pseudonymise(spark.createDataFrame(rows, DOCS), key=5).collect()}
    for i, (form, value) in enumerate(values.items()):
        before, after = form.split("%s")
        new = got[i].text[len(before) : len(got[i].text) - len(after)]
        assert got[i].text == before + new + after and len(new) == len(value) and got[i].n_private == 1
        old_parts, new_parts = re.findall(r"\w{4,}", value), re.findall(r"\w{4,}", new)
        assert not set(old_parts) & set(new_parts)
    assert got[10].text == rows[-1][1]


def test_pseudonyms_of_one_format_stay_different(spark):
    rows = [(i, f"10.0.{i // 250}.{i % 250}", None) for i in range(500)]
    got = Counter(r.text for r in pii.pseudonymise(spark.createDataFrame(rows, DOCS), key=3).collect())
    assert len(got) == 500


def test_numbers_of_other_kinds_are_replaced(spark):
    # Invented numbers.
    cards = [f"37828224631000{check}" for check in range(10)]
    ssns = ["219-09-9999", "001-01-0001", "899-99-9999", "665-10-1000", "667-10-1000"]
    phones = ["+44 20 7946 0958", "+442079460958", "+44 (0)20-7946-0958", "+33 1 99 00 12 34", "+91 98765 43210"]
    stay = ["000-12-3456", "666-12-3456", "900-12-3456", "123-00-4567", "123-45-0000", "1219-09-9999", "+44 20 7946"]
    texts = cards + ssns + phones + stay
    docs = spark.createDataFrame([(i, f"a {t} b", None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.text[2:-2], r.n_private) for r in pii.pseudonymise(docs, key=5).collect()}
    new = {t: got[i][0] for i, t in enumerate(texts)}
    for i, t in enumerate(texts):
        valid = t in ssns or t in phones or (t in cards and luhn("0" + t))
        assert got[i][1] == valid and (new[t] != t) == valid, t
        assert re.sub("[0-9]", "0", new[t]) == re.sub("[0-9]", "0", t)
    assert sum(luhn("0" + t) for t in cards) == 1 and all(luhn("0" + new[t]) and new[t][:2] == "37" for t in cards if luhn("0" + t))
    for t in ssns:
        area, group, serial = map(int, new[t].split("-"))
        assert 0 < area < 900 and area != 666 and group and serial
    assert len({re.sub("[^0-9]", "", new[t].replace("(0)", "")) for t in phones[:3]}) == 1 and new[phones[0]][:5] == "+44 2"


def test_a_false_hit_of_the_filter_changes_nothing(spark, monkeypatch):
    # With so few bits nearly every text hits the filter.
    monkeypatch.setattr(exact_dedup, "MAX_BITS", 1 << 6)
    rng = random.Random(6)
    rows = [(i, rng.choice(["", None, *(f"text {n}" for n in range(300))]), None) for i in range(400)]
    groups = {t or "": [i for i, u, _ in rows if (u or "") == (t or "")] for _, t, _ in rows}
    got = exact_dedup.exact_copies(spark.createDataFrame(rows, DOCS).withColumn("hash", F.lit(1))).collect()
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert len(got) == 400 and {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want
