"""Periodic runs, against a scan of every period. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from podium.llm import periodic_runs


def scanned(text: list, least: int, periods: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(text) // periods + 1):
        at = 0
        while at + period < len(text):
            stop = at
            while stop + period < len(text) and text[stop] == text[stop + period]:
                stop += 1
            held = text[at : stop + period]
            smallest = not any(held[p:] == held[:-p] for p in range(1, period))
            if stop > at and len(held) >= max(least, periods * period) and smallest:
                found.append((at, len(held), period))
            at = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least,periods", [(2, 2), (6, 3), (24, 3)])
def test_runs_match_a_scan(least, periods):
    rng = random.Random(least)
    for _ in range(300):
        text = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(1, 40))
        while len(text) < 60 and rng.random() < 0.98:
            text.append(text[-min(len(text), 5)] if rng.random() < 0.97 else "b")
        text += rng.choices("ab", k=rng.randint(0, 5))
        want = scanned(text, least, periods)
        assert [tuple(r) for r in periodic_runs.runs_of(np.array([ord(c) for c in text]), least, periods).tolist()] == want
        assert [tuple(r) for r in periodic_runs.text_runs([c.encode() for c in text], least, periods).tolist()] == want


def test_documents_with_and_without_runs(spark):
    texts = {
        1: "intro " + "buy it now " * 20 + "end",
        2: "x" + " y" * 23,
        3: "y " * 24,
        4: None,
        5: "",
        6: " \t\n",
        7: "no break " * 30,
        8: " ".join(map(str, range(50_000))) + " tail" * 40,
        9: "one two three four five six seven eight " * 2 + "nine",
    }
    rows = [(i, t, "mine", 1) for i, t in texts.items()] + [(3, texts[3], "again", 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string, collapsed int")
    found = periodic_runs.find_runs(docs)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert found.count() == len(rows)
    assert got[1] == ([(1, 60, 3)], "intro buy it now end")
    assert got[2][0] == [] and got[3] == ([(0, 24, 1)], "y")
    assert got[4] == got[5] == got[6] == ([], "")
    assert got[7] == ([(0, 30, 1)], "no break")
    assert got[8][0] == [(50_000, 40, 1)] and got[8][1].endswith("49999 tail")
    assert got[9][0] == []
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_summary_takes_the_run_with_most_periods(spark):
    text = "a b " * 15 + "- " + "c " * 29 + "- " + "d e " * 30 + "- " + "f " * 30
    found = periodic_runs.find_runs(spark.createDataFrame([(1, text), (2, "plain")], "doc_id int, text string"))
    one, none = sorted(periodic_runs.run_summary(found).collect())
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (4, 61, 60, 2, 30_000)
    lines = "0,30,2\n31,29,1\n61,60,2\n122,30,1\n"
    assert one.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert (none.n_runs, none.start, none.exponent_milli, none.runs_sha256) == (0, None, None, hashlib.sha256(b"").hexdigest())
