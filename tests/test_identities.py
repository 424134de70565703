"""Misspelt names, athletes with several ids, roll-ups and table changes, against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from podium import spec
from podium.operators import identities, rollups
from podium.operators.components import components
from podium.plans.publish import decode_changes, publish_changes, row_changes
from podium.sources.topic import Topic, read_topic

BIO = "athlete_id bigint, name string, country_noc string, born string"
RESULTS = "athlete_id bigint, athlete string, country_noc string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last = row
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def comparable(name: str | None) -> str:
    return re.sub(" +", " ", (name or "").lower()).strip(" ")


def made_names(rng: random.Random, count: int) -> list[str | None]:
    base = ["Zoë Åker", "Bo Li", "Ana-Marie D'Or", "Юрий", "x", "Jo", "aaaa bbb"]
    names: list[str | None] = [None, "", "  "]
    while len(names) < count:
        name = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.choice([0, 1])] = rng.choice(["", "q", "é", " "])
        names.append("".join(name))
    return names


def test_misspelt_names_match_all_pairs(spark):
    rng = random.Random(3)
    bios = [(rng.randrange(30), n, rng.choice(["NOR", "SWE", None]), None) for n in made_names(rng, 60)]
    rows = [(None, n, rng.choice(["NOR", "SWE", "DEN", None])) for n in made_names(rng, 120)]
    got = identities.match_names(spark.createDataFrame(rows + rows[:20], RESULTS), spark.createDataFrame(bios + bios[:9], BIO)).collect()
    known = defaultdict(set)
    for i, name, country, _ in bios:
        if comparable(name) and country:
            known[country, comparable(name)].add(i)
    want = {}
    for (name, country), count in Counter((comparable(n), c) for _, n, c in rows + rows[:20]).items():
        if name and country and (country, name) not in known:
            near = defaultdict(list)
            for c, other in known:
                if c == country and edits(name, other) <= 2:
                    near[edits(name, other)].append(other)
            distance = min(near, default=None)
            names = sorted(near.get(distance, []))
            want[name, country] = (count, distance, names, sorted(set().union(*(known[country, n] for n in names))))
    assert any(len(v[2]) > 1 for v in want.values()) and any(v[1] is None for v in want.values())
    assert {(r.name, r.country_noc): (r.results, r.distance, r.names, r.athlete_ids) for r in got} == want


def test_variants_of_names_are_not_broadcast(spark):
    names = [(i, f"Ana {i:05d} Berg", "NOR") for i in range(40)]
    bio = spark.createDataFrame([(*n, None) for n in names], BIO)
    matched = identities.match_names(spark.createDataFrame(names, RESULTS), bio)
    plan = matched._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "variant#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_hashes_are_those_of_the_shortened_names():
    left = {name: set(identities._deletion_hashes([name])[0].tolist()) for name in ("Zoë Å", "Юрий", "ab", "x")}
    for name, hashes in left.items():
        places = range(len(name))
        shorter = {"".join(c for k, c in enumerate(name) if k not in (i, j)) for i in places for j in places}
        assert hashes == {int(identities._deletion_hashes([s])[0, 0]) for s in shorter | {name} if s} | ({0} if "" in shorter else set())


def united(links: list[tuple[int, int]], nodes: set[int]) -> dict[int, int]:
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_identities_match_a_plain_union(spark):
    rng = random.Random(8)
    years = [None, "", "1 May 1970 in Oslo (NOR)", "(c. 1971)", "born 12345, maybe 1970", "1972"]
    bios = [(rng.randrange(40), f"Name  {rng.randrange(25)}", rng.choice(["NOR", None]), rng.choice(years)) for _ in range(60)]
    rows = [(rng.choice([*range(45), None]), f"NAME {rng.randrange(40)} ", "NOR") for _ in range(25)]
    found, pairs, ids = defaultdict(set), defaultdict(set), set()
    for i, name, country, born in [*bios, *((i, n, c, None) for i, n, c in rows)]:
        if i is not None:
            ids.add(i)
            found[i] |= set(re.findall(r"(?<!\d)\d{4}(?!\d)", born or "")[:1])
            if country:
                pairs[comparable(name)].add(i)
    links = [(a, b) for same in pairs.values() for a in same for b in same if not (found[a] and found[b]) or found[a] & found[b]]
    person = united(links, ids)
    want = set()
    for i, p in person.items():
        mine = [j for j in ids if person[j] == p]
        want.add((i, p, len(mine), len(set().union(*(found[j] for j in mine)))))
    got = identities.identities(spark.createDataFrame(bios * 2, BIO), spark.createDataFrame(rows, RESULTS)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert max(r.ids for r in got) > 2


def test_long_chain_is_one_component(spark):
    order = random.Random(1).sample(range(600), 600)
    edges = [(a, b) for a, b in zip(order, order[1:])] + [(1000, 1001), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == dict.fromkeys(range(600), 0) | {1000: 1000, 1001: 1000}


def test_rollups_come_from_summaries(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, *range(3000)]), f"{rng.randrange(3)}", rng.choice("ab"), rng.choice(["NOR", "None"])) for _ in range(8000)]
    rows += [(None, "9", "a", "NOR")]
    summaries = rollups.athlete_summaries(spark.createDataFrame(rows, "athlete_id bigint, edition string, sport string, country_noc string"))
    want = defaultdict(lambda: [0, set()])
    for i, *cut in rows:
        for fixed in range(8):
            cell = want[tuple(v if fixed >> n & 1 else None for n, v in enumerate(cut))]
            cell[0] += 1
            cell[1] |= {i} - {None}
    got = rollups.roll_up(summaries).collect()
    assert len(got) == len(want)
    for r in got:
        results, athletes = want[r.edition, r.sport, r.country_noc]
        assert r.results == results and abs(r.athletes - len(athletes)) <= 0.05 * len(athletes)


@pytest.mark.parametrize("parts", [1, 64])
def test_changes_turn_the_old_rows_into_the_new_ones(spark, tmp_path, parts):
    rng = random.Random(parts)
    schema = "country_noc string, athlete_id bigint, sport string, medal string, other int"
    old = [(rng.choice(["a", None]), rng.randrange(4), rng.choice(["a", None]), rng.choice(["Gold", None]), i) for i in range(200)]
    new = old[3:] + [old[50]] * 2 + [(None, 99, "a", None, 1)] + [("a", 5, None, None, 0)]
    old += [(None, 5, "a", None, 0)]  # Differs from the last new row only in where its nulls are.
    before, after = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema).orderBy(F.rand(1))
    want = Counter(r[:4] for r in new)
    want.subtract(Counter(r[:4] for r in old))
    want = {k: n for k, n in want.items() if n}
    assert {tuple(r[:4]): r.copies for r in row_changes(before, after, parts=parts).collect()} == want
    topic = Topic("changes", path=str(tmp_path / "changes"))
    publish_changes(before, after, topic)
    assert {tuple(r[:4]): r.copies for r in decode_changes(read_topic(spark, topic)).collect()} == want
    assert row_changes(before, before.repartition(3), spec.MESSAGE_FIELDS).count() == 0
