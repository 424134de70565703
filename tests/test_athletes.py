"""Refreshing the bio table, and landing files that come in several deliveries. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from podium import spec
from podium.operators.cleaning import silver_rows
from podium.plans import jobs, medallion
from podium.sources.lake import Lake
from podium.sources.tables import read_table

BIO_HEADER = ",".join(spec.BIO_COLUMNS)
RESULTS_HEADER = ",".join(spec.RESULT_COLUMNS)
AVERAGES = ["sport", "medal", "sex", "country_noc", "avg_height", "avg_weight"]


def _bio_line(athlete_id, name="A", height="180"):
    return f"{athlete_id},{name},Male,,{height},80,Norway,NOR,,"


def _lines(spark, files):
    rows = [(file, n, line) for file, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_refresh_replaces_the_athletes_of_accepted_records(spark, tmp_path):
    old = [(i, name, *[None] * 8) for i, name in [(12, "old"), (12, "older"), (3, "kept"), (3, "kept"), (4, "stays")]]
    schema = "athlete_id bigint, " + ", ".join(f"{c} string" for c in spec.BIO_COLUMNS[1:])
    spark.createDataFrame(old, schema).write.parquet(f"{tmp_path}/athlete_bio.parquet")
    files = {"athlete_bio/a.csv": [
        BIO_HEADER, _bio_line("012", '"new, first"'), _bio_line(" 12 ", '"new, first"'), _bio_line("+12", "second"),
        _bio_line("4") + ",one too many", _bio_line("x7"), _bio_line("99999999999999999999"), _bio_line(""), _bio_line("8", ""),
    ]}
    _lines(spark, files).write.parquet(f"{tmp_path}/landing_lines.parquet")
    got = sorted((r.athlete_id, r.name or "") for r in jobs.refresh_bio_table(spark, str(tmp_path)).collect())
    assert got == [(3, "kept"), (3, "kept"), (4, "stays"), (8, ""), (12, "new, first"), (12, "second")]


def test_deliveries_equal_one_run(spark, tmp_path):
    first = {
        "athlete_bio/a.csv": [BIO_HEADER, _bio_line(1), _bio_line(2, height="170")],
        "athlete_event_results/a.csv": [RESULTS_HEADER, "1,2000 Games,NOR,Judo,Final,A,1,Gold", "3,2000 Games,NOR,Judo,Final,C,2,Gold"],
    }
    second = {  # Repeats bio 1, and has the bio of an earlier result and a result of an earlier bio.
        "athlete_bio/b.csv": [BIO_HEADER, _bio_line(1), _bio_line(3, height="190")],
        "athlete_event_results/b.csv": [RESULTS_HEADER + ",note", "2,2000 Games,NOR,Judo,Final,B,3,Gold,x"],
    }
    whole, grown = Lake(spark, f"{tmp_path}/whole"), Lake(spark, f"{tmp_path}/grown")
    medallion.run_medallion(whole, _lines(spark, first | second))
    medallion.run_medallion(grown, _lines(spark, first))
    for _ in range(2):
        medallion.add_delivery(grown, _lines(spark, second))
        gold = grown.read("gold", spec.GOLD_TABLE).select(AVERAGES).collect()
        assert gold == whole.read("gold", spec.GOLD_TABLE).select(AVERAGES).collect()
        assert [r.avg_height for r in gold] == [180.0]
    reopened = Lake(spark, grown.root).read("bronze", spec.BIO_TABLE)
    assert sorted(r.athlete_id for r in reopened.collect()) == ["1", "1", "1", "2", "3", "3"]


def _halves(lines):
    """The lines as two deliveries with the same headers and alternating records."""
    head = F.col("line_no") == 1
    return lines.where(head | (F.col("line_no") % 2 == 0)), lines.where(head | (F.col("line_no") % 2 == 1))


def _rounded(rows):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in rows.select(AVERAGES).collect()), key=repr)


def test_corrected_athletes_are_replaced(spark, odd, tmp_path):
    first, second = _halves(read_table(spark, odd, "landing_lines"))
    second = second.where((F.col("line_no") == 1) | F.col("line").rlike("^[0-9 ]*[1-6],") | F.col("line").startswith(","))
    lake = Lake(spark, str(tmp_path / "lake"), buckets=5)
    medallion.run_medallion(lake, first)
    old, new = medallion.bronze_frames(first), medallion.bronze_frames(second)
    silver = {}
    for table, rows in new.items():
        ids = [r[0] for r in rows.select("athlete_id").distinct().collect() if r[0] is not None]
        kept = old[table].where(F.col("athlete_id").isNull() | ~F.col("athlete_id").isin(ids))
        assert 0 < kept.count() < old[table].count()
        silver[table] = silver_rows(kept.unionByName(rows, allowMissingColumns=True), spec.TEXT_COLUMNS[table])
    want = _rounded(medallion.gold_frame(silver[spec.BIO_TABLE], silver[spec.RESULTS_TABLE]))
    for _ in range(2):
        medallion.correct_delivery(lake, second)
        assert _rounded(lake.read("gold", spec.GOLD_TABLE)) == want
        assert {t: lake.read("silver", t).count() for t in silver} == {t: rows.count() for t, rows in silver.items()}
        assert lake.current()["silver", spec.BIO_TABLE]["rows"] == silver[spec.BIO_TABLE].count()


def _files(lake, layer, table):
    return {f for f in lake.read(layer, table).inputFiles()}


def test_one_athlete_leaves_other_buckets_alone(spark, tiny, tmp_path):
    lines = read_table(spark, tiny, "landing_lines")
    lake = Lake(spark, str(tmp_path / "lake"), buckets=8)
    medallion.run_medallion(lake, lines)
    tables = [("bronze", spec.BIO_TABLE), ("silver", spec.BIO_TABLE), ("silver", spec.RESULTS_TABLE), ("sums", spec.GOLD_TABLE)]
    before = {t: _files(lake, *t) for t in tables}
    one = _lines(spark, {"athlete_bio/one.csv": [BIO_HEADER, _bio_line(7, height="201")], "athlete_event_results/one.csv": [RESULTS_HEADER, "7,2000 Games,NOR,Judo,Final,A,1,Gold"]})
    medallion.add_delivery(lake, one)
    for table in tables:
        assert before[table] < _files(lake, *table)
    medallion.correct_delivery(lake, one)
    for table in tables:
        gone = {f.split("key_bucket=")[1].split("/")[0] for f in before[table] - _files(lake, *table)}
        assert len(gone) <= 1 < len(before[table])


def test_a_group_without_rows_is_gone(spark, tmp_path):
    results = [RESULTS_HEADER, "1,2000 Games,NOR,Judo,Final,A,1,Gold"]
    lake = Lake(spark, str(tmp_path / "lake"))
    medallion.run_medallion(lake, _lines(spark, {"athlete_bio/a.csv": [BIO_HEADER, _bio_line(1)], "athlete_event_results/a.csv": results}))
    assert lake.read("gold", spec.GOLD_TABLE).count() == 1
    moved = results[:1] + [results[1].replace("NOR", "SWE")]
    medallion.correct_delivery(lake, _lines(spark, {"athlete_bio/b.csv": [BIO_HEADER], "athlete_event_results/b.csv": moved}))
    assert lake.read("gold", spec.GOLD_TABLE).count() == 0 and lake.read("silver", spec.BIO_TABLE).count() == 1
