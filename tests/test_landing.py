"""Landing CSV records checked against Python's csv module and a plain
reading of the default dialect, on the landing lines of the test tables and
on small made-up files with odd lines."""

from __future__ import annotations

import csv
import io
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from podium import spec
from podium.plans import jobs
from podium.sources import landing
from podium.sources.lake import Lake, new_run_id
from podium.sources.tables import read_table


def _files(lines_rows):
    files = defaultdict(list)
    for r in lines_rows:
        files[r.file].append((r.line_no, r.line))
    return {f: [t for _, t in sorted(v)] for f, v in files.items()}


def standard_records_by_python(text_lines):
    """Records of RFC 4180 CSV with Python's csv reader (header dropped)."""
    reader = csv.reader(io.StringIO("\n".join(text_lines), newline=""))
    rows = [r for r in reader if r]
    return rows[0], rows[1:]


def default_fields_by_python(line):
    """Fields of one line under the default dialect, quotes without inner quotes."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"' and line.find('"', i + 1) != -1:
            j = line.find('"', i + 1)
            value = line[i + 1:j]
            k = line.find(",", j + 1)
            out.append(value)
            if k == -1:
                return out
            i = k + 1
        else:
            k = line.find(",", i)
            out.append(line[i:] if k == -1 else line[i:k])
            if k == -1:
                return out
            i = k + 1


# Made-up landing files: quoted commas, doubled quotes, a field spanning
# lines, empty lines inside and outside quotes, short and long records.
ODD_FILES = {
    "athlete_bio/part-00001.csv": [
        "athlete_id,name,sex,born,height,weight,country,country_noc,description,special_notes",
        '1,"Doe, Jane",Female,,170,60,X,XXA,"said ""hi""",',
        '2,Bo,Male,,180,80,Y,YYA,"line one',
        "",
        'line three, still quoted",note',
        "",
        "3,Short",
        "4,A,B,C,D,E,F,G,H,I,extra",
        '5,"",,"",,,,,,',
    ],
    "athlete_event_results/part-00001.csv": [
        "athlete_id,edition,country_noc,sport,event,athlete,pos,medal",
        '7,2000 Games,ABC,Judo,"4 × 100, Men",X,=3,Gold',
        "",
    ],
}


def _odd_lines(spark):
    rows = [(f, i + 1, t) for f, lines in ODD_FILES.items() for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


@pytest.mark.parametrize("chunk", [landing.CHUNK_LINES, 2])
def test_standard_records_match_python_csv(spark, chunk):
    lines = _odd_lines(spark)
    recs = landing.standard_records(lines, chunk_lines=chunk).where("record_no >= 1")
    got = defaultdict(list)
    for r in recs.collect():
        got[r.file].append((r.record_no, r.raw))
    for f, text in ODD_FILES.items():
        _, want = standard_records_by_python(text)
        ordered = [raw for _, raw in sorted(got[f])]
        assert [next(csv.reader(io.StringIO(raw, newline=""))) for raw in ordered] == want


@pytest.mark.parametrize("chunk", [landing.CHUNK_LINES, 3])
def test_quotes_anywhere_match_python_csv(spark, chunk):
    """Made-up lines with quotes inside unquoted fields, behind closing quotes, and left open."""
    rng = random.Random(chunk)
    pieces = ['"', '"', '""', ",", "a", " ", '5 ft 6"', '"x"', ',"', '",']
    files = {f"f{n}": ["h1,h2", *("".join(rng.choices(pieces, k=rng.randint(0, 6))) for _ in range(rng.randint(1, 12)))] for n in range(400)}
    files["heights"] = ["h1,h2", '1,5 ft 6"', "2,180", '3,6 ft 1"', "4,170", '5,"' + 'so ""called"" ' * 700 + '"']
    rows = [(f, i, t) for f, lines in files.items() for i, t in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    records = landing.standard_records(lines, chunk_lines=chunk).where("record_no >= 1")
    values = F.transform(landing.split_fields(F.col("raw"), "standard"), lambda f: F.coalesce(landing.field_value(f, "standard"), F.lit("")))
    got = defaultdict(dict)
    for r in records.select("file", "record_no", values.alias("values")).collect():
        got[r.file][r.record_no] = r["values"]
    for f, text in files.items():
        _, want = standard_records_by_python(text)
        assert [got[f][n] for n in range(1, len(want) + 1)] == want, text
        assert len(got[f]) == len(want)


def test_standard_records_on_table_lines(spark, tiny):
    lines = read_table(spark, tiny, "landing_lines")
    files = _files(lines.collect())
    parsed = jobs.parse_landing_bio_quoted(spark, tiny).collect()
    by_file = defaultdict(list)
    for r in parsed:
        by_file[r.file].append(r)
    for f, text in files.items():
        if not f.startswith("athlete_bio/"):
            continue
        header, want = standard_records_by_python(text)
        got = sorted(by_file[f], key=lambda r: r.record_no)
        assert len(got) == len(want)
        for g, w in zip(got, want):
            padded = (w + [""] * len(header))[: len(header)]
            expect = {h: (v if v != "" else None) for h, v in zip(header, padded)}
            assert {c: g[c] for c in spec.BIO_COLUMNS} == {c: expect.get(c) for c in spec.BIO_COLUMNS}


def test_malformed_records_are_those_of_wrong_width(spark, tiny):
    lines = read_table(spark, tiny, "landing_lines")
    files = _files(lines.collect())
    want = set()
    for f, text in files.items():
        header, records = standard_records_by_python(text)
        for i, rec in enumerate(records, start=1):
            if len(rec) != len(header):
                want.add((f, i, len(rec), len(header)))
    got = {(r.file, r.record_no, r.fields, r.expected) for r in jobs.malformed_landing_records(spark, tiny).collect()}
    assert got == want


def test_default_dialect_bronze_fields(spark, tiny):
    lines = read_table(spark, tiny, "landing_lines")
    bronze = jobs.medallion.bronze_frames(lines)
    for table, cols in spec.LANDING_COLUMNS.items():
        files = {f: t for f, t in _files(lines.collect()).items() if f.startswith(f"{table}/")}
        want = []
        for text in files.values():
            header = default_fields_by_python(text[0])
            for line in text[1:]:
                if line == "":
                    continue
                fields = default_fields_by_python(line)
                if '""' in line or "\\" in line or line.count('"') % 2:
                    continue
                row = dict(zip(header, fields))
                want.append(tuple((row.get(c) or None) for c in cols))
        got_rows = [tuple(r[c] for c in cols) for r in bronze[table].collect()]
        assert set(want) <= set(got_rows)
        assert len(got_rows) == sum(1 for t in files.values() for x in t[1:] if x != "")


def test_landing_file_counts_law(spark, odd):
    for r in jobs.landing_file_counts(spark, odd).collect():
        assert r.standard_records <= r.default_records <= r.lines


def test_missing_landing_file_is_an_error(spark, tiny):
    lines = read_table(spark, tiny, "landing_lines").where(F.col("file").startswith("athlete_bio/"))
    with pytest.raises(FileNotFoundError):
        jobs.medallion.bronze_frames(lines)


def test_id_text_mismatches_by_python(spark, tiny):
    bio = {r.athlete_id for r in jobs.landing_records(spark, tiny, "athlete_bio").collect() if r.athlete_id is not None}
    res = defaultdict(int)
    for r in jobs.landing_records(spark, tiny, "athlete_event_results").collect():
        if r.athlete_id is not None:
            res[r.athlete_id] += 1

    def num(t):
        s = t.strip(" ")
        body = s[1:] if s[:1] in "+-" else s
        if body.isdigit() and body.isascii():
            v = int(s)
            if -(2**63) <= v < 2**63:
                return v
        return None

    want = {
        (r, b, num(r), n)
        for r, n in res.items() if r not in bio and num(r) is not None
        for b in bio if b != r and num(b) == num(r)
    }
    got = {(x.result_id, x.bio_id, x.value, x.results) for x in jobs.id_text_mismatches(spark, tiny).collect()}
    assert got == want


def test_default_dialect_equals_spark_csv_reader(spark, small, tmp_path):
    """On lines whose quoting is balanced and undoubled, records formed from
    the line table equal Spark's CSV reader on the same text as files."""
    lines = read_table(spark, small, "landing_lines")
    settled = lines.where(
        (F.col("line_no") == 1)
        | (~F.col("line").contains('""') & ~F.col("line").contains("\\")
           & ((F.length("line") - F.length(F.regexp_replace("line", '"', ""))) % 2 == 0))
    )
    for f, text in _files(settled.collect()).items():
        path = tmp_path / f
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(text) + "\n", encoding="utf-8")
    ours = jobs.medallion.bronze_frames(settled)
    for table, cols in spec.LANDING_COLUMNS.items():
        theirs = landing.read_csv_files(spark, str(tmp_path / table)).select(*cols)
        mine = ours[table].select(*cols)
        assert mine.count() == theirs.count()
        assert mine.exceptAll(theirs).count() == 0 and theirs.exceptAll(mine).count() == 0


def test_standard_dialect_equals_spark_multiline_reader(spark, small, tmp_path):
    lines = read_table(spark, small, "landing_lines")
    for f, text in _files(lines.collect()).items():
        path = tmp_path / f
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(text) + "\n", encoding="utf-8")
    for table, cols in spec.LANDING_COLUMNS.items():
        theirs = landing.read_csv_files(spark, str(tmp_path / table), "standard").select(*cols)
        mine = jobs.landing_records(spark, small, table).select(*cols)
        assert mine.count() == theirs.count()
        assert mine.exceptAll(theirs).count() == 0 and theirs.exceptAll(mine).count() == 0


def test_bronze_from_csv_files_equals_bronze_from_lines(spark, small, tmp_path):
    """Bronze from landing files on storage and from their line table agree
    where the default dialect's result is settled."""
    lines = read_table(spark, small, "landing_lines")
    settled = lines.where(
        (F.col("line_no") == 1)
        | (~F.col("line").contains('""') & ~F.col("line").contains("\\")
           & ((F.length("line") - F.length(F.regexp_replace("line", '"', ""))) % 2 == 0))
    )
    landing_root = tmp_path / "landing"
    for f, text in _files(settled.collect()).items():
        path = landing_root / f
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(text) + "\n", encoding="utf-8")
    from_files = Lake(spark, str(tmp_path / "lake_files"))
    from_lines = Lake(spark, str(tmp_path / "lake_lines"))
    a = jobs.medallion.build_bronze(from_files, str(landing_root), new_run_id())
    b = jobs.medallion.build_bronze(from_lines, settled, new_run_id())
    assert a == b
    for table, cols in spec.LANDING_COLUMNS.items():
        x = from_files.read("bronze", table).select(*cols)
        y = from_lines.read("bronze", table).select(*cols)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


BIO_HEAD = "athlete_id,name,sex,born,height,weight,country,country_noc,description,special_notes"
RESULT_HEAD = "athlete_id,edition,country_noc,sport,event,athlete,pos,medal"


def _table(spark, files):
    rows = [(f, n, line) for f, text in files.items() for n, line in enumerate(text, 1) if line is not None]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_bronze_keeps_every_header_column(spark):
    """Made-up files whose headers add or reorder columns."""
    frames = jobs.medallion.bronze_frames(_table(spark, {
        "athlete_bio/a.csv": [BIO_HEAD, "1,Ann"], "athlete_bio/b.csv": [BIO_HEAD, "2,Bo"],
        "athlete_bio/c.csv": ["coach,weight,height,athlete_id", "Kim,60,170,3"],
        "athlete_event_results/a.csv": [RESULT_HEAD, "1,G"],
    }))
    rows = {r.athlete_id: r for r in frames["athlete_bio"].collect()}
    assert (rows["3"].coach, rows["3"].height, rows["3"].weight, rows["3"].name) == ("Kim", "170", "60", None)
    assert rows["1"].name == "Ann" and rows["2"].coach is None


def test_bronze_refuses_a_file_without_header(spark):
    files = {"athlete_bio/a.csv": [BIO_HEAD, "1,Ann"], "athlete_bio/b.csv": [None, "2,Bo"], "athlete_event_results/a.csv": [RESULT_HEAD]}
    with pytest.raises(ValueError, match="athlete_bio/b.csv"):
        jobs.medallion.bronze_frames(_table(spark, files))


def test_checked_records_refuse_a_file_without_header(spark):
    files = {"athlete_bio/a.csv": [BIO_HEAD, "1,Ann"], "athlete_bio/b.csv": [None, "2,Bo"]}
    with pytest.raises(ValueError, match="athlete_bio/b.csv"):
        landing.checked_records(_table(spark, files), spec.BIO_COLUMNS, "athlete_id")


def test_csv_files_are_matched_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("athlete_id,height,weight\n1,170,60\n2,171,61\n")
    (tmp_path / "b.csv").write_text("athlete_id,weight,height\n3,62,172\n")
    rows = landing.read_csv_files(spark, str(tmp_path)).collect()
    assert sorted((r.athlete_id, r.height, r.weight) for r in rows) == [("1", "170", "60"), ("2", "171", "61"), ("3", "172", "62")]
