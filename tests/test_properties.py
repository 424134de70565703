"""Properties: the lenient integer reading equals Spark's non-ANSI cast, and
silver cleaning is idempotent."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from podium import spec
from podium.functions import lenient_int, scrub_text
from podium.operators.cleaning import silver_rows
from podium.sources.tables import read_table

# Text built from the characters that decide a numeric reading.
numeric_text = st.text(alphabet=list("0123456789+-. \t\neE,_dfNa"), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(numeric_text, min_size=1, max_size=40))
def test_lenient_int_equals_non_ansi_cast(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    ours = [r.x for r in df.select(lenient_int("v").alias("x")).collect()]
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        legacy = [r.x for r in df.select(F.col("v").cast("int").alias("x")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert ours == legacy, list(zip(values, ours, legacy))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=15)), min_size=1, max_size=30))
def test_scrub_is_idempotent_and_clean(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(scrub_text("v").alias("once"), scrub_text(scrub_text("v")).alias("twice")).collect()
    for r in rows:
        assert r.once == r.twice
        assert all(ch.isascii() and (ch.isalnum() or ch in " ,.'\"") for ch in r.once)


def test_silver_again_changes_nothing(spark, odd):
    for table, cols in spec.TEXT_COLUMNS.items():
        once = silver_rows(read_table(spark, odd, table), cols)
        twice = silver_rows(once, cols)
        assert once.count() == twice.count()
        assert once.exceptAll(twice).count() == 0


# Field text with the characters that make CSV hard: commas, quotes, line
# breaks and spaces; generated, so made up for the test.
field_text = st.text(alphabet=list('ab ,"\n'), max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(field_text, min_size=3, max_size=3), min_size=1, max_size=8))
def test_standard_records_read_back_what_csv_writes(spark, rows):
    import csv
    import io

    from podium.sources import landing

    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(["a", "b", "c"])
    writer.writerows(rows)
    text_lines = buf.getvalue().split("\n")[:-1]
    lines = spark.createDataFrame(
        [("t/part-0.csv", i + 1, t) for i, t in enumerate(text_lines)], "file string, line_no bigint, line string"
    )
    head = landing.headers(lines, "standard")
    records = landing.standard_records(lines, chunk_lines=2).where("record_no >= 1")
    got = [
        (r.a, r.b, r.c)
        for r in sorted(
            landing.records_to_columns(records, head, ("a", "b", "c"), "standard", keep=("record_no",)).collect(),
            key=lambda r: r.record_no,
        )
    ]
    # Three fields always make a non-empty line (",," at least); empty
    # fields read back as null.
    assert got == [tuple(v if v != "" else None for v in row) for row in rows]


_absent = object()
_text_field = st.one_of(st.just(_absent), st.none(), st.text(alphabet=list("abcÉ×"), max_size=4))
_id_field = st.one_of(
    st.just(_absent), st.none(), st.booleans(), st.integers(-(2**62), 2**62),
    st.floats(allow_nan=False, allow_infinity=False, width=64), st.text(alphabet=list("0123456789."), max_size=4),
)


@st.composite
def result_messages(draw):
    """JSON values of results messages, some truncated; made up for the test."""
    obj = {}
    for name, strategy in (("country_noc", _text_field), ("athlete_id", _id_field),
                           ("sport", _text_field), ("medal", _text_field)):
        value = draw(strategy)
        if value is not _absent:
            obj[draw(st.sampled_from([name, name, name.upper()]))] = value
    if draw(st.booleans()):
        obj["edition"] = "1960 Summer Games"
    text = __import__("json").dumps(obj, ensure_ascii=draw(st.booleans()))
    cut = draw(st.one_of(st.none(), st.integers(0, max(0, len(text) - 1))))
    return text if cut is None else text[:cut]


def _expected_fields(text):
    import json

    try:
        obj = json.loads(text)
    except ValueError:
        return (None, None, None, None)
    if not isinstance(obj, dict):
        return (None, None, None, None)
    ident = obj.get("athlete_id")
    number = float(ident) if isinstance(ident, (int, float)) and not isinstance(ident, bool) else None
    return (obj.get("country_noc"), number, obj.get("sport"), obj.get("medal"))


@settings(max_examples=40, deadline=None)
@given(st.lists(result_messages(), min_size=1, max_size=25))
def test_message_decoding_follows_the_rules(spark, texts):
    from podium.operators.messages import decode_results

    rows = [(b'"k"', t.encode("utf-8"), "athlete_results", 0, i) for i, t in enumerate(texts)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    got = {r.offset: (r.country_noc, r.athlete_id, r.sport, r.medal) for r in decode_results(records).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _expected_fields(t), t


def _expected_reason(text):
    import json

    if text is None or text == "":
        return "null_value"
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "bad_json"
    if obj.get("athlete_id") is None:
        return "no_athlete_id"
    ident = obj["athlete_id"]
    if isinstance(ident, bool) or not isinstance(ident, (int, float)):
        return "bad_athlete_id"
    if set(obj) - {"country_noc", "athlete_id", "sport", "medal"}:
        return "extra_fields"
    return None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(result_messages(), st.just(""), st.none()), min_size=1, max_size=25))
def test_message_problems_take_the_first_reason(spark, texts):
    from podium.operators.messages import message_problems

    rows = [(b'"k"', None if t is None else t.encode("utf-8"), "athlete_results", 0, i) for i, t in enumerate(texts)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    got = {r.offset: r.reason for r in message_problems(records).collect()}
    for i, t in enumerate(texts):
        assert got.get(i) == _expected_reason(t), t


@st.composite
def enriched_values(draw):
    """Enriched-topic JSON values, some truncated; made up for the test."""
    import datetime as dt
    import json

    obj = {}
    for name in ("sport", "medal", "sex", "country_noc"):
        value = draw(st.one_of(st.none(), st.text(alphabet=list("abÉ "), max_size=3)))
        if value is not None:
            obj[name] = value
    for name in ("avg_height", "avg_weight"):
        value = draw(st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64)))
        if value is not None:
            obj[name] = value
    if draw(st.booleans()):
        at = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=draw(st.integers(0, 10**9)))
        obj["timestamp"] = at.isoformat(timespec="milliseconds").replace("+00:00", "Z")
    text = json.dumps(obj)
    cut = draw(st.one_of(st.none(), st.integers(0, max(0, len(text) - 1))))
    return text if cut is None else text[:cut]


@settings(max_examples=30, deadline=None)
@given(st.lists(enriched_values(), min_size=1, max_size=20))
def test_enriched_decoding_follows_the_rules(spark, texts):
    import datetime as dt
    import json

    from podium.operators.messages import decode_enriched

    rows = [(b"k", t.encode("utf-8"), "athlete_enriched", 0, i, dt.datetime(2026, 5, 1)) for i, t in enumerate(texts)]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    )
    got = {r.offset: r for r in decode_enriched(records).collect()}
    for i, t in enumerate(texts):
        try:
            obj = json.loads(t)
        except ValueError:
            obj = None
        r = got[i]
        if not isinstance(obj, dict):
            assert (r.sport, r.avg_height, r.emitted, r.decodable) == (None, None, None, False), t
            continue
        assert r.decodable
        assert (r.sport, r.medal, r.sex, r.country_noc) == tuple(obj.get(k) for k in ("sport", "medal", "sex", "country_noc"))
        assert (r.avg_height, r.avg_weight) == (obj.get("avg_height"), obj.get("avg_weight"))
        if "timestamp" in obj:
            want = dt.datetime.fromisoformat(obj["timestamp"].replace("Z", "+00:00")).replace(tzinfo=None)
            assert r.emitted == want, t
        else:
            assert r.emitted is None


@st.composite
def message_keys(draw):
    """Record keys: well-formed quoted UUIDs and damaged ones; made up for the test."""
    import uuid

    text = f'"{uuid.UUID(int=draw(st.integers(0, 2**128 - 1)))}"'
    damage = draw(st.sampled_from(["none", "upper", "bare", "cut", "space", "null", "char"]))
    if damage == "upper":
        text = text.upper()
    elif damage == "bare":
        text = text.strip('"')
    elif damage == "cut":
        text = text[: draw(st.integers(0, 37))]
    elif damage == "space":
        text = text + " "
    elif damage == "char":
        i = draw(st.integers(1, 36))
        text = text[:i] + draw(st.sampled_from(list("g-Z{"))) + text[i + 1:]
    return None if damage == "null" else text


@settings(max_examples=30, deadline=None)
@given(st.lists(message_keys(), min_size=1, max_size=30))
def test_malformed_keys_are_exactly_the_damaged_ones(spark, keys):
    import re

    from podium.operators.messages import malformed_keys

    well = re.compile(r'"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"')
    rows = [(None if k is None else k.encode(), b"{}", "athlete_results", 0, i) for i, k in enumerate(keys)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    got = {r.offset for r in malformed_keys(records).collect()}
    assert got == {i for i, k in enumerate(keys) if k is None or not well.fullmatch(k)}


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["Judo", "Golf"]), st.sampled_from([None, "Gold"]), st.integers(0, 3), st.integers(0, 2),
            st.integers(0, 1), st.floats(150, 200, allow_nan=False),
        ),
        min_size=1, max_size=30,
    )
)
def test_latest_version_is_the_brute_force_pick(spark, recs):
    import datetime as dt

    from podium.operators.messages import latest_versions

    base = dt.datetime(2026, 5, 1)
    rows = [
        (0 if i % 2 else 1, i, sport, medal, "F", "ABC", h, None,
         None if e == 0 else base + dt.timedelta(seconds=e), base + dt.timedelta(seconds=rt), True)
        for i, (sport, medal, e, rt, _, h) in enumerate(recs)
    ]
    schema = ("partition int, offset long, sport string, medal string, sex string, country_noc string, "
              "avg_height double, avg_weight double, emitted timestamp, record_time timestamp, decodable boolean")
    got = {(r.sport, r.medal): (r.avg_height, r.versions) for r in latest_versions(spark.createDataFrame(rows, schema)).collect()}
    want = {}
    for row in rows:
        key = (row[2], row[3])
        order = (row[8] is not None, row[8] or base, row[9], row[0], row[1])
        best = want.get(key)
        if best is None or order > best[0]:
            want[key] = (order, row[6], (best[2] if best else 0) + 1)
        else:
            want[key] = (best[0], best[1], best[2] + 1)
    assert got == {k: (v[1], v[2]) for k, v in want.items()}


# Texts that hold a message but are not one JSON object, made up for the test.
NOT_ONE_OBJECT = [
    '{"country_noc":"USA","athlete_id":12} x', '{"athlete_id":1}{"athlete_id":2}', '{"athlete_id":1},{"athlete_id":2}',
    "{'athlete_id':12}", '[{"athlete_id":12}]', '{"athlete_id":12',
]


def test_only_one_whole_json_object_is_a_message(spark):
    from podium.operators.messages import decode_results, message_problems

    texts = [*NOT_ONE_OBJECT, '{"athlete_id":"NaN"}', ' {"athlete_id":12.0, "sport":"a]b"} ']
    rows = [(b"k", t.encode(), "athlete_results", 0, i) for i, t in enumerate(texts)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    ids = {r.offset: r.athlete_id for r in decode_results(records).collect()}
    assert ids == dict.fromkeys(range(len(texts) - 1)) | {len(texts) - 1: 12.0}
    reasons = {r.offset: r.reason for r in message_problems(records).collect()}
    assert reasons == dict.fromkeys(range(len(NOT_ONE_OBJECT)), "bad_json") | {len(NOT_ONE_OBJECT): "bad_athlete_id"}


def test_encoded_values_carry_the_given_time(spark, tiny):
    import datetime as dt
    import json

    from podium.plans.jobs import encode_enriched_values

    at = dt.datetime(2026, 5, 1, 12, 0, 0, 250_000, tzinfo=dt.timezone.utc)
    for r in encode_enriched_values(spark, tiny, at).collect():
        value = json.loads(r.value)
        assert value.pop("timestamp") == "2026-05-01T12:00:00.250Z" and None not in value.values()
        assert list(value) == [k for k in ("sport", "medal", "sex", "country_noc", "avg_height", "avg_weight") if k in value]
        assert ("medal" in value) == (r.medal is not None)
