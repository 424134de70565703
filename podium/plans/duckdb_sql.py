"""DuckDB SQL stating what the jobs in :mod:`podium.plans.jobs` return.

Each constant is an independent statement of one job's result, written over
the tables registered as views under their own names. The test suite runs
them with DuckDB next to the Spark jobs and compares the rows. Jobs whose
output is random (message keys, processing times, previews) or needs a CSV
parser are checked by other tests instead.

The fragments below restate the rules in SQL: the silver scrub, the lenient
integer reading and Spark's lenient double reading.
"""

from __future__ import annotations

from podium import spec

# Whitespace trimmed around numbers: space, tab, line feed, carriage return,
# vertical tab and form feed.
_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def scrub(c: str) -> str:
    """SQL for the silver scrub of column ``c``."""
    return f"regexp_replace(coalesce({c}, 'None'), '[^a-zA-Z0-9 ,.''\"]', '', 'g')"


def lenient_int(c: str) -> str:
    """SQL for the lenient integer reading of column ``c``."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d*)\\s*') "
        f"THEN TRY_CAST(regexp_extract({c}, '^\\s*([+-]?)', 1) || "
        f"coalesce(nullif(regexp_extract({c}, '^\\s*[+-]?(\\d*)', 1), ''), '0') AS INTEGER) END)"
    )


def lenient_double(c: str) -> str:
    """SQL for the lenient double reading of column ``c``."""
    t = f"trim({c}, {_WS})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?[dDfF]?') "
        f"THEN TRY_CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE) "
        f"WHEN {t} IN ('NaN', '+NaN', '-NaN') OR lower({t}) = 'nan' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN lower({t}) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN lower({t}) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE) END)"
    )


def _valid(prefix: str = "") -> str:
    return f"{lenient_int(prefix + 'height')} IS NOT NULL AND {lenient_int(prefix + 'weight')} IS NOT NULL"


def _scrubbed_select(columns, text_columns, id_as_text: bool = False) -> str:
    out = []
    for c in columns:
        if c in text_columns:
            out.append(f"{scrub(c)} AS {c}")
        elif c == "athlete_id" and id_as_text:
            out.append("CAST(athlete_id AS VARCHAR) AS athlete_id")
        else:
            out.append(c)
    return ", ".join(out)


_BIO_SCRUBBED = f"SELECT {_scrubbed_select(spec.BIO_COLUMNS, spec.BIO_TEXT_COLUMNS)} FROM athlete_bio"
_RESULTS_SCRUBBED = f"SELECT {_scrubbed_select(spec.RESULT_COLUMNS, spec.RESULT_TEXT_COLUMNS)} FROM athlete_event_results"
_BIO_SILVER = f"SELECT DISTINCT {_scrubbed_select(spec.BIO_COLUMNS, spec.BIO_TEXT_COLUMNS, True)} FROM athlete_bio"
_RESULTS_SILVER = (
    f"SELECT DISTINCT {_scrubbed_select(spec.RESULT_COLUMNS, spec.RESULT_TEXT_COLUMNS, True)} FROM athlete_event_results"
)

SCRUBBED_BIO_SQL = _BIO_SCRUBBED
SCRUBBED_RESULTS_SQL = _RESULTS_SCRUBBED
SILVER_BIO_SQL = f"SELECT DISTINCT * FROM ({_BIO_SCRUBBED})"
SILVER_RESULTS_SQL = f"SELECT DISTINCT * FROM ({_RESULTS_SCRUBBED})"

BIO_TABLE_SQL = "SELECT * FROM athlete_bio"
RESULTS_TABLE_SQL = "SELECT * FROM athlete_event_results"

LENIENT_INT_MEASURES_SQL = (
    f"SELECT athlete_id, height, weight, {lenient_int('height')} AS height_int, "
    f"{lenient_int('weight')} AS weight_int FROM athlete_bio"
)
LENIENT_DOUBLE_MEASURES_SQL = (
    f"SELECT athlete_id, height, weight, {lenient_double('height')} AS height_num, "
    f"{lenient_double('weight')} AS weight_num FROM athlete_bio"
)
VALID_BIO_SQL = f"SELECT * FROM athlete_bio WHERE {_valid()}"
REJECTED_BIO_SQL = f"""
SELECT *, CASE WHEN {lenient_int('height')} IS NULL AND {lenient_int('weight')} IS NULL THEN 'both'
               WHEN {lenient_int('height')} IS NULL THEN 'height' ELSE 'weight' END AS reason
FROM athlete_bio WHERE NOT ({_valid()})
"""
BIO_FILTER_COUNTS_SQL = f"SELECT count(*) AS total, count(*) FILTER (WHERE {_valid()}) AS valid FROM athlete_bio"
BAD_MEASURE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, {m} AS value, count(*) AS rows, {lenient_double(m)} AS as_number "
    f"FROM athlete_bio WHERE {m} IS NOT NULL AND {lenient_int(m)} IS NULL GROUP BY {m}"
    for m in spec.MEASURES
)


def _differs(c: str) -> str:
    return f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"


DUPLICATE_BIO_IDS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM athlete_bio),
     r AS (SELECT athlete_id, count(*) AS rows FROM athlete_bio GROUP BY athlete_id),
     d AS (SELECT athlete_id, count(*) AS versions,
                  list_sort(list_filter([{', '.join(_differs(c) for c in spec.BIO_COLUMNS[1:])}], lambda x: x IS NOT NULL)) AS differing
           FROM v GROUP BY athlete_id HAVING count(*) > 1)
SELECT d.athlete_id, versions, rows, differing FROM d JOIN r USING (athlete_id)
"""

DUPLICATE_ROW_COUNTS_SQL = f"""
SELECT 'athlete_bio' AS "table", (SELECT count(*) FROM athlete_bio) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM athlete_bio)) AS distinct_raw,
       (SELECT count(*) FROM ({SILVER_BIO_SQL})) AS distinct_scrubbed
UNION ALL
SELECT 'athlete_event_results', (SELECT count(*) FROM athlete_event_results),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM athlete_event_results)),
       (SELECT count(*) FROM ({SILVER_RESULTS_SQL}))
"""

ORPHAN_RESULTS_SQL = """
SELECT * FROM athlete_event_results r
WHERE r.athlete_id IS NULL OR NOT EXISTS (SELECT 1 FROM athlete_bio b WHERE b.athlete_id = r.athlete_id)
"""

COUNTRY_MISMATCH_SQL = """
WITH b AS (SELECT athlete_id,
                  coalesce(list_sort(list_distinct(list(country_noc) FILTER (WHERE country_noc IS NOT NULL))),
                           CAST([] AS VARCHAR[])) AS bio_nocs
           FROM athlete_bio GROUP BY athlete_id)
SELECT r.athlete_id, r.country_noc AS result_noc, b.bio_nocs, r.sport, r.medal
FROM athlete_event_results r JOIN b USING (athlete_id)
WHERE r.country_noc IS NULL
   OR NOT EXISTS (SELECT 1 FROM athlete_bio x WHERE x.athlete_id = r.athlete_id AND x.country_noc = r.country_noc)
"""


def _impact(table: str, c: str) -> str:
    s = f"regexp_replace({c}, '[^a-zA-Z0-9 ,.''\"]', '', 'g')"
    return (
        f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {s} <> {c}) AS changed, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {s} = '' AND {c} <> '') AS emptied, "
        f"coalesce(sum(length({c}) - length({s})) FILTER (WHERE {c} IS NOT NULL), 0) AS chars_removed "
        f"FROM {table}"
    )


SCRUB_IMPACT_SQL = " UNION ALL ".join(
    [_impact(spec.BIO_TABLE, c) for c in spec.BIO_TEXT_COLUMNS]
    + [_impact(spec.RESULTS_TABLE, c) for c in spec.RESULT_TEXT_COLUMNS]
)

SILVER_JOIN_SQL = f"""
WITH b AS ({_BIO_SILVER}), r AS ({_RESULTS_SILVER})
SELECT athlete_id, country_noc, b.name, b.sex, b.born, b.height, b.weight, b.country, b.description,
       b.special_notes, r.edition, r.sport, r.event, r.athlete, r.pos, r.medal
FROM r JOIN b USING (athlete_id, country_noc)
"""

GOLD_MEANS_SQL = f"""
WITH b AS ({_BIO_SILVER}), r AS ({_RESULTS_SILVER})
SELECT r.sport, r.medal, b.sex, country_noc,
       avg({lenient_double('b.height')}) AS avg_height, avg({lenient_double('b.weight')}) AS avg_weight
FROM r JOIN b USING (athlete_id, country_noc)
GROUP BY r.sport, r.medal, b.sex, country_noc
"""

MEDAL_TABLE_SQL = f"""
WITH m AS (SELECT DISTINCT edition, sport, event, country_noc, medal FROM ({_RESULTS_SILVER})
           WHERE medal IN ('Gold', 'Silver', 'Bronze'))
SELECT edition, country_noc, count(*) FILTER (WHERE medal = 'Gold') AS gold,
       count(*) FILTER (WHERE medal = 'Silver') AS silver, count(*) FILTER (WHERE medal = 'Bronze') AS bronze,
       count(*) AS total
FROM m GROUP BY edition, country_noc
"""

# ------------------------------------------------------------------ topics

def _str_field(name: str) -> str:
    return (
        f"CASE WHEN ok THEN CASE json_type(v, '$.{name}') WHEN 'VARCHAR' THEN json_extract_string(v, '$.{name}') "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(v, '$.{name}') AS VARCHAR) END END AS {name}"
    )


def _num_field(name: str) -> str:
    return (
        f"CASE WHEN ok AND json_type(v, '$.{name}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
        f"THEN CAST(json_extract(v, '$.{name}') AS DOUBLE) END AS {name}"
    )


_DECODED_RESULTS = f"""
WITH m AS (SELECT "partition", "offset", decode(key) AS key, decode(value) AS v FROM result_messages),
     n AS (SELECT *, coalesce(json_type(CASE WHEN json_valid(v) THEN v ELSE 'null' END) = 'OBJECT', false) AS ok FROM m),
     o AS (SELECT * REPLACE (CASE WHEN ok THEN v ELSE '{{}}' END AS v) FROM n)
SELECT "partition", "offset", key,
       {_str_field('country_noc')}, {_num_field('athlete_id')}, {_str_field('sport')}, {_str_field('medal')}
FROM o
"""

DECODED_RESULTS_SQL = _DECODED_RESULTS

MALFORMED_KEYS_SQL = """
SELECT "partition", "offset", decode(key) AS key FROM result_messages
WHERE key IS NULL OR NOT regexp_full_match(decode(key), '"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"')
"""

MESSAGE_PROBLEMS_SQL = """
WITH m0 AS (SELECT "partition", "offset", value, decode(value) AS raw_text FROM result_messages),
     m AS (SELECT *, CASE WHEN coalesce(json_type(CASE WHEN json_valid(raw_text) THEN raw_text ELSE 'null' END) = 'OBJECT', false)
                          THEN raw_text ELSE '{}' END AS v FROM m0),
     r AS (SELECT *, CASE
        WHEN value IS NULL OR octet_length(value) = 0 THEN 'null_value'
        WHEN NOT coalesce(json_type(CASE WHEN json_valid(raw_text) THEN raw_text ELSE 'null' END) = 'OBJECT', false) THEN 'bad_json'
        WHEN coalesce(json_type(v, '$.athlete_id'), 'NULL') = 'NULL' THEN 'no_athlete_id'
        WHEN json_type(v, '$.athlete_id') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN 'bad_athlete_id'
        WHEN len(list_filter(json_keys(v), lambda k: k NOT IN ('country_noc', 'athlete_id', 'sport', 'medal'))) > 0
             THEN 'extra_fields' END AS reason FROM m)
SELECT "partition", "offset", reason, raw_text AS raw FROM r WHERE reason IS NOT NULL
"""

REPEATED_RECORDS_SQL = """
SELECT decode(key) AS key, decode(value) AS value, count(*) AS copies, min("offset") AS first_offset,
       max("offset") AS last_offset, count(DISTINCT "partition") AS partitions
FROM result_messages GROUP BY key, value HAVING count(*) > 1
"""

PARTITION_OFFSETS_SQL = """
WITH t AS (SELECT topic, "partition", "offset", "timestamp" FROM result_messages
           UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM enriched_messages)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM t GROUP BY topic, "partition"
"""

LATE_RECORDS_SQL = """
WITH w AS (SELECT "partition", "offset", "timestamp",
                  max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
           FROM result_messages)
SELECT "partition", "offset", "timestamp", (epoch_us(mx) - epoch_us("timestamp")) / 1e6 AS lag_seconds
FROM w WHERE mx > "timestamp"
"""


DECODED_ENRICHED_SQL = f"""
WITH m AS (SELECT "partition", "offset", decode(key) AS key, decode(value) AS v, "timestamp" AS record_time
           FROM enriched_messages),
     n AS (SELECT *, coalesce(json_type(CASE WHEN json_valid(v) THEN v ELSE 'null' END) = 'OBJECT', false) AS ok FROM m),
     o AS (SELECT * REPLACE (CASE WHEN ok THEN v ELSE '{{}}' END AS v) FROM n)
SELECT "partition", "offset", key, {_str_field('sport')}, {_str_field('medal')}, {_str_field('sex')},
       {_str_field('country_noc')}, {_num_field('avg_height')}, {_num_field('avg_weight')},
       CASE WHEN ok THEN TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ) END AS emitted,
       record_time
FROM o
"""

_DECODED_ENRICHED_OK = DECODED_ENRICHED_SQL.replace(
    "       record_time\nFROM o", "       record_time, ok\nFROM o"
)

LATEST_VERSIONS_SQL = f"""
WITH d AS ({_DECODED_ENRICHED_OK}),
     u AS (SELECT * FROM d WHERE ok AND sport IS NOT NULL AND sex IS NOT NULL AND country_noc IS NOT NULL),
     w AS (SELECT *, row_number() OVER (PARTITION BY sport, medal, sex, country_noc
                                        ORDER BY emitted DESC NULLS LAST, record_time DESC, "partition" DESC,
                                                 "offset" DESC) AS rn,
                  count(*) OVER (PARTITION BY sport, medal, sex, country_noc) AS versions
           FROM u)
SELECT sport, medal, sex, country_noc, avg_height, avg_weight, emitted, versions FROM w WHERE rn = 1
"""

REPLAYED_VERSIONS_SQL = f"""
WITH d AS ({_DECODED_ENRICHED_OK})
SELECT sport, medal, sex, country_noc, avg_height, avg_weight, count(*) AS copies, count(DISTINCT key) AS keys,
       min(emitted) AS first_emitted, max(emitted) AS last_emitted
FROM d WHERE ok GROUP BY sport, medal, sex, country_noc, avg_height, avg_weight HAVING count(*) > 1
"""

BATCH_UPDATES_SQL = f"""
WITH d AS ({_DECODED_ENRICHED_OK})
SELECT key, count(*) AS updates,
       count(DISTINCT {{'s': sport, 'm': medal, 'x': sex, 'c': country_noc}}) FILTER (WHERE ok) AS groups,
       count(*) FILTER (WHERE NOT ok) AS undecodable, min(emitted) AS first_emitted, max(emitted) AS last_emitted
FROM d GROUP BY key
"""

_VALID_BIO_BY_ID = f"""
SELECT CAST(athlete_id AS DOUBLE) AS bid, sex, country_noc, height, weight FROM athlete_bio WHERE {_valid()}
"""

ENRICHED_MESSAGES_SQL = f"""
WITH d AS ({_DECODED_RESULTS}), b AS ({_VALID_BIO_BY_ID})
SELECT d."partition", d."offset", d.sport, d.medal, b.sex, b.country_noc, b.height, b.weight
FROM d LEFT JOIN b ON d.athlete_id = b.bid
"""

ORPHAN_MESSAGES_SQL = f"""
WITH d AS ({_DECODED_RESULTS}),
     s AS (SELECT CAST(athlete_id AS DOUBLE) AS bid, count(*) FILTER (WHERE {_valid()}) AS nv
           FROM athlete_bio GROUP BY 1)
SELECT d."partition", d."offset", d.athlete_id,
       CASE WHEN d.athlete_id IS NULL THEN 'no_id' WHEN s.bid IS NULL THEN 'no_bio' ELSE 'bad_measures' END AS cause
FROM d LEFT JOIN s ON d.athlete_id = s.bid
WHERE d.athlete_id IS NULL OR s.bid IS NULL OR s.nv = 0
"""

MATCH_COUNTS_SQL = f"""
WITH d AS ({_DECODED_RESULTS}),
     s AS (SELECT CAST(athlete_id AS DOUBLE) AS bid, count(*) FILTER (WHERE {_valid()}) AS nv,
                  count(*) FILTER (WHERE {_valid()} AND sex IS NOT NULL AND country_noc IS NOT NULL) AS nk
           FROM athlete_bio GROUP BY 1),
     j AS (SELECT d.*, coalesce(s.nv, 0) AS nv, coalesce(s.nk, 0) AS nk FROM d LEFT JOIN s ON d.athlete_id = s.bid)
SELECT count(*) AS messages, count(athlete_id) AS with_id, count(*) FILTER (WHERE nv > 0) AS matched,
       coalesce(sum(nv), 0) AS joined_rows, coalesce(sum(nk) FILTER (WHERE sport IS NOT NULL), 0) AS kept_rows
FROM j
"""


def _stream_means(messages: str) -> str:
    return f"""
WITH d AS ({messages}), b AS ({_VALID_BIO_BY_ID})
SELECT d.sport, d.medal, b.sex, b.country_noc,
       avg({lenient_double('b.height')}) AS avg_height, avg({lenient_double('b.weight')}) AS avg_weight
FROM d JOIN b ON d.athlete_id = b.bid
WHERE d.sport IS NOT NULL AND b.sex IS NOT NULL AND b.country_noc IS NOT NULL
GROUP BY d.sport, d.medal, b.sex, b.country_noc
"""


# Final means of the stream over the recorded results topic.
TOPIC_STREAM_MEANS_SQL = _stream_means(_DECODED_RESULTS)
# Final means of the stream over the published results table.
TABLE_STREAM_MEANS_SQL = _stream_means(
    "SELECT CAST(athlete_id AS DOUBLE) AS athlete_id, sport, medal FROM athlete_event_results"
)

BATCH_VS_STREAM_SQL = f"""
WITH g AS ({GOLD_MEANS_SQL}), s AS ({TABLE_STREAM_MEANS_SQL})
SELECT CASE WHEN g.sport IS NOT NULL THEN g.sport ELSE s.sport END AS sport,
       CASE WHEN g.sport IS NOT NULL THEN g.medal ELSE s.medal END AS medal,
       CASE WHEN g.sport IS NOT NULL THEN g.sex ELSE s.sex END AS sex,
       CASE WHEN g.sport IS NOT NULL THEN g.country_noc ELSE s.country_noc END AS country_noc,
       g.avg_height AS batch_height, g.avg_weight AS batch_weight,
       s.avg_height AS stream_height, s.avg_weight AS stream_weight,
       CASE WHEN g.sport IS NOT NULL AND s.sport IS NOT NULL THEN 'both'
            WHEN g.sport IS NOT NULL THEN 'batch_only' ELSE 'stream_only' END AS side
FROM g FULL OUTER JOIN s
  ON g.sport = s.sport AND g.medal = coalesce(s.medal, 'None') AND g.sex = s.sex AND g.country_noc = s.country_noc
"""

# ----------------------------------------------------------------- landing


def _table_of(col: str) -> str:
    return (
        f"CASE WHEN starts_with({col}, 'athlete_bio/') THEN 'athlete_bio' "
        f"WHEN starts_with({col}, 'athlete_event_results/') THEN 'athlete_event_results' END"
    )


HEADER_CHECK_SQL = f"""
WITH f AS (SELECT file, max(CASE WHEN line_no = 1 THEN line END) AS header, count(*) AS lines
           FROM landing_lines GROUP BY file),
     t AS (SELECT *, {_table_of('file')} AS "table", string_split(coalesce(header, ''), ',') AS names FROM f),
     m AS (SELECT *, CASE "table"
                 WHEN 'athlete_bio' THEN list_filter({list(spec.BIO_COLUMNS)}, lambda c: NOT list_contains(names, c))
                 WHEN 'athlete_event_results' THEN list_filter({list(spec.RESULT_COLUMNS)}, lambda c: NOT list_contains(names, c))
                 ELSE CAST([] AS VARCHAR[]) END AS missing FROM t)
SELECT file, "table", header, missing, len(missing) = 0 AND "table" IS NOT NULL AS ok, lines FROM m
"""

BRONZE_COUNTS_SQL = f"""
SELECT {_table_of('file')} AS "table", count(*) AS rows FROM landing_lines
WHERE line_no > 1 AND line <> '' AND {_table_of('file')} IS NOT NULL GROUP BY 1
"""

BATCH_LAGS_SQL = """
WITH b AS (SELECT batch_id, min(r.timestamp) oldest, max(r.timestamp) newest, count(r."offset") records
           FROM enrichment_offsets o LEFT JOIN result_messages r
             ON r.topic = o.topic AND r.partition = o.partition AND r."offset" BETWEEN o.first_offset AND o.last_offset
           GROUP BY batch_id),
     e AS (SELECT batch_id, max(timestamp) emitted FROM athlete_enriched GROUP BY batch_id)
SELECT b.batch_id, records, oldest, newest, emitted,
       (epoch_us(emitted) - epoch_us(oldest)) / 1e6 AS oldest_lag_seconds,
       (epoch_us(emitted) - epoch_us(newest)) / 1e6 AS newest_lag_seconds
FROM b LEFT JOIN e USING (batch_id)
"""

_TEXT = "FILTER (WHERE {0} <> 'None')"
CAREERS_SQL = f"""
WITH e AS (SELECT athlete_id, edition, sport, event, bool_or(medal = 'Gold') AS g, bool_or(medal = 'Silver') AS s,
                  bool_or(medal = 'Bronze') AS b
           FROM ({_RESULTS_SCRUBBED}) WHERE athlete_id IS NOT NULL GROUP BY ALL),
     n AS (SELECT athlete_id, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names
           FROM athlete_bio GROUP BY athlete_id)
SELECT e.athlete_id, coalesce(any_value(names), []) AS names, count(DISTINCT edition) {_TEXT.format('edition')} AS games,
       min(TRY_CAST(nullif(regexp_extract(edition, '^[0-9]{{4}}'), '') AS INTEGER)) AS first_year,
       max(TRY_CAST(nullif(regexp_extract(edition, '^[0-9]{{4}}'), '') AS INTEGER)) AS last_year,
       coalesce(list_sort(list(DISTINCT sport) {_TEXT.format('sport')}), []) AS sports, count(*) AS events,
       count(*) FILTER (WHERE g) AS gold, count(*) FILTER (WHERE s) AS silver, count(*) FILTER (WHERE b) AS bronze
FROM e LEFT JOIN n USING (athlete_id) GROUP BY e.athlete_id
"""

_SAME_NAME = "nullif(trim(regexp_replace(lower({0}), ' +', ' ', 'g'), ' '), '')"
RELINKED_RESULTS_SQL = f"""
WITH n AS (SELECT country_noc, {_SAME_NAME.format('name')} AS same, min(athlete_id) AS id, count(DISTINCT athlete_id) AS ids
           FROM athlete_bio GROUP BY ALL),
     r AS (SELECT r.*, n.id, CASE WHEN r.athlete_id IN (SELECT athlete_id FROM athlete_bio) THEN 'id' WHEN n.ids = 1 THEN 'name'
                                  WHEN n.ids > 1 THEN 'ambiguous' ELSE 'unknown' END AS link
           FROM athlete_event_results r LEFT JOIN n ON r.country_noc = n.country_noc AND {_SAME_NAME.format('r.athlete')} = n.same)
SELECT CASE link WHEN 'name' THEN id ELSE athlete_id END AS athlete_id, edition, country_noc, sport, event, athlete, pos, medal,
       athlete_id AS old_athlete_id, link FROM r
"""

HOURLY_COUNTS_SQL = f"""
WITH m AS (SELECT r.*, d.sport, d.medal FROM result_messages r JOIN ({_DECODED_RESULTS}) d USING ("partition", "offset")),
     f AS (SELECT * FROM m QUALIFY key IS NULL OR row_number() OVER (PARTITION BY key, value ORDER BY "offset", "partition") = 1)
SELECT date_trunc('hour', timestamp) AS hour, sport, count(*) AS messages, count(medal) AS medals FROM f GROUP BY ALL
"""

# Versions of each group's averages in the enriched table, with the time each was valid.
HISTORY_SQL = """
WITH picked AS (
  SELECT sport, medal, sex, country_noc, timestamp, avg_height, avg_weight
  FROM athlete_enriched
  QUALIFY row_number() OVER (PARTITION BY sport, medal, sex, country_noc, timestamp
    ORDER BY batch_id DESC, avg_height DESC NULLS LAST, avg_weight DESC NULLS LAST) = 1),
before AS (
  SELECT *, row_number() OVER g AS n, lag(avg_height) OVER g AS old_height, lag(avg_weight) OVER g AS old_weight
  FROM picked WINDOW g AS (PARTITION BY sport, medal, sex, country_noc ORDER BY timestamp))
SELECT sport, medal, sex, country_noc, avg_height, avg_weight, timestamp AS valid_from,
       lead(timestamp) OVER (PARTITION BY sport, medal, sex, country_noc ORDER BY timestamp) AS valid_to
FROM before
WHERE n = 1 OR avg_height IS DISTINCT FROM old_height OR avg_weight IS DISTINCT FROM old_weight
"""
