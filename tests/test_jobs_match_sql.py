"""Every job with an SQL statement of its result matches DuckDB on it.

Run on the smallest table set and on the odd set, which holds nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from podium.plans import duckdb_sql as q
from podium.plans import jobs
from tests.compare import assert_same_rows, duck

CASES = [
    (jobs.scan_bio_table, q.BIO_TABLE_SQL, None),
    (jobs.scan_results_table, q.RESULTS_TABLE_SQL, None),
    (jobs.scrub_bio_text, q.SCRUBBED_BIO_SQL, None),
    (jobs.scrub_results_text, q.SCRUBBED_RESULTS_SQL, None),
    (jobs.dedup_scrubbed_bio, q.SILVER_BIO_SQL, None),
    (jobs.dedup_scrubbed_results, q.SILVER_RESULTS_SQL, None),
    (jobs.lenient_int_measures, q.LENIENT_INT_MEASURES_SQL, None),
    (jobs.lenient_double_measures, q.LENIENT_DOUBLE_MEASURES_SQL, None),
    (jobs.valid_measure_bio, q.VALID_BIO_SQL, None),
    (jobs.quarantine_bad_measures, q.REJECTED_BIO_SQL, None),
    (jobs.bio_filter_counts, q.BIO_FILTER_COUNTS_SQL, None),
    (jobs.bad_measure_values, q.BAD_MEASURE_VALUES_SQL, None),
    (jobs.duplicate_bio_ids, q.DUPLICATE_BIO_IDS_SQL, None),
    (jobs.duplicate_row_counts, q.DUPLICATE_ROW_COUNTS_SQL, None),
    (jobs.orphan_results, q.ORPHAN_RESULTS_SQL, None),
    (jobs.country_mismatch_results, q.COUNTRY_MISMATCH_SQL, None),
    (jobs.scrub_impact, q.SCRUB_IMPACT_SQL, None),
    (jobs.medal_table, q.MEDAL_TABLE_SQL, None),
    (jobs.athlete_careers, q.CAREERS_SQL, None),
    (jobs.relink_orphan_results, q.RELINKED_RESULTS_SQL, None),
    (jobs.results_per_hour, q.HOURLY_COUNTS_SQL, None),
    (jobs.silver_join, q.SILVER_JOIN_SQL, None),
    (jobs.gold_from_tables, q.GOLD_MEANS_SQL, ["sport", "medal", "sex", "country_noc", "avg_height", "avg_weight"]),
    (jobs.decode_result_messages, q.DECODED_RESULTS_SQL, None),
    (jobs.malformed_message_keys, q.MALFORMED_KEYS_SQL, None),
    (jobs.message_decode_failures, q.MESSAGE_PROBLEMS_SQL, None),
    (jobs.repeated_messages, q.REPEATED_RECORDS_SQL, None),
    (jobs.stream_lag_per_batch, q.BATCH_LAGS_SQL, None),
    (jobs.topic_partition_offsets, q.PARTITION_OFFSETS_SQL, None),
    (jobs.late_messages, q.LATE_RECORDS_SQL, None),
    (jobs.read_enriched_topic, q.DECODED_ENRICHED_SQL, None),
    (jobs.latest_enriched_averages, q.LATEST_VERSIONS_SQL, None),
    (jobs.enriched_replayed_versions, q.REPLAYED_VERSIONS_SQL, None),
    (jobs.enriched_batch_updates, q.BATCH_UPDATES_SQL, None),
    (jobs.enriched_history, q.HISTORY_SQL, None),
    (jobs.enrich_result_messages, q.ENRICHED_MESSAGES_SQL, None),
    (jobs.orphan_messages, q.ORPHAN_MESSAGES_SQL, None),
    (jobs.enrichment_match_counts, q.MATCH_COUNTS_SQL, None),
    (jobs.stream_final_means, q.TABLE_STREAM_MEANS_SQL, ["sport", "medal", "sex", "country_noc", "avg_height", "avg_weight"]),
    (jobs.run_enrichment, q.TOPIC_STREAM_MEANS_SQL, ["sport", "medal", "sex", "country_noc", "avg_height", "avg_weight"]),
    (jobs.stream_means_from_tables, q.TABLE_STREAM_MEANS_SQL,
     ["sport", "medal", "sex", "country_noc", "avg_height", "avg_weight"]),
    (jobs.batch_vs_stream_gaps, q.BATCH_VS_STREAM_SQL, None),
    (jobs.landing_header_check, q.HEADER_CHECK_SQL, None),
    (jobs.build_bronze, q.BRONZE_COUNTS_SQL, None),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("table_set", ["tiny", "odd"])
def test_job_matches_sql(spark, request, table_set, job, sql, columns):
    tables_dir = request.getfixturevalue(table_set)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql, columns)


@pytest.mark.parametrize("table_set", ["tiny", "odd"])
def test_sinks_hold_the_same_versions(spark, request, table_set):
    rows = jobs.sink_consistency(spark, request.getfixturevalue(table_set)).collect()
    assert rows and all(r.status == "same" and r.topic_copies == 1 and r.table_copies == 1 for r in rows)


def test_hours_are_those_of_utc(spark, tiny):
    want = {(r.hour, r.sport, r.messages) for r in jobs.results_per_hour(spark, tiny).collect()}
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = {(r.hour, r.sport, r.messages) for r in jobs.results_per_hour(spark, tiny).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want
