"""The command line lists every job taking a session and a folder of tables."""

from __future__ import annotations

from podium.__main__ import available
from podium.plans import jobs


def test_cli_lists_the_jobs():
    names = set(available())
    assert {"run_medallion", "gold_from_tables", "run_enrichment", "sink_consistency", "scan_bio_table"} <= names
    assert all(callable(getattr(jobs, n)) for n in names)
