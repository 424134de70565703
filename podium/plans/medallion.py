"""The batch path: landing CSV to bronze, silver and gold Parquet tables.

* **bronze** keeps every landing record as text columns, one table per
  source table, read with the default CSV dialect.
* **silver** scrubs the text columns and drops rows repeated after scrubbing.
* **gold** joins silver results to silver bios on the text id and the
  scrubbed country code and writes ``avg_stats``: mean height and weight per
  sport, medal, sex and country, stamped with the run's time.

Bronze and silver are dealt to buckets by athlete. For each bucket the lake also
keeps the sums and counts behind gold's means. They let later deliveries change
gold without a new join of everything: :func:`add_delivery` adds what new rows
contribute, and :func:`correct_delivery` replaces the buckets of corrected athletes.

Each stage reads only what the previous stage committed and replaces its own
output atomically (see :class:`podium.sources.lake.Lake`). A run has an id;
a run that stopped can be resumed under the same id, rerunning from the
first stage it did not complete.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import spec
from podium.functions.messages import stamp_time
from podium.operators.aggregates import added_up, joined_group_sums, means
from podium.operators.cleaning import dedup_rows, map_text_columns, silver_rows
from podium.sources import landing
from podium.sources.lake import BUCKET, Change, Lake, new_run_id, report

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold")

#: Layer of the sums and counts behind gold's means, per bucket of athletes.
SUMS = "sums"
#: Key of all bucketed tables.
ATHLETE = "athlete_id"


class StageFailed(RuntimeError):
    """A medallion stage failed; later stages were skipped."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"medallion stage {stage} failed: {cause}")
        self.stage = stage


def write_tables(lake: Lake, frames: dict[str, DataFrame], layer: str, run_id: str) -> dict[str, tuple[str, int]]:
    """Write a stage's tables as concurrent Spark jobs; returns paths and counts.

    The tables of one stage do not depend on each other, so their jobs run
    side by side and fill each other's idle slots at stage boundaries.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        futures = {t: pool.submit(lake.write, df, layer, t, run_id, ATHLETE) for t, df in frames.items()}
        return {t: f.result() for t, f in futures.items()}


def bronze_frames(lines: DataFrame, tables: dict[str, Sequence[str]] = spec.LANDING_COLUMNS) -> dict[str, DataFrame]:
    """Bronze DataFrames from a landing line table, one per source table.

    Each has its table's columns and every other column that a header names.
    Raises when a table has no landing file, or a file no header line, so bad
    input can never leave an earlier bronze table in place.

    Most files of a table share one header, which the plan holds as a constant.
    Only files with another are looked up, so lines are not shuffled by file.
    """
    head = landing.headers(lines, "default").withColumn("table", landing.table_of_file(F.col("file"), tables))
    headless = lines.select("file").distinct().join(head, "file", "left_anti").head(1)
    if headless:
        raise ValueError(f"landing file {headless[0]['file']} has no header line")
    layouts: dict[str, list[list[str]]] = {t: [] for t in tables}
    for r in head.where("table IS NOT NULL").groupBy("table", "header_names").count().orderBy(F.desc("count"), "header_names").collect():
        layouts[r["table"]].append(r["header_names"])
    missing = sorted(t for t, found in layouts.items() if not found)
    if missing:
        raise FileNotFoundError(f"no landing file for {', '.join(missing)}")
    records = landing.default_record_lines(lines)
    out = {}
    for table, cols in tables.items():
        usual, *others = layouts[table]
        every = dict.fromkeys([*cols, *(c for names in layouts[table] for c in names if c)])
        mine = records.where(F.col("file").startswith(f"{table}/"))
        names = F.array(*(F.lit(c) for c in usual))
        if others:
            odd = head.where((F.col("table") == table) & (F.col("header_names") != names)).select("file", "header_names")
            mine = mine.join(odd, "file", "left").withColumn("header_names", F.coalesce("header_names", names))
        else:
            mine = mine.withColumn("header_names", names)
        out[table] = landing.fields_to_columns(mine, tuple(every), "default", keep=())
    return out


def bronze_from_csv(spark: SparkSession, landing_root: str) -> dict[str, DataFrame]:
    """Bronze DataFrames from the CSV files under ``<landing_root>/<table>/``."""
    return {t: landing.read_csv_files(spark, f"{landing_root.rstrip('/')}/{t}") for t in spec.LANDING_COLUMNS}


def _write_bronze(lake: Lake, source: DataFrame | str, run_id: str) -> dict[str, tuple[str, int]]:
    frames = bronze_from_csv(lake.spark, source) if isinstance(source, str) else bronze_frames(source)
    return write_tables(lake, frames, "bronze", run_id)


def build_bronze(lake: Lake, source: DataFrame | str, run_id: str) -> dict[str, int]:
    """Write bronze from a landing line table or a folder of CSV files; returns each table's row count."""
    written = _write_bronze(lake, source, run_id)
    lake.commit("bronze", written, run_id)
    for t, (_, n) in written.items():
        report(f"bronze {t}", lake.read("bronze", t), n)
    return {t: n for t, (_, n) in written.items()}


def silver_frames(lake: Lake) -> dict[str, DataFrame]:
    """Silver DataFrames from the lake's current bronze tables."""
    return {t: silver_rows(lake.read("bronze", t), spec.TEXT_COLUMNS[t]) for t in spec.TEXT_COLUMNS}


def build_silver(lake: Lake, run_id: str) -> dict[str, int]:
    """Write silver from bronze; returns each table's row count."""
    written = write_tables(lake, silver_frames(lake), "silver", run_id)
    lake.commit("silver", written, run_id)
    for t, (_, n) in written.items():
        report(f"silver {t}", lake.read("silver", t), n)
    return {t: n for t, (_, n) in written.items()}


def gold_frame(bio: DataFrame, results: DataFrame, at=None) -> DataFrame:
    """Gold ``avg_stats`` from silver bios and results.

    Inner join on equal ``athlete_id`` text and equal scrubbed
    ``country_noc``; each result row pairs with every matching bio row. Means
    of the lenient double readings of height and weight per sport, medal,
    sex and country, each skipping its own unreadable values.
    """
    return stamped_means(athlete_sums(bio, results), at)


def athlete_sums(bio: DataFrame, results: DataFrame, buckets: Column | None = None) -> DataFrame:
    """Sums and counts behind the gold means per group, and per bucket if ``buckets`` tells each result's.

    Those of several pairs of tables add up to those of all the pairs' joined rows.
    """
    keys = [BUCKET] if buckets is not None else []
    return joined_group_sums(
        facts=results.withColumn(BUCKET, buckets) if keys else results,
        dims=bio,
        join_keys=spec.BATCH_JOIN_KEYS,
        fact_keys=(*keys, "sport", "medal"),
        dim_keys=("sex",),
        measures=spec.MEASURES,
        group_order=(*keys, *spec.GROUP_KEYS),
    )


def stamped_means(sums: DataFrame, at=None) -> DataFrame:
    """Gold ``avg_stats`` from one row of sums and counts per group."""
    return means(sums, spec.GROUP_KEYS, spec.MEASURES).withColumn("timestamp", stamp_time(at))


def build_gold(lake: Lake, run_id: str, at=None) -> dict[str, int]:
    """Write gold ``avg_stats`` and the sums behind it from silver; returns its row count."""
    sums = athlete_sums(lake.read("silver", spec.BIO_TABLE), lake.read("silver", spec.RESULTS_TABLE), lake.bucket_of(ATHLETE))
    return _commit_gold(lake, Change([lake.write(sums, SUMS, spec.GOLD_TABLE, run_id)]), {}, run_id, at)


def _commit_gold(lake: Lake, sums: Change, others: dict[tuple[str, str], Change], run_id: str, at=None) -> dict[str, int]:
    """Write gold from the stored sums after the change ``sums``, and commit it with ``others`` at once."""
    parts = [lake.read_version(path) for path, _ in sums.versions]
    if sums.replaces is not None:
        kept = set(range(lake.buckets)) - set(sums.replaces)
        parts.append(lake.read(SUMS, spec.GOLD_TABLE, kept if sums.replaces else None))
    total = added_up(reduce(DataFrame.unionByName, parts), spec.GROUP_KEYS, spec.MEASURES)
    gold = lake.write(stamped_means(total, at), "gold", spec.GOLD_TABLE, run_id)
    changes = {(SUMS, spec.GOLD_TABLE): sums, ("gold", spec.GOLD_TABLE): Change([gold])}
    lake.commit_changes(changes | others, run_id)
    report(f"gold {spec.GOLD_TABLE}", lake.read("gold", spec.GOLD_TABLE), gold[1])
    return {spec.GOLD_TABLE: gold[1]}


def run_medallion(
    lake: Lake,
    source: DataFrame | str,
    run_id: str | None = None,
    stop_after: str | None = None,
    at=None,
) -> dict[str, dict[str, int]]:
    """Run bronze, silver and gold in order as one job.

    ``source`` is a landing line table, or the folder that holds a folder of
    CSV files for each table.

    Calling this again with the id of a stopped run resumes it: the first
    stage whose current tables are not that run's is run again, and so is every
    stage after it. A failed stage raises :class:`StageFailed`; later stages
    neither run nor write, and committed stages stay. ``stop_after`` ends the
    run after the named stage. Returns the row counts per stage and table.
    """
    run_id = run_id or new_run_id()
    done = lake.completed_layers(run_id)
    counts: dict[str, dict[str, int]] = {}
    current = True
    for stage in STAGES:
        current = current and stage in done
        if current:
            log.info("medallion %s: stage %s already complete", run_id, stage)
        else:
            try:
                if stage == "bronze":
                    counts[stage] = build_bronze(lake, source, run_id)
                elif stage == "silver":
                    counts[stage] = build_silver(lake, run_id)
                else:
                    counts[stage] = build_gold(lake, run_id, at)
            except Exception as exc:
                log.error("medallion %s: stage %s failed, later stages skipped", run_id, stage)
                print(f"medallion {run_id}: stage {stage} failed ({exc}); later stages skipped")
                raise StageFailed(stage, exc) from exc
            report(f"medallion {run_id} stage {stage}", rows=sum(counts[stage].values()))
        if stage == stop_after:
            break
    return counts


def _same_athletes(rows: DataFrame, others: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose athlete id occurs in ``others``, null ids too; ``left_anti`` gives the rest."""
    ids = others.select(F.col(ATHLETE).alias("_id")).distinct()
    return rows.join(ids, F.col(ATHLETE).eqNullSafe(F.col("_id")), how)


def _buckets_in(lake: Lake, rows: DataFrame) -> set[int]:
    return {r[0] for r in rows.select(lake.bucket_of(ATHLETE)).distinct().collect()}


def add_delivery(lake: Lake, source: DataFrame | str, run_id: str | None = None, at=None) -> None:
    """Take newly delivered landing files into a lake that holds earlier ones.

    Gold then equals that of one run over all files. Only the new files are read,
    and of silver the buckets of their athletes. Files of earlier deliveries stay as
    they are: new records are added to bronze, and silver rows that it doesn't hold
    yet to silver. What these add to gold's sums is found by two joins, of new
    results with all bios of their athletes and of new bios with the results from before.

    All tables change at once, and a delivery taken in again changes no averages,
    so an interrupted one is simply repeated.
    """
    run_id = run_id or new_run_id()
    bronze = _write_bronze(lake, source, run_id)
    old, new = {}, {}
    for table, (path, _) in bronze.items():
        rows = silver_rows(lake.read_version(path), spec.TEXT_COLUMNS[table])
        old[table] = lake.read("silver", table, _buckets_in(lake, rows))
        known = _same_athletes(old[table], rows)
        missing = [c for c in rows.columns if c not in known.columns]
        known = known.withColumns({c: F.lit(None).cast("string") for c in missing})
        rows = rows.withColumns({c: F.lit(None).cast("string") for c in known.columns if c not in rows.columns})
        new[table] = lake.write(rows.select(known.columns).subtract(known), "silver", table, run_id, ATHLETE)
    bio, results = (lake.read_version(new[t][0]) for t in (spec.BIO_TABLE, spec.RESULTS_TABLE))
    old_bio = _same_athletes(lake.read("silver", spec.BIO_TABLE, _buckets_in(lake, results)), results)
    old_results = _same_athletes(lake.read("silver", spec.RESULTS_TABLE, _buckets_in(lake, bio)), bio)
    buckets = lake.bucket_of(ATHLETE)
    sums = athlete_sums(old_bio.unionByName(bio, allowMissingColumns=True), results, buckets).unionByName(athlete_sums(bio, old_results, buckets))
    changes = {("silver", t): Change([version], ()) for t, version in new.items()}
    changes |= {("bronze", t): Change([version], ()) for t, version in bronze.items()}
    _commit_gold(lake, Change([lake.write(sums, SUMS, spec.GOLD_TABLE, run_id)], ()), changes, run_id, at)


def correct_delivery(lake: Lake, source: DataFrame | str, run_id: str | None = None, at=None) -> None:
    """Take corrected landing files into a lake: the athletes they hold are replaced.

    In each table the records of an athlete id that the new files hold go, and the
    new ones come in. Ids are compared as text; records without one replace nothing
    and are not replaced. Gold then equals that of one run over the records that now stand.

    Only buckets with a corrected athlete are read and written again; the files of
    all others stay as they are. All tables change at once, and a correction taken
    in again changes no averages.
    """
    run_id = run_id or new_run_id()
    changes, touched, silver = {}, {}, {}
    for table, (path, count) in _write_bronze(lake, source, run_id).items():
        new = lake.read_version(path)
        touched[table] = _buckets_in(lake, new)
        named = new.where(F.col(ATHLETE).isNotNull())
        kept = _same_athletes(lake.read("bronze", table, touched[table]), named, "left_anti")
        changes["bronze", table] = Change([(path, count), lake.write(kept, "bronze", table, run_id, ATHLETE)], touched[table])
        kept = _same_athletes(lake.read("silver", table, touched[table]), named, "left_anti")
        new = map_text_columns(new, spec.TEXT_COLUMNS[table])
        silver[table] = lake.write(dedup_rows(kept.unionByName(new, allowMissingColumns=True)), "silver", table, run_id, ATHLETE)
        changes["silver", table] = Change([silver[table]], touched[table])
    every = set().union(*touched.values())
    now = {t: lake.read_version(path).unionByName(lake.read("silver", t, every - touched[t]), allowMissingColumns=True) for t, (path, _) in silver.items()}
    sums = athlete_sums(now[spec.BIO_TABLE], now[spec.RESULTS_TABLE], lake.bucket_of(ATHLETE))
    _commit_gold(lake, Change([lake.write(sums, SUMS, spec.GOLD_TABLE, run_id)], every), changes, run_id, at)
