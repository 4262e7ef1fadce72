"""The daily promotion job: qualify, grant, then settle, each phase on the writes before it.

One run changes three tables. Each is divided into key ranges, and a run
writes only the ranges that it changed, all under one run folder. Its manifest
names a path for every range and is written last: a reader only accepts a run
folder that has one, so it sees all three new tables or none.
Between phases only the small per-run deltas (new awards, the granted set,
what settling changes) are stored; the full tables stay the old tables joined
with those deltas, and a lost executor recomputes from the last stored delta
instead of from the sources.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.filters import within_last_days_condition, within_period
from ..operators.joins import exclude_existing, flag_existing
from ..sources.tables import at_once, scan_table, stored, table_path, work_folder, write_table
from ..sources.versions import RANGE_WIDTH, Version, changed_ranges, read_version, write_version
from . import grant, promotion, settle
from .params import DEFAULT_PROMOTION, QUALIFY_AS_OF, Promotion, PromotionTables

# The tables that a run changes, and the keys of their ranges.
STATE_KEYS = {"award_tracker": "tracker_id", "point_ledger": "transaction_number", "customer_profile": "customer_number"}
REPORT = "run_report"


@dataclass(frozen=True)
class Day:
    """The tables after a daily run, and what it did."""

    tables: PromotionTables
    report: DataFrame                     # one row per step with the rows applied and missed
    changed: dict[str, list[DataFrame]]   # for each table that changed, the keys of changed and new rows


def run_day(tables: PromotionTables, promo: Promotion = DEFAULT_PROMOTION, as_of=QUALIFY_AS_OF,
            catch_up: bool = False) -> Day:
    """One daily run at ``as_of``. Nothing is written yet but small sets of changes."""
    spark = tables.tracker.sparkSession
    changed: dict[str, list[DataFrame]] = {}
    steps = ("qualified", "granted", "settle_ledger", "settle_profile", "settle_tracker")
    counts = dict.fromkeys(steps, (0, 0))

    new_awards = stored(promotion.qualify_awards(tables, promo, as_of))
    counts["qualified"] = (new_awards.count(), 0)
    state = tables
    if counts["qualified"][0]:
        state = state.with_state(state.tracker.unionByName(new_awards), state.ledger, state.profile)
        changed["award_tracker"] = [new_awards.select("tracker_id")]

    granted = stored(grant.granted_awards(state, promo))
    counts["granted"] = (granted.count(), 0)
    if counts["granted"][0]:
        state = state.with_state(*grant.tables_after_grant(state, granted, promo, as_of))
        for name, key in STATE_KEYS.items():
            changed.setdefault(name, []).append(granted.select(key))

    if not settle.due_awards(state.tracker, as_of, catch_up).isEmpty():
        change = settle.settlement(state, promo, as_of, catch_up)
        state = state.with_state(*settle.tables_after_settling(state, change, promo, as_of))
        for name, keys in zip(STATE_KEYS, (change.outcomes, change.ledger_updates, change.profiles)):
            changed.setdefault(name, []).append(keys.select(STATE_KEYS[name]))
        flags = {"settle_ledger": F.col("ledger_applied"), "settle_profile": F.col("profile_applied"),
                 "settle_tracker": F.col("point_status") == "A"}
        found = change.outcomes.agg(F.count(F.lit(1)).alias("all"), *[F.count_if(f).alias(s) for s, f in flags.items()]).first()
        counts.update({s: (found[s], found["all"] - found[s]) for s in flags})
    report = spark.createDataFrame([(str(as_of), step, *counts[step]) for step in steps],
                                   "as_of string, step string, applied bigint, missed bigint")
    return Day(state, report, changed)


MANIFEST_SCHEMA = ("kind string, as_of string, name string, applied bigint, missed bigint, key_range bigint, "
                   "path string")


def write_run(day: Day, run_folder: str, previous: dict[str, Version] | None = None,
              width: int | None = RANGE_WIDTH) -> dict[str, Version]:
    """Write a run under ``run_folder``; returns where each state table now lives.

    ``previous`` says where the tables lived before the run. Of those, only the key ranges that the run
    changed are written, or with no ``width`` the tables that it changed, but for their ``rest``; without
    ``previous``, the tables are written whole. The manifest (step counts and the
    location of every range) comes last; a run folder without it is incomplete and never read.
    """
    frames = dict(zip(STATE_KEYS, (day.tables.tracker, day.tables.ledger, day.tables.profile)))

    def write(name: str) -> Version:
        if not previous:
            return Version(write_table(frames[name], run_folder, name))
        if width is None:
            return replace(previous[name], base=write_table(frames[name], run_folder, name)) if name in day.changed else previous[name]
        ranges = changed_ranges(day.changed.get(name, []), width)
        return write_version(frames[name], previous[name], ranges, run_folder, name, STATE_KEYS[name], width)

    where = dict(zip(STATE_KEYS, at_once(*[partial(write, name) for name in STATE_KEYS])))
    manifest = [("run", None, REPORT, None, None, width, run_folder)]
    manifest += [("step", r["as_of"], r["step"], r["applied"], r["missed"], None, None) for r in day.report.collect()]
    for name, version in where.items():
        manifest.append(("table", None, name, None, None, None, version.base))
        manifest += [("range", None, name, None, None, number, path) for number, path in version.ranges.items()]
        manifest += [("rest", None, name, None, None, None, version.rest)] if version.rest else []
    write_table(day.report.sparkSession.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1), run_folder, REPORT)
    return where


def run_complete(spark: SparkSession, run_folder: str) -> bool:
    try:
        scan_table(spark, run_folder, REPORT).schema
        return True
    except AnalysisException:
        return False


def run_locations(spark: SparkSession, run_folder: str) -> tuple[dict[str, Version], int | None]:
    """Where the state tables of a completed run live, and the width of their key ranges, if they have any."""
    if not run_complete(spark, run_folder):
        raise ValueError(f"run folder {run_folder} has no report: the run did not complete")
    rows = scan_table(spark, run_folder, REPORT).where("kind <> 'step'").collect()
    bases = {r["name"]: r["path"] for r in rows if r["kind"] == "table"}
    ranges = {name: {r["key_range"]: r["path"] for r in rows if r["kind"] == "range" and r["name"] == name} for name in bases}
    rests = {r["name"]: r["path"] for r in rows if r["kind"] == "rest"}
    return ({name: Version(base, ranges[name], rests.get(name)) for name, base in bases.items()},
            next(r["key_range"] for r in rows if r["kind"] == "run"))


def run_report(spark: SparkSession, run_folder: str) -> DataFrame:
    """Rows applied and missed per step of a completed run."""
    return scan_table(spark, run_folder, REPORT).where("kind = 'step'").select(
        "as_of", F.col("name").alias("step"), "applied", "missed")


def load_run(spark: SparkSession, sources: PromotionTables, run_folder: str) -> PromotionTables:
    """The state a completed run left; refuses an incomplete run folder."""
    where, width = run_locations(spark, run_folder)
    return sources.with_state(*[read_version(spark, where[name], key, width) for name, key in STATE_KEYS.items()])


def day_folder(root: str, day: date) -> str:
    return f"{root.rstrip('/')}/day={day.isoformat()}"


def customers_in_play(tables: PromotionTables, recent: DataFrame) -> DataFrame:
    """Customers with an open award, and those who may still earn one on the ``recent`` invoices."""
    open_awards = tables.tracker.where("point_status is null or point_status = 'P'")
    buyers = tables.contacts.join(recent, "customer_number", "left_semi")
    return open_awards.select("customer_number").unionByName(buyers.select("customer_number")).dropna().distinct()


def narrow_tables(tables: PromotionTables, out: str, promo: Promotion, first: date) -> tuple[PromotionTables, dict[str, Version]]:
    """What daily runs from ``first`` on can read or change, so that a day's work doesn't grow with the history.

    Also gives where the state tables live: the rows in play, and as ``rest`` all others. Only customers in
    play are granted or settled; a ledger row that an open award links to may be another customer's. The last
    ledger row stays in play since numbering goes on from it.
    """
    enrolled = promotion.enrolled_customers(tables.accounts, tables.customers, tables.contacts, tables.tracker, promo)
    merchants = exclude_existing(enrolled.select("merchant_id").distinct(), tables.tracker, "merchant_id")
    recent = tables.invoices.where(within_last_days_condition("invoice_date", promo.invoice_days, first))
    accounts, customers, contacts, recent = at_once(
        lambda: stored(tables.accounts.where(promo.membership())),
        lambda: stored(within_period(tables.customers, "entered_date", promo.begin, promo.end)),
        lambda: stored(tables.contacts.join(merchants, "merchant_id", "left_semi").select(*tables.contacts.columns)),
        lambda: stored(recent))
    tables = replace(tables, accounts=accounts, customers=customers, contacts=contacts)
    in_play = stored(customers_in_play(tables, recent))
    # Of older invoices it only matters who has one that was not returned.
    buyers = tables.invoices.where(F.coalesce("rma_number", F.lit(0)) == 0).select("customer_number") \
        .join(in_play, "customer_number", "left_semi").distinct()
    links = tables.tracker.where("point_status = 'P'").select(F.col("point_trans_no").alias("transaction_number"))
    last = promotion.next_id(tables.ledger, "transaction_number") - 1
    ledger = flag_existing(flag_existing(tables.ledger, in_play, "customer_number", "_own"), links, "transaction_number", "_linked") \
        .withColumn("_open", F.col("_own") | F.col("_linked") | F.coalesce(F.col("transaction_number") == last, F.lit(False)))
    profile = flag_existing(tables.profile, in_play, "customer_number", "_open")

    def part(table: DataFrame, like: DataFrame, name: str, is_open: bool) -> str:
        rows = table.where(F.col("_open") == is_open).select(*like.columns)
        return write_table(rows, f"{out}/{'open' if is_open else 'rest'}", name)

    buyers, tracker, *parts = at_once(
        lambda: stored(buyers), lambda: write_table(tables.tracker, f"{out}/open", "award_tracker"),
        *[partial(part, table, like, name, is_open) for is_open in (True, False)
          for table, like, name in ((ledger, tables.ledger, "point_ledger"), (profile, tables.profile, "customer_profile"))])
    where = {"award_tracker": Version(tracker), "point_ledger": Version(parts[0], rest=parts[2]),
             "customer_profile": Version(parts[1], rest=parts[3])}
    return replace(tables, invoices=recent.unionByName(buyers, allowMissingColumns=True)), where


def run_days(spark: SparkSession, sources: PromotionTables, out_root: str, first: date, last: date,
             promo: Promotion = DEFAULT_PROMOTION, at: time = time(12, 0)) -> PromotionTables:
    """Run every day from ``first`` to ``last``, each on the previous day's tables.

    The rows that these days can change are set apart once. Every attempt at a day gets a new folder
    below that day's, holding these rows of the tables it changed and the locations of all others. Days
    with a complete attempt are skipped, so after a stop the job resumes from the last completed day,
    whatever the stopped attempt left behind.
    """
    def state(tables: PromotionTables, where: dict[str, Version], width: int | None = None) -> PromotionTables:
        return tables.with_state(*[read_version(spark, where[name], key, width) for name, key in STATE_KEYS.items()])

    left, narrow = sources, None
    where: dict[str, Version] = {}
    day = first
    while day <= last:
        folder = complete_attempt(spark, day_folder(out_root, day))
        if folder:
            where, width = run_locations(spark, folder)
            left, narrow = state(sources, where, width), None
        else:
            if narrow is None:
                narrow, where = narrow_tables(left, f"{out_root.rstrip('/')}/tables-{uuid.uuid4().hex}", promo, day)
            in_play = state(narrow, {name: replace(version, rest=None) for name, version in where.items()})
            done = run_day(in_play, promo, datetime.combine(day, at))
            where = write_run(done, f"{day_folder(out_root, day)}/attempt-{uuid.uuid4().hex}", where, None)
        day += timedelta(days=1)
    return left if narrow is None else state(sources, where)


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The folder of a complete attempt at a day, or None; attempts without a report are not seen."""
    try:
        reports = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/attempt-*/{REPORT}.parquet")
    except AnalysisException:
        return None
    return reports.where("kind = 'run'").agg(F.min("path")).first()[0]


def latest_complete_day(spark: SparkSession, out_root: str, first: date, last: date) -> date | None:
    day, found = first, None
    while day <= last:
        if complete_attempt(spark, day_folder(out_root, day)):
            found = day
        day += timedelta(days=1)
    return found


# Folder-level entry points.

def _given(folder: str) -> dict[str, str]:
    return {name: table_path(folder, name) for name in STATE_KEYS}


def run_promotion_day_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One daily run on the tables of ``folder``, written as a run of its own; gives the tracker it left."""
    tables = PromotionTables.load(spark, folder)
    out = work_folder(spark, "day")
    write_run(run_day(tables), out, {name: Version(path) for name, path in _given(folder).items()})
    return load_run(spark, tables, out).tracker


def run_promotion_days_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    state = run_days(spark, PromotionTables.load(spark, folder), work_folder(spark, "days"),
                     date(2021, 3, 10), date(2021, 4, 9))
    return state.tracker
