"""Jobs that load the roster and the logs onto the stored warehouse.

Each job reads the input tables from a folder, runs the load (parse,
quarantine, resolve people and companies, add repositories, merge) and
returns one view of it.  Jobs that change the warehouse write all four
tables as a new complete version below the shared checkpoint folder.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from commitlake import schemas
from commitlake.operators import identity, load, merge, quality, reports, roster, totals
from commitlake.session import run_together, stage_table
from commitlake.sources import tables
from commitlake.sources.warehouse import WarehouseStore, warehouse_store


LOG = logging.getLogger(__name__)


def role_name() -> F.Column:
    return F.when(F.col("role") == identity.AUTHOR, F.lit("author")).otherwise(F.lit("reviewer"))


def refresh(spark: SparkSession, base_dir: str, with_roster: bool = True,
            path: str | None = None) -> load.LoadResult:
    """Roster (optional) and logs loaded onto the stored warehouse."""
    log_lines = tables.read_log_lines(spark, base_dir)
    if path is not None:
        log_lines = log_lines.filter(F.col("repo_path") == F.lit(path))
    roster_lines = tables.read_roster_lines(spark, base_dir) if with_roster else None
    return load.load(log_lines, roster_lines, tables.read_stored_warehouse(spark, base_dir))


def resolved_people(spark: SparkSession, base_dir: str) -> identity.Resolution:
    """People and companies after a refresh, without loading its commits."""
    return load.resolve_people(tables.read_log_lines(spark, base_dir), tables.read_roster_lines(spark, base_dir),
                               tables.read_stored_warehouse(spark, base_dir))


def persist_load(spark: SparkSession, result: load.LoadResult, base: str | None = None):
    """Write the quarantined log records and roster rows, then the new version.

    ``base`` is the folder of the version that the load started from, if it was one.  The
    quarantine tables sit beside the version folder, named after it.
    """
    store = warehouse_store(spark)
    label = store.claim()
    rejected = {"log_records": result.quarantine}
    if result.roster_rows is not None:
        rejected["roster_rows"] = roster.roster_quarantine(result.roster_rows)
    _, folder = store.write(result.warehouse, label, base, result.facts, [
        partial(rows.write.parquet, f"{store.root}/quarantine/{label}/{name}") for name, rows in rejected.items()])
    return store, label, folder


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.parse_logs(tables.read_log_lines(spark, base_dir))


def first_seen_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within each log, the first name seen with every email."""
    return identity.first_seen_name(identity.good_mentions(_parsed(spark, base_dir)))


def identity_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct name and email pairs a load resolves, with first use and count."""
    parsed = _parsed(spark, base_dir)
    uses = identity.log_uses(parsed, identity.canonical_names(identity.good_mentions(parsed)))
    rows = roster.roster_rows(tables.read_roster_lines(spark, base_dir))
    uses = identity.roster_uses(roster.good_roster_rows(rows)).unionByName(uses)
    pairs = identity.identity_pairs(uses)
    return pairs.select("name", "email", F.col("first.source").alias("first_source"),
                        F.col("first.log_id").alias("first_log_id"),
                        F.col("first.seq").alias("first_seq"), "uses")


def committer_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """People after a refresh: stored ones plus those the load creates."""
    return stage_table(resolved_people(spark, base_dir).people, "committers")


def committer_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every author and reviewer of the logs resolved to a person id."""
    lookup = resolved_people(spark, base_dir).lookup
    return (lookup.filter(F.col("source") == "log")
                  .select("log_id", F.col("seq").cast("int").alias("seq"),
                          role_name().alias("role"), "name", "email", "person_id",
                          "matched_by"))


def company_affiliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The company of every person a refresh creates."""
    created = resolved_people(spark, base_dir).created
    return created.select("person_id", "name", "email", "company", "company_id", "source")


def company_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies after a refresh."""
    return resolved_people(spark, base_dir).companies


def repository_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories after a refresh."""
    good = _parsed(spark, base_dir).filter(F.col("reason").isNull())
    return merge.repository_dim(good, tables.read_table(spark, base_dir, "repositories"))


def commit_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed commits with repository, author and reviewer ids."""
    facts = refresh(spark, base_dir).facts
    return facts.select("log_id", "seq", "repo_id", "hash", "author_id", "reviewer_id", "dt",
                        "files", "inserts", "deletes")


def commit_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored commits merged with the new facts, written as a new version."""
    result = refresh(spark, base_dir)
    store, _, folder = persist_load(spark, result)
    return store.read(folder).commits


def upsert_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which commit keys a refresh inserts, changes or leaves equal."""
    result = refresh(spark, base_dir)
    stored = tables.read_table(spark, base_dir, "commits")
    return merge.upsert_changes(stored, result.facts)


def alias_resolutions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log identities resolved to a person stored under another name or email."""
    resolution = resolved_people(spark, base_dir)
    lookup = resolution.lookup.filter(
        (F.col("source") == "log") & F.col("matched_by").isin("email", "name"))
    per_use = (lookup.groupBy("name", "email", "person_id")
                     .agg(F.first("matched_by").alias("matched_by"),
                          F.count(F.lit(1)).alias("uses")))
    people = resolution.people.select(F.col("id").alias("person_id"),
                                             F.col("name").alias("p_name"),
                                             F.col("email").alias("p_email"))
    joined = per_use.join(people, "person_id")
    same = F.col("p_name").eqNullSafe(F.col("name")) & F.col("p_email").eqNullSafe(F.col("email"))
    smallest_email = F.struct(F.col("p_email").isNotNull(), F.col("p_email"), F.col("p_name"))
    return (joined.groupBy("name", "email", "person_id", "matched_by", "uses")
                  .agg(F.bool_or(~same).alias("_differs"),
                       F.min_by(F.struct("p_name", "p_email"), smallest_email).alias("_p"))
                  .filter("_differs")
                  .select("name", "email", "person_id", F.col("_p.p_name").alias("person_name"),
                          F.col("_p.p_email").alias("person_email"), "matched_by", "uses"))


def warehouse_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster and all delivered logs loaded onto the stored warehouse."""
    result = refresh(spark, base_dir)
    store, _, folder = persist_load(spark, result)
    wh = store.read(folder)
    return commits_with_path(wh)


@dataclass(frozen=True)
class YearlyLoad:
    year: int
    result: load.LoadResult
    store: WarehouseStore
    start: tables.Warehouse
    base: str | None             # the version that the load started from; the first one has none
    folder: str                  # the version that it wrote
    after: tables.Warehouse


def yearly_loads(spark: SparkSession, base_dir: str) -> Iterator[YearlyLoad]:
    """Deliveries loaded year by year, each load onto the version that the last one wrote.

    The first load starts from the stored tables and takes the roster.  All logs are read
    once, ahead of the loads; each then takes the records of its year.  Whom they name is
    found ahead, too, while earlier loads run.
    """
    log_lines = tables.read_log_lines(spark, base_dir)
    year = F.year(F.to_utc_timestamp("delivered_at", F.current_timezone()))
    start, base = tables.read_stored_warehouse(spark, base_dir), None
    logs = load.read_logs(log_lines)
    parsed = stage_table(logs.parsed.withColumn("year", year), "yearly-records", by="year")
    years = [row.year for row in log_lines.select(year.alias("year")).distinct().orderBy("year").collect()]

    def found(one: int) -> tuple[load.ReadLogs, load.FoundUses]:
        of_year = load.ReadLogs(parsed.filter(F.col("year") == one), logs.quarantine)
        roster_lines = tables.read_roster_lines(spark, base_dir) if one == years[0] else None
        return of_year, load.find_uses(None, roster_lines, logs=of_year)

    with ThreadPoolExecutor(1) as pool:
        for one, (of_year, uses) in zip(years, pool.map(found, years)):
            result = load.load(None, None, start, logs=of_year, found=uses)
            store, _, folder = persist_load(spark, result, base)
            after = store.read(folder)
            yield YearlyLoad(one, result, store, start, base, folder, after)
            start, base = after, folder


def successive_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of the yearly loads read and added, one row for each."""
    def measures(one: YearlyLoad) -> tuple:
        result = one.result
        counts = result.parsed.agg(F.count_distinct("log_id").alias("logs"),
                                   F.count(F.when(F.col("reason").isNull(), 1)).alias("records"))
        keys = result.facts.select("repo_id", "hash").distinct()
        inserted = keys.join(one.start.commits, ["repo_id", "hash"], "left_anti")
        added = [df.filter("is_new") for df in (result.resolution.people, result.resolution.companies, result.repositories)]
        (logs, records), new, *rest = run_together(
            counts.first, *[df.count for df in (inserted, *added, one.after.commits)])
        return one.year, logs, records, new, records - new, *rest

    # What a load did is counted while the next one runs.
    with ThreadPoolExecutor(1) as pool:
        done = [pool.submit(measures, one) for one in yearly_loads(spark, base_dir)]
    return spark.createDataFrame([counts.result() for counts in done],
                                 "year int, logs bigint, records bigint, inserted bigint, updated bigint, new_people bigint, "
                                 "new_companies bigint, new_repositories bigint, total_commits bigint")


def committer_totals_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the per-person report that each yearly load adds, changes or removes.

    Applied in order to a copy of the report, they keep it current.  The report is not
    made anew from all commits: each load updates stored sums by what it changed.
    """
    sums = before = None

    def changes(one: YearlyLoad) -> DataFrame:
        nonlocal sums, before
        after = one.after
        if sums is None:
            before = stage_table(totals.committer_totals(totals.author_sums(one.start.commits), one.start), "person-totals")
            sums = totals.author_sums(after.commits)
        else:
            sums = totals.after_changes(sums, *one.store.changed_commits(one.base, one.folder))
        sums = stage_table(sums, "author-sums")
        report = stage_table(totals.committer_totals(sums, after), "person-totals")
        changed = stage_table(totals.report_changes(before, report).select(F.lit(one.year).alias("year"), "*"), "report-changes")
        before = report
        return changed

    # The report follows a load while the next one runs.
    with ThreadPoolExecutor(1) as pool:
        done = [pool.submit(changes, one) for one in yearly_loads(spark, base_dir)]
    if not done:
        return spark.createDataFrame([], "year int, companyname string, name string, email string, change string, "
                                         + schemas.MEASURES)
    return reduce(DataFrame.unionByName, [changed.result() for changed in done])


def fork_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories that share history, after a refresh."""
    return reports.fork_families(refresh(spark, base_dir).warehouse)


def commits_with_path(wh: tables.Warehouse) -> DataFrame:
    """Commits with their repository path, NULL for a dangling repository id."""
    paths = wh.repositories.groupBy(F.col("id").alias("repo_id")).agg(F.min("path").alias("path"))
    return (wh.commits.join(paths, "repo_id", "left")
              .select("repo_id", "path", "hash", "author_id", "reviewer_id", "dt", "files",
                      "inserts", "deletes"))


def repo_activity_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The longest stretch of days without a commit per repository, after a refresh."""
    return reports.activity_gaps(refresh(spark, base_dir).warehouse)


def warehouse_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored tables with all keys kept, as a new version; its commits.

    Rejected rows go to quarantine tables beside the version.
    """
    wh, rejected = quality.repair(tables.read_stored_warehouse(spark, base_dir))
    store = warehouse_store(spark)
    label = store.claim()
    for name, rows in rejected.items():
        rows.write.parquet(f"{store.root}/quarantine/{label}/{name}")
    _, folder = store.write(wh, label)
    return store.read(folder).commits


def busiest_path(spark: SparkSession, base_dir: str) -> str | None:
    """The repository path with the most log lines (ties by path)."""
    row = (tables.read_log_lines(spark, base_dir).groupBy("repo_path").count()
                 .orderBy(F.col("count").desc(), F.col("repo_path")).first())
    return row.repo_path if row else None


PATH_SETTING = "commitlake.repo_log_load.path"


def repo_log_load(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Load the logs of one repository path, without a roster.

    The path is the argument, else the session setting
    ``commitlake.repo_log_load.path``, else the busiest repository.
    """
    if path is None:
        path = spark.conf.get(PATH_SETTING, None) or busiest_path(spark, base_dir)
    result = refresh(spark, base_dir, with_roster=False, path=path)
    store, _, folder = persist_load(spark, result)
    wh = store.read(folder)
    ids = wh.repositories.filter(F.col("path") == F.lit(path)).select(F.col("id").alias("repo_id"))
    return (wh.commits.join(ids.distinct(), "repo_id", "left_semi")
              .select("repo_id", "hash", "author_id", "reviewer_id", "dt", "files", "inserts",
                      "deletes"))


def ingest_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records loaded per repository path: inserted, updated and quarantined.

    The number of records in all paths goes to the log.
    """
    result = refresh(spark, base_dir)
    stored_keys = tables.read_table(spark, base_dir, "commits").select("repo_id", "hash")
    per_path = result.parsed.groupBy("repo_path").agg(
        F.count_distinct("log_id").alias("logs"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("records"),
        F.count("reason").alias("quarantined"))
    inserted = (result.facts.select("repo_path", "repo_id", "hash").distinct()
                      .join(stored_keys.distinct(), ["repo_id", "hash"], "left_anti")
                      .groupBy("repo_path").agg(F.count(F.lit(1)).alias("inserted")))
    out = (per_path.join(inserted, "repo_path", "left")
                   .select("repo_path", "logs", "records",
                           F.coalesce("inserted", F.lit(0)).alias("inserted"),
                           (F.col("records") - F.coalesce("inserted", F.lit(0))).alias("updated"),
                           "quarantined"))
    total = Observation()
    counts = stage_table(out.observe(total, F.sum("records").alias("records")), "ingest-counts")
    LOG.info("loaded %d records", total.get["records"] or 0)
    return counts


# ---------------------------------------------------------------- roster

def _roster_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster.roster_rows(tables.read_roster_lines(spark, base_dir))


def roster_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The roster CSV as company, name and email fields in file order."""
    return _roster_rows(spark, base_dir).drop("text")


def roster_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster rows the loader cannot take, with a reason, written to a table."""
    return stage_table(roster.roster_quarantine(_roster_rows(spark, base_dir)), "roster-quarantine")


def _roster_load(spark: SparkSession, base_dir: str):
    stored = tables.read_stored_warehouse(spark, base_dir)
    rows, uses, res = load.roster_only(tables.read_roster_lines(spark, base_dir), stored)
    return stored, rows, uses, res


def _company_names(companies: DataFrame) -> DataFrame:
    return companies.groupBy(F.col("id").alias("company_id")).agg(F.min("name").alias("company"))


def roster_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """People after loading the roster onto the stored people."""
    stored, rows, _, res = _roster_load(spark, base_dir)
    wh = tables.Warehouse(committers=res.people.drop("is_new"),
                          companies=res.companies.drop("is_new"),
                          repositories=stored.repositories, commits=stored.commits)
    store = warehouse_store(spark)
    label, _ = store.write(wh)
    roster.roster_quarantine(rows).write.parquet(f"{store.root}/quarantine/{label}/roster_rows")
    return (res.people.join(_company_names(res.companies), "company_id", "left")
                      .select("id", "name", "email", "company", "is_new"))


def ignored_roster_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster rows naming an existing person under a different company."""
    _, rows, _, res = _roster_load(spark, base_dir)
    good = roster.good_roster_rows(rows).select("row_no", F.col("company").alias("roster_company"))
    matched = (res.lookup.filter(F.col("matched_by").isin("email", "name"))
                  .select(F.col("seq").alias("row_no"), "name", "email", "person_id"))
    current = (res.people.join(_company_names(res.companies), "company_id", "left")
                  .groupBy(F.col("id").alias("person_id"))
                  .agg(F.min("company").alias("current_company")))
    return (matched.join(good, "row_no").join(current, "person_id", "left")
                   .filter(F.col("current_company").isNull()
                           | (F.col("current_company") != F.col("roster_company")))
                   .select("row_no", "name", "email", "person_id", "roster_company",
                           "current_company"))
