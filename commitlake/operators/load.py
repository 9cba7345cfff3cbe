"""One warehouse load: roster, then every log, onto a starting warehouse.

The load parses and quarantines records, resolves people and companies in
use order, adds repositories and merges the commit facts.  Parsed records,
uses, repositories and facts are written as Parquet below the shared
checkpoint folder, so the identity rounds and later joins read them back
instead of re-parsing the raw text, and a lost executor only costs the
current stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.operators import identity, merge, records, roster
from commitlake.session import run_together, stage_table
from commitlake.sources.tables import Warehouse


@dataclass(frozen=True)
class LoadResult:
    parsed: DataFrame            # every record with its quarantine reason
    roster_rows: DataFrame | None
    uses: DataFrame              # roster and log uses in use order
    resolution: identity.Resolution
    repositories: DataFrame      # id, path, is_new
    facts: DataFrame             # commit facts in processing order
    commits: DataFrame           # merged commits
    warehouse: Warehouse         # the four tables after the load
    quarantine: DataFrame        # bad records with their raw text, fetched for those records only

    @property
    def good(self) -> DataFrame:
        return self.parsed.filter(F.col("reason").isNull())


@dataclass(frozen=True)
class ReadLogs:
    """Logs read once, for several loads; each takes all or some of them."""

    parsed: DataFrame            # records as :func:`parse_all` gives them
    quarantine: DataFrame        # the bad ones with their text


@dataclass(frozen=True)
class FoundUses:
    """Whom the roster and the logs name: all that a load knows before it looks at its warehouse."""

    parsed: DataFrame            # records as a load takes them
    roster_rows: DataFrame | None
    uses: DataFrame              # roster and log uses in use order
    pairs: DataFrame             # their distinct names and mails


PARSED_KEEP = ["log_id", "seq", "repo_path", "delivered_at", "first_line_no",
               "hash", "valid", "dt", "files", "inserts", "deletes", "has_summary", "mentions",
               "author_name", "author_email", "reviewer_name", "reviewer_email", "reason"]


def stored_spans(log_lines: DataFrame) -> DataFrame:
    return stage_table(records.line_spans(log_lines), "line-spans")


def parse_all(log_lines: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Every record parsed and staged as Parquet, with its log's position in
    processing order.  Empty mails stay ``''``."""
    spans = stored_spans(log_lines) if spans is None else spans
    parsed = records.telling_records(log_lines, keep_empty_email=True, spans=spans)
    positions = identity.log_positions(spans.withColumnRenamed("first_line_no", "line_no"))
    return stage_table(parsed.select(*PARSED_KEEP).join(positions, "log_id"), "parsed")


def as_loaded(parsed: DataFrame, compat: bool) -> DataFrame:
    """Records of :func:`parse_all` as a load takes them: an empty mail is none;
    compat keeps it and loses each log's last record."""
    if compat:
        return records.drop_last_record(parsed)
    return parsed.withColumns({mail: F.when(F.col(mail) != "", F.col(mail)) for mail in ("author_email", "reviewer_email")})


def parse_logs(log_lines: DataFrame, compat: bool = False, spans: DataFrame | None = None) -> DataFrame:
    """Every record of the logs as a load takes it."""
    return as_loaded(parse_all(log_lines, spans), compat)


def read_logs(log_lines: DataFrame) -> ReadLogs:
    """Parse and quarantine the records of logs that several loads take."""
    spans = stored_spans(log_lines)
    parsed = parse_all(log_lines, spans)
    return ReadLogs(parsed, stage_table(records.quarantine(log_lines, parsed, spans=spans), "quarantine"))


def find_uses(log_lines: DataFrame | None, roster_lines: DataFrame | None, compat: bool = False,
              logs: ReadLogs | None = None, spans: DataFrame | None = None) -> FoundUses:
    """The part of a load that doesn't depend on the warehouse it starts from."""
    parsed = parse_logs(log_lines, compat, spans) if logs is None else as_loaded(logs.parsed, compat)
    rows = None
    uses = identity.log_uses(parsed, identity.canonical_names(
        identity.good_mentions(parsed, keep_empty_email=compat), compat), compat)
    if roster_lines is not None:
        rows = stage_table(roster.roster_rows(roster_lines), "roster")
        uses = identity.roster_uses(roster.good_roster_rows(rows, keep_empty_email=compat)) \
                       .unionByName(uses)
    uses = stage_table(uses, "uses")
    return FoundUses(parsed, rows, uses, stage_table(identity.identity_pairs(uses), "identity-pairs"))


def resolve_people(log_lines: DataFrame, roster_lines: DataFrame | None, start: Warehouse) -> identity.Resolution:
    """The part of a load that finds people."""
    found = find_uses(log_lines, roster_lines)
    return identity.resolve(found.uses, start.committers, start.companies, found.pairs)


def load(log_lines: DataFrame | None, roster_lines: DataFrame | None, start: Warehouse,
         compat: bool = False, logs: ReadLogs | None = None, found: FoundUses | None = None) -> LoadResult:
    """Load the roster (if any) and all logs onto ``start``.

    ``logs`` holds them if they have been read before; ``log_lines`` isn't used then.
    ``found`` is what :func:`find_uses` made of the same roster and logs, if it has run before.
    """
    spans = stored_spans(log_lines) if logs is None else None
    found = found or find_uses(log_lines, roster_lines, compat, logs, spans)
    parsed = found.parsed
    if logs is None:
        quarantine = records.quarantine(log_lines, parsed, compat, spans)
    else:
        quarantine = logs.quarantine.join(parsed.filter(F.col("reason").isNotNull()).select("log_id", "seq"),
                                          ["log_id", "seq"], "left_semi").select(logs.quarantine.columns)
    good = parsed.filter(F.col("reason").isNull())
    resolution, repos = run_together(
        lambda: identity.resolve(found.uses, start.committers, start.companies, found.pairs),
        lambda: merge.repository_dim(good, start.repositories))
    facts = stage_table(merge.commit_fact(good, repos, resolution.lookup), "facts")
    commits = merge.commit_upsert(start.commits, facts)
    wh = Warehouse(
        committers=resolution.people.drop("is_new"),
        companies=resolution.companies.drop("is_new"),
        repositories=repos.drop("is_new"),
        commits=commits,
    )
    return LoadResult(parsed=parsed, roster_rows=found.roster_rows, uses=found.uses, resolution=resolution,
                      repositories=repos, facts=facts, commits=commits, warehouse=wh, quarantine=quarantine)


def roster_only(roster_lines: DataFrame, start: Warehouse, compat: bool = False):
    """Load just the roster: returns (rows, resolution)."""
    rows = stage_table(roster.roster_rows(roster_lines), "roster")
    uses = stage_table(identity.roster_uses(roster.good_roster_rows(rows, keep_empty_email=compat)),
                       "uses")
    return rows, uses, identity.resolve(uses, start.committers, start.companies)


def named_commits(wh: Warehouse) -> DataFrame:
    """Commits with repository path and the names, mails and companies of both roles."""
    companies = wh.companies.groupBy("id").agg(F.min("name").alias("company"))
    people = (wh.committers.join(companies.withColumnRenamed("id", "company_id"),
                                 "company_id", "left")
                .groupBy("id").agg(F.min_by(F.struct("name", "email", "company"),
                                            F.struct("email", "name")).alias("p")))
    repos = wh.repositories.groupBy("id").agg(F.min("path").alias("repo_path"))
    author = people.select(F.col("id").alias("author_id"),
                           F.col("p.name").alias("author_name"),
                           F.col("p.email").alias("author_email"),
                           F.col("p.company").alias("author_company"))
    reviewer = people.select(F.col("id").alias("reviewer_id"),
                             F.col("p.name").alias("reviewer_name"),
                             F.col("p.email").alias("reviewer_email"),
                             F.col("p.company").alias("reviewer_company"))
    return (wh.commits.join(repos.withColumnRenamed("id", "repo_id"), "repo_id", "left")
              .join(author, "author_id", "left")
              .join(reviewer, "reviewer_id", "left")
              .select("repo_path", "hash", "author_name", "author_email", "author_company",
                      "reviewer_name", "reviewer_email", "reviewer_company", "dt", "files",
                      "inserts", "deletes"))
