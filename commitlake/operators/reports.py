"""The contribution reports over the four warehouse tables.

Each report first aggregates the fact table on its own keys (author,
repository, year), so a person or repository holding a large share of all
commits collapses to a few rows before any join; only then are the small
per-key results joined to the dimensions.  Because every measure is a sum or
a count, joining the partial sums gives the same result as joining every
commit row, including the rule that a repeated person id counts its commits
once per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.operators.people import linked_names
from commitlake.session import stage_table
from commitlake.sources.tables import Warehouse


def _partial(commits: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Per-key partial measures of the commits table."""
    return commits.groupBy(*keys).agg(
        F.sum("inserts").alias("p_inserts"),
        F.sum("deletes").alias("p_deletes"),
        F.sum("files").alias("p_files"),
        F.count("author_id").alias("p_commits"))


def _measures() -> list[Column]:
    return [F.sum("p_inserts").alias("total_inserts"),
            F.sum("p_deletes").alias("total_deletes"),
            F.sum("p_files").alias("total_files"),
            F.sum("p_commits").cast("bigint").alias("commits")]


def _totals_order() -> list[Column]:
    return [F.col("total_inserts").desc_nulls_first(),
            F.col("total_deletes").desc_nulls_first(),
            F.col("total_files").desc_nulls_first()]


def people_with_company(wh: Warehouse) -> DataFrame:
    """Committers joined to their company; people without a valid one drop out."""
    companies = wh.companies.select(F.col("id").alias("company_id"),
                                    F.col("name").alias("companyname"))
    return (wh.committers.select(F.col("id").alias("author_id"), "name", "email", "company_id")
              .join(companies, "company_id"))


def committer_totals_order() -> list[Column]:
    return [*_totals_order(), F.col("companyname").asc_nulls_first(),
            F.col("name").asc_nulls_first(), F.col("email").asc_nulls_first()]


def committer_totals(wh: Warehouse, ordered: bool = True) -> DataFrame:
    """Lifetime totals per company name, person name and email."""
    partial = _partial(wh.commits, ["author_id"])
    out = (partial.join(people_with_company(wh), "author_id")
                  .groupBy("companyname", "name", "email").agg(*_measures()))
    return out.orderBy(*committer_totals_order()) if ordered else out


def _repositories(wh: Warehouse) -> DataFrame:
    return wh.repositories.select(F.col("id").alias("repo_id"), "path")


def company_commits_order() -> list[Column]:
    return [*_totals_order(), F.col("path").asc_nulls_first(), F.col("name").asc_nulls_first()]


def company_commits(wh: Warehouse, approximate: bool = False, ordered: bool = True) -> DataFrame:
    """Totals and distinct authors per repository path and company name."""
    partial = _partial(wh.commits, ["repo_id", "author_id"])
    joined = (partial.join(_repositories(wh), "repo_id")
                     .join(people_with_company(wh), "author_id"))
    if approximate:
        authors = F.approx_count_distinct("author_id", 0.01).cast("double").alias("committers_est")
    else:
        authors = F.count_distinct("author_id").alias("committers")
    out = (joined.groupBy(F.col("path"), F.col("companyname").alias("name"))
                 .agg(authors, *_measures()))
    return out.orderBy(*company_commits_order()) if ordered else out


def repo_velocity_order() -> list[Column]:
    return [F.col("year").desc_nulls_first(), F.col("path").asc_nulls_first()]


def repo_velocity(wh: Warehouse, ordered: bool = True) -> DataFrame:
    """Yearly totals per repository, commits without an author included in sums."""
    partial = _partial(wh.commits, ["repo_id", F.year("dt").alias("year")])
    out = (partial.join(_repositories(wh), "repo_id")
                  .groupBy("year", "path").agg(*_measures()))
    return out.orderBy(*repo_velocity_order()) if ordered else out


def committer_velocity_order() -> list[Column]:
    return [F.col("year").desc_nulls_first(), *_totals_order(), F.col("repo").asc_nulls_first(),
            F.col("name").asc_nulls_first(), F.col("email").asc_nulls_first()]


def committer_velocity(wh: Warehouse, ordered: bool = True) -> DataFrame:
    """Yearly totals per repository and person; the company only filters."""
    partial = _partial(wh.commits, ["repo_id", "author_id", F.year("dt").alias("year")])
    out = (partial.join(_repositories(wh), "repo_id")
                  .join(people_with_company(wh), "author_id")
                  .groupBy("year", F.col("path").alias("repo"), "name", "email")
                  .agg(*_measures()))
    return out.orderBy(*committer_velocity_order()) if ordered else out


def exported_reports(wh: Warehouse) -> dict[str, tuple[DataFrame, list[Column]]]:
    """The four exported reports, unordered, with their export order."""
    return {
        "committers": (committer_totals(wh, ordered=False), committer_totals_order()),
        "company_commits": (company_commits(wh, ordered=False), company_commits_order()),
        "repo_velocity": (repo_velocity(wh, ordered=False), repo_velocity_order()),
        "committer_velocity": (committer_velocity(wh, ordered=False),
                               committer_velocity_order()),
    }


def reviewer_totals(wh: Warehouse) -> DataFrame:
    """Commits each person reviewed, self-reviews, repositories and authors."""
    partial = (wh.commits.filter(F.col("reviewer_id").isNotNull())
                 .groupBy("reviewer_id", "repo_id", "author_id")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.count(F.when(F.col("reviewer_id") == F.col("author_id"), 1)).alias("n_self")))
    people = wh.committers.select(F.col("id").alias("reviewer_id"), "name", "email")
    return (partial.join(people, "reviewer_id")
                   .groupBy("name", "email")
                   .agg(F.sum("n").cast("bigint").alias("reviewed"),
                        F.sum("n_self").cast("bigint").alias("self_reviews"),
                        F.count_distinct("repo_id").alias("repos"),
                        F.count_distinct("author_id").alias("authors")))


def report_reconciliation(wh: Warehouse) -> DataFrame:
    """Per repository, all activity against what reaches a company."""
    partial = (wh.commits.groupBy("repo_id", "author_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("inserts").alias("ins")))
    in_repo = partial.join(_repositories(wh), "repo_id")
    everything = in_repo.groupBy("path").agg(F.sum("n").cast("bigint").alias("all_rows"),
                                             F.sum("ins").alias("all_inserts"))
    attributed = (in_repo.join(people_with_company(wh).select("author_id"), "author_id")
                         .groupBy("path")
                         .agg(F.sum("n").cast("bigint").alias("attributed_rows"),
                              F.sum("ins").alias("attributed_inserts")))
    return (everything.join(attributed, "path", "left")
                      .select("path", "all_rows",
                              F.coalesce("attributed_rows", F.lit(0)).cast("bigint")
                               .alias("attributed_rows"),
                              (F.col("all_rows") - F.coalesce("attributed_rows", F.lit(0)))
                               .cast("bigint").alias("missing_rows"),
                              "all_inserts", "attributed_inserts"))


def shared_hashes(wh: Warehouse) -> DataFrame:
    """Hashes stored under two or more repository ids."""
    per_repo = wh.commits.groupBy("hash", "repo_id").agg(F.count(F.lit(1)).alias("n"))
    with_path = per_repo.join(_repositories(wh), "repo_id", "left")
    return (with_path.groupBy("hash")
                     .agg(F.count_distinct("repo_id").alias("repos"),
                          F.array_sort(F.collect_set("path")).alias("paths"),
                          F.sum("n").cast("bigint").alias("rows"))
                     .filter(F.col("repos") >= 2))


def company_velocity(wh: Warehouse) -> DataFrame:
    """Yearly totals and distinct authors per company across all repositories."""
    partial = _partial(wh.commits.join(wh.repositories.select(F.col("id").alias("repo_id"))
                                       .distinct(), "repo_id", "left_semi"),
                       ["author_id", F.year("dt").alias("year")])
    return (partial.join(people_with_company(wh), "author_id")
                   .groupBy("year", F.col("companyname").alias("company"))
                   .agg(F.count_distinct("author_id").alias("committers"), *_measures())
                   .orderBy(F.col("year").desc_nulls_first(), *_totals_order(),
                            F.col("company").asc_nulls_first()))


def contributor_years(wh: Warehouse) -> DataFrame:
    """Per person id and year: first and last commit, repositories, commits,
    insertions and reviews.  A year counts when the person authored or
    reviewed at least one commit dated in it (NULL year for undated ones).
    """
    year = F.year("dt").alias("year")
    authored = (wh.commits.filter(F.col("author_id").isNotNull())
                  .groupBy(F.col("author_id").alias("person_id"), year, "repo_id")
                  .agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
                       F.count(F.lit(1)).alias("n"), F.sum("inserts").alias("ins"))
                  .groupBy("person_id", "year")
                  .agg(F.min("first_dt").alias("first_commit"), F.max("last_dt").alias("last_commit"),
                       F.count("repo_id").alias("repos"),
                       F.sum("n").cast("bigint").alias("commits"),
                       F.sum("ins").alias("total_inserts")))
    reviewed = (wh.commits.filter(F.col("reviewer_id").isNotNull())
                  .groupBy(F.col("reviewer_id").alias("person_id"), year)
                  .agg(F.count(F.lit(1)).alias("reviewed")))
    people = (wh.committers.groupBy(F.col("id").alias("person_id"))
                .agg(F.min_by(F.struct("name", "email"),
                              F.struct(F.col("email").isNotNull(), "email")).alias("p")))
    reviewed = reviewed.withColumnRenamed("person_id", "r_person").withColumnRenamed("year", "r_year")
    on = [authored.person_id == reviewed.r_person, authored.year.eqNullSafe(reviewed.r_year)]
    activity = (authored.join(reviewed, on, "full_outer")
                        .withColumn("person_id", F.coalesce("person_id", "r_person"))
                        # An authored row always has commits; otherwise the year is the review's.
                        .withColumn("year", F.when(F.col("commits").isNotNull(), F.col("year"))
                                    .otherwise(F.col("r_year"))))
    return (activity.join(people, "person_id")
                    .select("person_id", F.col("p.name").alias("name"),
                            F.col("p.email").alias("email"), "year", "first_commit",
                            "last_commit", F.coalesce("repos", F.lit(0)).alias("repos"),
                            F.coalesce("commits", F.lit(0)).cast("bigint").alias("commits"),
                            "total_inserts",
                            F.coalesce("reviewed", F.lit(0)).alias("reviewed")))


def repo_bus_factor(wh: Warehouse) -> DataFrame:
    """Per repository path: the fewest authors who together wrote half of its insertions.

    Authors are ranked by their insertions (ties by id); the window runs over
    one repository's distinct authors, never over its commits.
    """
    per_author = (wh.commits.filter(F.col("author_id").isNotNull())
                    .join(_repositories(wh), "repo_id")
                    .groupBy("path", "author_id")
                    .agg(F.coalesce(F.sum("inserts"), F.lit(0)).alias("ins")))
    ranked = Window.partitionBy("path").orderBy(F.col("ins").desc(), F.col("author_id"))
    whole = Window.partitionBy("path")
    running = (per_author.withColumn("_upto", F.sum("ins").over(
                              ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                         .withColumn("_total", F.sum("ins").over(whole))
                         .withColumn("_k", F.row_number().over(ranked)))
    return (running.groupBy("path")
                   .agg(F.count(F.lit(1)).alias("authors"),
                        F.first("_total").cast("bigint").alias("total_inserts"),
                        F.min(F.when((F.col("_total") > 0) & (F.col("_upto") * 2 >= F.col("_total")),
                                     F.col("_k"))).cast("bigint").alias("bus_factor"),
                        (F.max("ins") / F.when(F.first("_total") > 0, F.first("_total")))
                         .alias("top_author_share"))
                   .orderBy(F.col("bus_factor").asc_nulls_last(), F.col("path")))


def reviewer_pairs(wh: Warehouse) -> DataFrame:
    """Per reviewer and author: commits one reviewed for the other, and in how
    many repositories.  Self-reviews are included (reviewer equals author)."""
    pairs = (wh.commits.filter(F.col("reviewer_id").isNotNull() & F.col("author_id").isNotNull())
               .groupBy("reviewer_id", "author_id")
               .agg(F.count(F.lit(1)).alias("reviewed"),
                    F.count_distinct("repo_id").alias("repos")))
    people = (wh.committers.groupBy("id")
                .agg(F.min_by(F.struct("name", "email"),
                              F.struct(F.col("email").isNotNull(), "email")).alias("p")))
    reviewer = people.select(F.col("id").alias("reviewer_id"),
                             F.col("p.name").alias("reviewer_name"))
    author = people.select(F.col("id").alias("author_id"), F.col("p.name").alias("author_name"))
    return (pairs.join(reviewer, "reviewer_id").join(author, "author_id")
                 .select("reviewer_id", "reviewer_name", "author_id", "author_name", "reviewed",
                         "repos")
                 .orderBy(F.col("reviewed").desc(), "reviewer_id", "author_id"))


def company_retention(wh: Warehouse) -> DataFrame:
    """Per company and year: authors active, those also active for the company the
    year before, and those active for it for the first time.  Undated commits do not
    count toward any year."""
    active = (wh.commits.filter(F.col("author_id").isNotNull() & F.col("dt").isNotNull())
                .select("author_id", F.year("dt").alias("year")).distinct()
                .join(people_with_company(wh).select("author_id", "companyname"), "author_id")
                .select(F.col("companyname").alias("company"), "year", "author_id").distinct())
    before = active.select("company", (F.col("year") + 1).alias("year"), "author_id",
                           F.lit(1).alias("_was"))
    first_year = F.min("year").over(Window.partitionBy("company", "author_id"))
    return (active.withColumn("_first", first_year).join(before, ["company", "year", "author_id"], "left")
                  .groupBy("company", "year")
                  .agg(F.count(F.lit(1)).alias("authors"),
                       F.count("_was").alias("retained"),
                       F.count_if(F.col("year") == F.col("_first")).alias("new_authors"))
                  .orderBy("company", "year"))


def fork_families(wh: Warehouse) -> DataFrame:
    """Repositories that share commits, directly or through others, and what each one adds.

    A hash counts at the smallest repository that holds it.  So the hashes of a family add
    up, and each repository has a few links to others, however many commits they share.
    """
    paths = wh.repositories.groupBy(F.col("id").alias("repo_id")).agg(F.min("path").alias("path"))
    held = wh.commits.join(paths, "repo_id", "left_semi").groupBy("repo_id", "hash").agg(F.max("dt").alias("dt"))
    holders = Window.partitionBy("hash")
    shared = F.col("_last") > F.col("_first")
    held = held.withColumns({"_first": F.min("repo_id").over(holders), "_last": F.max("repo_id").over(holders)})
    links = stage_table(held.groupBy("repo_id", "_first").agg(
        F.count(F.lit(1)).alias("commits"), F.count_if(shared).alias("shared"),
        F.max(F.when(shared, F.col("dt"))).alias("forked_at")), "repository-links")
    families = linked_names(links.filter("shared > 0").select(
        F.col("repo_id").alias("name"), F.col("_first").alias("email"))).toDF("repo_id", "family")
    per_repo = links.groupBy("repo_id").agg(
        F.sum("commits").alias("commits"), F.sum("shared").alias("shared"), F.max("forked_at").alias("forked_at"),
        F.sum(F.when(F.col("repo_id") == F.col("_first"), F.col("commits")).otherwise(0)).alias("_counted_here"))
    members = stage_table(per_repo.join(families, "repo_id"), "family-members")
    totals = members.groupBy("family").agg(F.count(F.lit(1)).alias("members"),
                                           F.sum("_counted_here").alias("family_commits"))
    return members.join(totals, "family").join(paths, "repo_id").select(
        "repo_id", "path", "family", "members", "family_commits", "commits", "shared", "forked_at")


def activity_gaps(wh: Warehouse) -> DataFrame:
    """The longest stretch of days without a commit in every repository.

    Commits shrink to distinct days first, of which even the busiest repository has few.
    """
    days = wh.commits.filter(F.col("dt").isNotNull()).select("repo_id", F.to_date("dt").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("repo_id").orderBy("day"))
    gaps = days.withColumn("_from", before).withColumn("_gap", F.date_diff("day", "_from") - 1)
    longest = F.min_by(F.struct("_gap", "_from", "day"), F.when(F.col("_gap") > 0, F.struct(-F.col("_gap"), "day")))
    found = gaps.groupBy("repo_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                        longest.alias("_longest"))
    return (wh.repositories.select(F.col("id").alias("repo_id"), "path").join(found, "repo_id", "left")
            .select("repo_id", "path", "first_day", "last_day",
                    F.when(F.col("first_day").isNotNull(), F.coalesce("_longest._gap", F.lit(0))).alias("gap_days"),
                    F.col("_longest._from").alias("gap_from"), F.col("_longest.day").alias("gap_to")))
