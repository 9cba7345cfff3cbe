"""Resolving authors to people, as a first-come walk over all uses would.

The load walks *uses* (roster rows, then each log record's author and
reviewer, in processing order).  A use resolves to the person holding its
email, else its name; when neither is known yet it creates a person.
Because the walk is order dependent, it is recast as a greedy maximal
independent set over distinct ``(name, email)`` pairs: two pairs conflict
when they share a name or a matchable email, and a pair creates a person
exactly when no lower-ranked conflicting pair did.  Each round accepts every
pair that ranks first among the remaining pairs with its name and with its
email, then removes the pairs those winners block.  The rounds give exactly
the sequential result (Blelloch, Fineman and Shun, SPAA 2012) while every
step is a grouped aggregate or a join over the distinct pairs.

Resolving each use afterwards needs no walk either: for every pair the
email and name owners are known together with the rank at which they were
created, so a use at rank ``r`` picks the first owner that existed by ``r``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.operators import ordering
from commitlake.session import new_work_dir, stage_table

ROSTER, LOG = 0, 1
AUTHOR, REVIEWER = 0, 1


def matchable(email: Column) -> Column:
    """Only a non-empty mail is ever looked up by email."""
    return email.isNotNull() & (email != "")


def use_rank(source: int, log_pos: Column, seq: Column, role: Column) -> Column:
    """Sortable position of a use: roster rows first, then logs in processing order.

    ``log_pos`` is the log's position in processing order (see
    :func:`log_positions`), so a rank is four numbers rather than the
    delivery time and path of its log.
    """
    return F.struct(F.lit(source).alias("src"), log_pos.cast("bigint").alias("log_pos"),
                    seq.cast("bigint").alias("seq"), role.cast("int").alias("role"))


def log_positions(log_lines: DataFrame) -> DataFrame:
    """Each log's 1-based position in processing order: log_id, log_pos.

    One row per log (map-side aggregated from the raw lines), numbered with
    range-partitioned sequential ids.
    """
    # Grouped by all three first, which needs no sort of the lines as an aggregate of texts does.
    logs = (log_lines.groupBy("log_id", "delivered_at", "repo_path").agg(F.min("line_no").alias("_line"))
                     .groupBy("log_id").agg(F.min_by(F.struct("delivered_at", "repo_path"), "_line").alias("_log"))
                     .select("log_id", "_log.*"))
    return ordering.sequential_ids(logs, ["delivered_at", "repo_path", "log_id"], 1,
                                   "log_pos").select("log_id", "log_pos")


# ---------------------------------------------------------------- naming per log

def good_mentions(parsed: DataFrame, keep_empty_email: bool = False) -> DataFrame:
    """Mentions of good records, roles or not: log_id, seq, pos, name, email."""
    good = parsed.filter(F.col("reason").isNull())
    exploded = good.select("log_id", "seq", F.posexplode("mentions").alias("_pos", "m"))
    email = F.col("m.who.email")
    if not keep_empty_email:
        email = F.when(email != "", email)
    return exploded.select("log_id", "seq", (F.col("_pos") + 1).cast("int").alias("pos"),
                           F.col("m.who.name").alias("name"), email.alias("email"))


def _naming_mentions(mentions: DataFrame, compat: bool) -> DataFrame:
    # By default only a real mail renames; in compat mode a missing mail
    # (NULL) and an empty one ('') are ordinary keys too.
    return mentions if compat else mentions.filter(F.col("email").isNotNull())


def canonical_names(mentions: DataFrame, compat: bool = False) -> DataFrame:
    """Per log and email, the name of the first mention with that email."""
    first = F.min_by("name", F.struct("seq", "pos"))
    return (_naming_mentions(mentions, compat)
            .groupBy("log_id", "email").agg(first.alias("canonical_name")))


def first_seen_name(mentions: DataFrame, compat: bool = False) -> DataFrame:
    """One row per log, email and name seen with it, with the canonical name."""
    m = _naming_mentions(mentions, compat)
    per_name = m.groupBy("log_id", "email", "name").agg(
        F.min(F.struct("seq", "pos")).alias("_first"),
        F.count(F.lit(1)).alias("mentions"))
    canon = canonical_names(mentions, compat)
    on = [per_name.log_id == canon.log_id, per_name.email.eqNullSafe(canon.email)]
    return (per_name.join(canon, on)
                    .select(per_name.log_id, per_name.email, "name", "canonical_name",
                            F.col("_first.seq").cast("int").alias("first_seq"),
                            F.col("_first.pos").cast("int").alias("first_pos"),
                            "mentions"))


# ---------------------------------------------------------------- uses

def log_uses(parsed: DataFrame, canon: DataFrame, compat: bool = False) -> DataFrame:
    """Author then reviewer of each good record, with names made canonical.

    ``parsed`` must carry ``log_pos``.  Log uses have no company; people
    they create get ``Other``.
    """
    good = parsed.filter(F.col("reason").isNull())

    def role(prefix: str, code: int) -> DataFrame:
        return good.filter(F.col(f"{prefix}_name").isNotNull()).select(
            F.lit("log").alias("source"), "log_id", F.col("seq").cast("bigint").alias("seq"),
            F.lit(code).alias("role"),
            use_rank(LOG, F.col("log_pos"), F.col("seq"), F.lit(code)).alias("rank"),
            F.col(f"{prefix}_name").alias("raw_name"), F.col(f"{prefix}_email").alias("email"),
            F.lit(None).cast("string").alias("company"))

    uses = role("author", AUTHOR).unionByName(role("reviewer", REVIEWER))
    on = [uses.log_id == canon.log_id, uses.email.eqNullSafe(canon.email)]
    if not compat:
        on = [uses.log_id == canon.log_id, uses.email == canon.email]
    return (uses.join(canon, on, "left")
                .select("source", uses.log_id, "seq", "role", "rank",
                        F.coalesce("canonical_name", "raw_name").alias("name"),
                        uses.email, "company"))


def roster_uses(good_rows: DataFrame) -> DataFrame:
    """Good roster rows as uses, ranked ahead of every log."""
    return good_rows.select(
        F.lit("roster").alias("source"), F.lit(None).cast("bigint").alias("log_id"),
        F.col("row_no").cast("bigint").alias("seq"), F.lit(AUTHOR).alias("role"),
        use_rank(ROSTER, F.lit(0), F.col("row_no"), F.lit(AUTHOR)).alias("rank"),
        "name", "email", "company")


def identity_pairs(uses: DataFrame) -> DataFrame:
    """Distinct (name, email) pairs with their first use and use count."""
    first = F.min_by(F.struct("source", "log_id", "seq", "company"), "rank")
    return uses.groupBy("name", "email").agg(
        F.min("rank").alias("rank"), first.alias("first"), F.count(F.lit(1)).alias("uses"))


# ---------------------------------------------------------------- greedy rounds

def accept_greedily(pairs: DataFrame, stored: DataFrame) -> DataFrame:
    """Pairs that create a person, as the sequential first-come walk would.

    ``pairs`` has name, email and a unique sortable rank; ``stored`` holds
    the people known before the walk.  Each round settles at least the lowest
    remaining pair, so the rounds end by themselves.  Winners are stored round by
    round and read together, so the plan does not grow with the rounds.
    """
    spark = pairs.sparkSession
    stored_names = stored.filter(F.col("name").isNotNull()).select("name").distinct()
    stored_emails = stored.filter(matchable(F.col("email"))).select("email").distinct()
    remaining = (pairs.select("name", "email", "rank")
                      .join(stored_names, "name", "left_anti")
                      .join(stored_emails, "email", "left_anti"))
    folder = new_work_dir(spark, "accepted-pairs")
    turn = 0
    while not (remaining := stage_table(remaining, "open-pairs")).isEmpty():
        by_name = remaining.groupBy("name").agg(F.min("rank").alias("_name_min"))
        by_email = (remaining.filter(matchable(F.col("email")))
                    .groupBy("email").agg(F.min("rank").alias("_email_min")))
        winners = (remaining.join(by_name, "name")
                            .filter(F.col("rank") == F.col("_name_min"))
                            .join(by_email, "email", "left")
                            .filter(~matchable(F.col("email"))
                                    | (F.col("rank") == F.col("_email_min")))
                            .select("name", "email", "rank"))
        winners.write.parquet(f"{folder}/turn={turn}")
        winners = spark.read.schema(winners.schema).parquet(f"{folder}/turn={turn}")
        turn += 1
        remaining = (remaining.join(winners.select("name"), "name", "left_anti")
                              .join(winners.filter(matchable(F.col("email"))).select("email"),
                                    "email", "left_anti"))
    if not turn:
        return remaining
    return spark.read.schema(winners.schema).parquet(*[f"{folder}/turn={i}" for i in range(turn)])


# ---------------------------------------------------------------- result

@dataclass(frozen=True)
class Resolution:
    """People and companies after a load, and every use's person."""

    people: DataFrame       # id, name, email, company_id, is_new
    companies: DataFrame    # id, name, is_new
    created: DataFrame      # person_id, name, email, company, company_id, source, rank
    lookup: DataFrame       # uses with person_id and matched_by
    pairs: DataFrame        # identity pairs


def _max_id(df: DataFrame) -> int:
    value = df.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def resolve(uses: DataFrame, committers: DataFrame, companies: DataFrame, pairs: DataFrame | None = None) -> Resolution:
    """Run the whole walk: create people and companies, resolve every use.

    ``pairs`` are the stored :func:`identity_pairs` of the uses, if they are known already.
    """
    if pairs is None:
        pairs = stage_table(identity_pairs(uses), "identity-pairs")
    accepted = accept_greedily(pairs, committers)
    first = pairs.select("name", "email", "rank", "first")
    on = [accepted.name == first.name, accepted.email.eqNullSafe(first.email),
          accepted.rank == first.rank]
    created = accepted.join(first, on).select(accepted.name, accepted.email, accepted.rank,
                                              "first")
    created = ordering.sequential_ids(created, ["rank"], _max_id(committers) + 1, "person_id")
    created = created.select(
        "person_id", "name", "email",
        F.coalesce(F.col("first.company"), F.lit("Other")).alias("company"),
        F.col("first.source").alias("source"), "rank")

    # Companies: an exact name match reuses the smallest stored id; other
    # names get new ids in the order their first person was created.
    known = companies.filter(F.col("name").isNotNull()).groupBy("name").agg(
        F.min("id").alias("company_id"))
    with_known = created.join(known.withColumnRenamed("name", "company"), "company", "left")
    missing = (with_known.filter(F.col("company_id").isNull())
                         .groupBy("company").agg(F.min("rank").alias("rank")))
    new_companies = ordering.sequential_ids(missing, ["rank"], _max_id(companies) + 1, "new_company_id")
    created = stage_table(
        with_known.join(new_companies.select("company", "new_company_id"), "company", "left")
                  .select("person_id", "name", "email", "company",
                          F.coalesce("company_id", "new_company_id").alias("company_id"),
                          "source", "rank"), "created-people")

    people = (committers.select("id", "name", "email", "company_id", F.lit(False).alias("is_new"))
              .unionByName(created.select(F.col("person_id").alias("id"), "name", "email",
                                          "company_id", F.lit(True).alias("is_new"))))
    all_companies = (companies.select("id", "name", F.lit(False).alias("is_new"))
                     .unionByName(new_companies.select(F.col("new_company_id").alias("id"),
                                                       F.col("company").alias("name"),
                                                       F.lit(True).alias("is_new"))))
    lookup = _resolve_uses(uses, pairs, committers, created)
    return Resolution(people=people, companies=all_companies, created=created,
                      lookup=lookup, pairs=pairs)


def _resolve_uses(uses: DataFrame, pairs: DataFrame, committers: DataFrame,
                  created: DataFrame) -> DataFrame:
    """Each use's person at its own place in use order."""
    # Stored people exist before every use: their creation rank is NULL.
    rank_type = uses.schema["rank"].dataType
    email_owner = (
        committers.filter(matchable(F.col("email"))).groupBy("email")
                  .agg(F.min("id").alias("e_id"))
                  .withColumn("e_rank", F.lit(None).cast(rank_type))
        .unionByName(created.filter(matchable(F.col("email")))
                            .select("email", F.col("person_id").alias("e_id"),
                                    F.col("rank").alias("e_rank"))))
    name_owner = (
        committers.filter(F.col("name").isNotNull()).groupBy("name")
                  .agg(F.min("id").alias("n_id"))
                  .withColumn("n_rank", F.lit(None).cast(rank_type))
        .unionByName(created.select("name", F.col("person_id").alias("n_id"),
                                    F.col("rank").alias("n_rank"))))
    owners = (pairs.select(F.col("name").alias("p_name"), F.col("email").alias("p_email"))
                   .join(email_owner, F.col("p_email") == email_owner.email, "left")
                   .join(name_owner, F.col("p_name") == name_owner.name, "left")
                   .select("p_name", "p_email", "e_id", "e_rank", "n_id", "n_rank"))
    joined = uses.join(owners, (uses.name == owners.p_name) & uses.email.eqNullSafe(owners.p_email),
                       "left")
    rank = F.col("rank")
    by_email = F.col("e_id").isNotNull() & (F.col("e_rank").isNull() | (F.col("e_rank") <= rank))
    by_name = F.col("n_id").isNotNull() & (F.col("n_rank").isNull() | (F.col("n_rank") <= rank))
    person = F.when(by_email, F.col("e_id")).when(by_name, F.col("n_id"))
    how = (F.when(by_email & (F.col("e_rank") == rank), F.lit("created"))
            .when(by_email, F.lit("email"))
            .when(by_name & (F.col("n_rank") == rank), F.lit("created"))
            .when(by_name, F.lit("name")))
    return joined.select(*uses.columns, person.cast("bigint").alias("person_id"),
                         how.alias("matched_by"))
