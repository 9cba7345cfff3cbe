"""Reports on lines of a record that its commit row does not hold: files and trailers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions import identity, text
from commitlake.operators import records

# What follows the last " | " of a file's line: changed lines, or Bin for a binary file.
CHANGES = r"\A *([0-9]+|Bin)(?: |\z)"
TRAILER = rf"(?is)\A([a-z]+(?:-[a-z]+)*-by):[{text.WHITESPACE_CHARS}]+(.+)\z"


def file_activity(log_lines: DataFrame) -> DataFrame:
    """Commits, changed lines and authors of every file, most often changed ones first.

    Names stay as printed, so shortened paths and renames are files of their own.
    """
    line = F.col("t")
    changes = F.regexp_extract(F.substring_index(line, " | ", -1), CHANGES, 1)
    # The text between the first space and the last " | ".
    name = F.rtrim(F.substring(line, F.lit(2), F.length(line) - F.length(F.substring_index(line, " | ", -1)) - 4))
    is_file = line.rlike(r"\A [^ ]") & line.contains(" | ") & (changes != "") & (name != "")
    commits = records.detailed_commits(log_lines, F.col("line").startswith(" ") & F.col("line").contains(" | "),
                                       F.when(is_file, F.struct(name.alias("file"), changes.alias("changes"))))
    number = F.col("_file.changes").try_cast("int")
    per_commit = commits.withColumn("_file", F.explode("details")).groupBy(
        "repo_path", "hash", "author_name", "author_email", "dt", F.col("_file.file").alias("file")).agg(
        F.sum(number).alias("changes"))
    author = F.when(F.col("author_name").isNotNull(), F.struct("author_name", "author_email"))
    return (per_commit.groupBy("repo_path", "file")
            .agg(F.count(F.lit(1)).alias("commits"), F.sum("changes").alias("changes"),
                 F.count_distinct(author).alias("authors"), F.max("dt").alias("last_dt"))
            .orderBy(F.col("commits").desc(), "repo_path", "file"))


def trailer_credits(log_lines: DataFrame) -> DataFrame:
    """Commits and repositories in which people are named by trailers such as ``Reviewed-by:``."""
    line = F.col("s")
    who = identity.split_identity(F.regexp_extract(line, TRAILER, 2))
    credit = F.lower(F.regexp_extract(line, TRAILER, 1))
    commits = records.detailed_commits(
        log_lines, F.lower("line").contains("-by:"),
        F.when(line.rlike(TRAILER) & who["ok"], F.struct(credit.alias("credit"), who["name"].alias("name"),
                                                        who["email"].alias("email"))))
    named = commits.select("repo_path", F.explode(F.array_distinct("details")).alias("_who"))
    return named.groupBy("_who.credit", "_who.name", "_who.email").agg(
        F.count(F.lit(1)).alias("commits"), F.count_distinct("repo_path").alias("repos"))
