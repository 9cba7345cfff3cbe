"""Column expressions equal plain-Python models on generated odd strings."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commitlake.functions import dates, identity, stats

FAST = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def split_model(text):
    if "<" in text:
        if " <" not in text:
            return (None, None, False)
        parts = text.split(" <", 2)
        name, mail = parts[0], parts[1]
        if mail.endswith(">"):
            mail = mail[:-1]
        email = mail or None
    else:
        name, email = text, None
    if name == "":
        return (None, None, False)
    return (name, email, True)


SUMMARY = re.compile(r" *([0-9]+) files? changed,?( *([0-9]+) insertions?\(\+\))?,?"
                     r"( *([0-9]+) deletions?\(-\))?")


def summary_model(line):
    m = SUMMARY.search(line)
    if not m:
        return None

    def num(g):
        v = m.group(g)
        return int(v) if v is not None and int(v) <= 2147483647 else None
    return (num(1), num(3), num(5))


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
DAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
SHAPE = re.compile(r"\A([A-Za-z]{3})\s+([A-Za-z]{3})\s+([0-9]{1,2})\s+([0-9]{2}):([0-9]{2}):"
                   r"([0-9]{2})\s+([0-9]{4})\s+([+-])([0-9]{2})([0-9]{2})\Z", re.ASCII)


def date_model(text):
    m = SHAPE.match(text)
    if not m:
        return (None, None, False)
    wd, mo, d, hh, mi, ss, y, sg, oh, om = m.groups()
    if wd.lower() not in DAYS or mo.lower() not in MONTHS:
        return (None, None, False)
    if int(oh) > 23 or int(om) > 59:
        return (None, None, False)
    try:
        local = dt.datetime(int(y), MONTHS.index(mo.lower()) + 1, int(d), int(hh), int(mi), int(ss))
    except ValueError:
        return (None, None, False)
    offset = (-1 if sg == "-" else 1) * (int(oh) * 60 + int(om))
    return (local - dt.timedelta(minutes=offset), offset, True)


def _spark_rows(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


@FAST
@given(st.lists(st.text(alphabet="ab <>,", min_size=1, max_size=12), min_size=1, max_size=40))
def test_split_identity(spark, texts):
    got = _spark_rows(spark, texts, lambda c: identity.split_identity(c))
    assert [tuple(g) for g in got] == [split_model(t) for t in texts]


@FAST
@given(st.lists(st.text(alphabet="0123456789 filechangd,insrto(+)-", max_size=60),
                min_size=1, max_size=40))
def test_summary_counts(spark, lines):
    got = _spark_rows(spark, lines, lambda c: F.when(stats.has_summary(c), stats.summary_counts(c)))
    assert [tuple(g) if g is not None else None for g in got] == [summary_model(x) for x in lines]


dates_text = st.builds(
    lambda wd, mo, d, hh, mi, ss, y, sg, oz, sep: sep.join(
        [wd, mo, d, f"{hh}:{mi}:{ss}", y, f"{sg}{oz}"]),
    st.sampled_from(["Mon", "tue", "Xyz", "SUN"]), st.sampled_from(["Feb", "dec", "Foo", "JAN"]),
    st.sampled_from(["1", "29", "30", "31", "05", "123"]),
    st.sampled_from(["00", "23", "24"]), st.sampled_from(["00", "59", "60"]),
    st.sampled_from(["00", "59", "61"]), st.sampled_from(["1970", "2038", "2020", "203"]),
    st.sampled_from(["+", "-"]), st.sampled_from(["0000", "0530", "1900", "2359", "2400", "0060"]),
    st.sampled_from([" ", "  ", "\t"]))


@FAST
@given(st.lists(dates_text, min_size=1, max_size=40))
def test_git_dates(spark, texts):
    got = _spark_rows(spark, texts,
                      lambda c: dates.parse_fields(dates.date_fields(c)))
    assert [tuple(g) for g in got] == [date_model(t) for t in texts]
