"""Roster parsing equals Python's csv module on the joined lines."""

import csv
import io

import pytest

from commitlake import schemas
from commitlake.operators import roster
from commitlake.sources import tables
from tests.conftest import data_dir


def python_rows(lines):
    text = "\n".join(lines) + "\n"  # every physical line, the last one included
    out = []
    reader = csv.reader(io.StringIO(text, newline=""), strict=False)
    for fields in reader:
        out.append(tuple(fields[:3] + [None] * (3 - len(fields[:3]))) + (len(fields),))
    return out


def spark_rows(spark, lines_df):
    rows = roster.roster_rows(lines_df).orderBy("row_no").collect()
    return [(r.company, r.name, r.email, r.n_fields) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_table_rosters(spark, folder):
    lines_df = tables.read_roster_lines(spark, data_dir(folder))
    lines = [r.line for r in lines_df.orderBy("line_no").collect()]
    assert spark_rows(spark, lines_df) == python_rows(lines)


def test_quoting_and_odd_rows(spark):
    # Made-up roster rows for the test.
    lines = [
        'Acme,Ada,ada@x.test',
        '"Globex, Inc.",Bo "B" Chen,bo@x.test,1,2,3,4',
        '"Multi',
        'line Co",Cy,"cy@x.test"',
        '',
        'Lonely',
        'Two,Fields',
        ' Spaced Co,,empty@x.test',
        '"Q""uote",Di,""',
    ]
    df = spark.createDataFrame([(i * 10, line) for i, line in enumerate(lines)],
                               schemas.ROSTER_LINES)
    assert spark_rows(spark, df) == python_rows(lines)
    reasons = {r.row_no: r.reason for r in roster.roster_quarantine(roster.roster_rows(df)).collect()}
    assert reasons == {4: "blank", 5: "too_few_fields", 7: "no_name"}
    good = {r.row_no: (r.company, r.name, r.email)
            for r in roster.good_roster_rows(roster.roster_rows(df)).collect()}
    assert good[6] == ("Two", "Fields", None)
    assert good[8] == ('Q"uote', "Di", None)
    assert good[3] == ("Multi\nline Co", "Cy", "cy@x.test")


def test_stray_quotes_inside_a_field(spark):
    """Made-up rows: a quote within an unquoted field opens nothing."""
    lines = ['5" Pipe Co,Ann,ann@x.test', "Acme,Bob,bob@x.test", 'Acme,"Cy ""C"" D"x,cy@x.test',
             '"two', 'lines",Dee,dee@x.test', 'Ac"me,"E', 'F",ef@x.test', "Last,Gus,"]
    frame = spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string")
    found = [(r.company, r.name, r.email) for r in roster.roster_rows(frame, chunk_size=2).orderBy("row_no").collect()]
    assert found == [tuple(row[:3]) for row in csv.reader(io.StringIO("\n".join(lines)))]
