"""The code that Spark generates for parsing stays short enough for the JVM to compile it."""

import re

from commitlake.operators import records

LONGEST_COMPILED = 8000  # bytes of one method; longer ones are interpreted


def test_parsing_methods_are_compiled(spark, capsys):
    lines = spark.range(1).selectExpr("int(id) as line_no", "string(id) as line")
    dated = records.dated_lines(lines)
    rest = records.classify_lines(spark.createDataFrame([], dated.schema))
    for parsed in (dated, rest):
        parsed.explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < LONGEST_COMPILED
