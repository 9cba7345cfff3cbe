"""Column expressions: text cleanup, date parsing, identity splitting, change stats.

Everything here is built from ``pyspark.sql.functions`` so it runs inside
whole-stage code generation; no Python runs per row.
"""
