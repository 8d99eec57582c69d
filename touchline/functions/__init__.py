"""Column expressions: dates, team names, ratings, labels and staking arithmetic.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none is a Python UDF.
"""
