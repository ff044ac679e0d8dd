"""Column expressions: everything here returns a ``pyspark.sql.Column``.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation.
"""
