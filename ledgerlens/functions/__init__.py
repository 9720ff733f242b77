"""Column expressions: cleaning, parsing, formatting and grading.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so it
stays inside whole-stage code generation; nothing calls back into Python.
"""
