"""Column-expression helpers: text cleaning, casts, keys, geodesy, enums and times.

Everything here returns a ``Column`` built from Spark's built-in functions,
so expressions stay inside whole-stage code generation.
"""
