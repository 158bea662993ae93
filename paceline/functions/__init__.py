"""Scalar expression builders based on Spark's built-in functions.

Each function takes and returns Spark SQL expression strings. The results can be nested and passed
directly to ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. This sends a whole
expression to the JVM in one call, whereas a tree of ``Column`` objects takes a dozen calls per
node. External values are always escaped through :func:`paceline.functions.sql.literal`.
"""
