"""Scalar expression builders for text, CSV, names and types.

The helpers take and return Spark SQL expression strings. They can be nested and used in
``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``. Applying an expression to thirty columns
takes thirty JVM calls, whereas building the equivalent ``Column`` trees takes thousands.
"""
