"""Scalar helpers that take and return Spark SQL expression strings.

Use them in `selectExpr`, `where` or `functions.expr`. A product row has about a hundred columns,
and every `Column` operation is a round trip to the JVM. Planning such a projection takes a tenth
of a second with SQL strings, compared with several seconds with `Column` objects.
"""
