"""Row-level expressions.

Each function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where`` or ``expr``.
Applicant tables have a hundred columns or more, and passing such a projection to the JVM is about
thirty times faster with SQL strings than with chained ``Column`` calls. Escape column names with ``quote``
and values with ``literal``.
"""
