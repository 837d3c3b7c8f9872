"""Expression builders for strict JSON parsing, lenient value parsing, UTC timestamps and nested values.

All builders take and return Spark SQL expression strings, for use with ``selectExpr``, ``where`` or
``F.expr``. Casting one table to its schema takes hundreds of expression nodes, and a string needs a
single JVM call whereas a ``Column`` tree needs several per node. No expression depends on the
session time zone or ANSI mode.
"""
