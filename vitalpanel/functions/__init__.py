"""Spark SQL expressions shared across operators.

Each helper takes and returns SQL expression strings. A string reaches the JVM in one Py4J call,
whereas a ``Column`` chain needs one call per step, which adds up for wide aggregations. All
expressions give the same result with ANSI mode on or off, in any session time zone.
"""
