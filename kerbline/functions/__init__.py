"""Column expressions.

Arguments typed ``str`` are column names or SQL expressions. All expressions run in the JVM and
are independent of the session time zone.
"""
