"""Column expressions built only from Spark's built-in functions.

Each helper returns a ``Column``; the table-level operators in
``ledgerloom.operators`` and the jobs in ``ledgerloom.plans`` compose them, so
the work stays in the JVM inside whole-stage code generation.
"""
