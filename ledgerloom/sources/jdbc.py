"""Reading from and writing back to a relational database over JDBC.

The backfill's source is a database table. Reads are split into parallel id
ranges with Spark's partitioned JDBC reader: the range bounds come from one
``MIN``/``MAX`` query, and Spark leaves the first and last ranges open, so no
row is skipped or read twice. Write-back goes through a staging table: the
updates are written in parallel with ``DataFrame.write.jdbc`` and applied by
one set-based statement in the database, instead of one round trip per row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
              num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Result of ``query`` (a SELECT) read in ``num_partitions`` ranges of ``partition_column``."""
    props = dict(properties or {})
    source = f"({query}) q"
    if not partition_column:
        return spark.read.jdbc(url, source, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}) b",
        properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, source, properties=props)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    return spark.read.jdbc(url, source, column=partition_column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, min(num_partitions, hi - lo + 1)), properties=props)


def read_pending_mail_jdbc(spark: SparkSession, url: str, table: str = "mail_report",
                           num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Notices whose delivery time is empty, read in parallel id ranges."""
    query = f"SELECT id, data_variables FROM {table} WHERE delivery_time IS NULL"
    return scan_jdbc(spark, url, query, "id", num_partitions, properties)


def update_statement(table: str, staging: str, key: str, columns: list[str]) -> str:
    """One portable ``UPDATE`` that copies ``columns`` from ``staging`` to ``table`` by ``key``.

    Correlated subqueries instead of ``UPDATE ... FROM`` or ``MERGE`` keep it
    valid across databases; rows without a staged update are left alone.
    """
    sets = ", ".join(f"{c} = (SELECT s.{c} FROM {staging} s WHERE s.{key} = {table}.{key})" for c in columns)
    return (f"UPDATE {table} SET {sets} "
            f"WHERE EXISTS (SELECT 1 FROM {staging} s WHERE s.{key} = {table}.{key})")


def write_back_jdbc(updates: DataFrame, url: str, table: str, key: str, columns: list[str],
                    properties: dict | None = None) -> int:
    """Apply ``updates`` (``key`` plus ``columns``) to ``table``; returns the rows changed.

    The updates land in a fresh staging table, then a single ``UPDATE ...
    WHERE EXISTS`` statement applies them, run through the JDBC driver on the
    Spark driver. The staging table is dropped afterwards.
    """
    props = dict(properties or {})
    staging = f"{table}_updates_{uuid.uuid4().hex[:12]}"
    updates.select(key, *columns).write.jdbc(url, staging, mode="errorifexists", properties=props)
    statement = update_statement(table, staging, key, columns)
    jvm = updates.sparkSession.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        stmt = conn.createStatement()
        changed = stmt.executeUpdate(statement)
        stmt.executeUpdate(f"DROP TABLE {staging}")
        return int(changed)
    finally:
        conn.close()
