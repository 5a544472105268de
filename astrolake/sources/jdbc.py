"""Serving tables in a relational database over JDBC.

Loads write to a staging table in batches of 1,000 rows, then replace the loaded date
range of the serving table in one transaction (delete the range, insert the staging
rows), so a rerun replaces rows instead of adding copies and readers never see a half
loaded range. Reads split the table on its integer id across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 1000


def load_replacing_dates(df: DataFrame, url: str, table: str, start: str, end: str,
                         properties: dict | None = None, date_col: str = "date") -> None:
    """Replace ``[start, end]`` of ``table`` with the rows of ``df`` in one transaction."""
    props = dict(properties or {})
    staging = f"{table}_staging"
    (df.write.mode("overwrite").option("batchsize", BATCH_ROWS)
     .option("truncate", "true").jdbc(url, staging, properties=props))
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        cols = ", ".join(df.columns)
        delete = conn.prepareStatement(f"DELETE FROM {table} WHERE {date_col} BETWEEN ? AND ?")
        delete.setDate(1, jvm.java.sql.Date.valueOf(start))
        delete.setDate(2, jvm.java.sql.Date.valueOf(end))
        delete.executeUpdate()
        conn.createStatement().executeUpdate(
            f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               id_col: str = "id", partitions: int = 8) -> DataFrame:
    """Read a serving table, split on ``id_col`` into ``partitions`` ranges."""
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) b",
                              properties=props).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=id_col, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                           properties=props)
