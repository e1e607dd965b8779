"""Relational database tables over JDBC.

Reads are split into parallel ranges of a numeric column (bounds asked from
the database first), and filters given as Column predicates are pushed into
the database's WHERE clause by Spark's JDBC source.  Writes take an explicit
save mode; string columns are declared VARCHAR so equality filters work
inside the database (some databases default to CLOB, which cannot be compared).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str]) -> tuple[int, int] | None:
    """(min, max) of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, num_partitions: int = 8,
              where: Column | None = None) -> DataFrame:
    """Scan a database table, in ``num_partitions`` parallel ranges of ``partition_column``.

    ``where`` is applied as a DataFrame filter; simple comparisons on columns
    are pushed down and evaluated in the database (visible as PushedFilters).
    The ranges only split the scan: every row is read exactly once whatever
    the number of ranges.
    """
    if partition_column:
        bounds = column_bounds(spark, url, table, partition_column, properties)
        if bounds is None:
            df = spark.read.jdbc(url, table, properties=properties)
        else:
            df = spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0],
                                 upperBound=bounds[1] + 1, numPartitions=num_partitions,
                                 properties=properties)
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    return df.where(where) if where is not None else df


def varchar_types(df: DataFrame, width: int = 1024) -> str:
    """``createTableColumnTypes`` declaring every string column VARCHAR(width)."""
    return ", ".join(f"{f.name} VARCHAR({width})" for f in df.schema.fields
                     if f.dataType.simpleString() == "string")


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "error") -> None:
    """Save to a database table: ``overwrite`` replaces rows, ``append`` adds, ``error`` refuses."""
    writer = df.write.mode(mode)
    types = varchar_types(df)
    if types:
        writer = writer.option("createTableColumnTypes", types)
    writer.option("truncate", "true").jdbc(url, table, properties=properties)
