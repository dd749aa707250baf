"""Batch reads of headered landing CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lojastar.streaming.ingest import CSV_OPTIONS


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read headered CSV files from a path or URI.

    Without a schema the column types are inferred, which costs an extra
    pass over the files; pass the schema for large inputs. Quotes are escaped
    by doubling, spaces are kept, and ``\\N`` reads as null so empty text
    stays empty. With a schema, columns bind by the names in its files' common header, and columns
    that the header lacks are left out. Values with line breaks need ``multi_line``.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multi_line)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    header = reader.csv(path).columns
    types = {f.name: f.dataType for f in schema.fields}
    named = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
    rows = reader.schema(named).option("enforceSchema", "false").csv(path)
    return rows.select(*(c for c in types if c in header), *(c for c in header if c not in types))
