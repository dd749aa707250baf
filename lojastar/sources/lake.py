"""Layered Parquet tables: bronze, silver, gold and monitoring.

A :class:`Lakehouse` names one Parquet table per (layer, name) below a root
path, which on a cluster is shared storage. Writes replace a table (a full
refresh), append to it, or create it empty when absent.

A table has two sides, the folders ``a`` and ``b``. A replacement goes to the side that nobody
reads, and only when it is complete does an empty file, named by the number of the
replacement, make it the current one. So a write that breaks off leaves the old rows
readable, and the next one clears away what it left. Frames read before a replacement
stay valid until the one after it. One writer per table is assumed; there is no transaction over several tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold", "monitoring", "relational")
SIDES = ("a", "b")
REPLACEMENTS = "_replacements"


class SchemaMismatch(ValueError):
    """A frame lacks columns that its table must have."""


class Lakehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    def _replacements(self, layer: str, name: str) -> int:
        """How often a table was replaced; 0 if its files lie directly in its folder."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(layer, name)}/{REPLACEMENTS}")
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return 0
        return max((int(done.getPath().getName()) for done in files.listStatus(folder)), default=0)

    def current_path(self, layer: str, name: str) -> str:
        """The folder with a table's rows as of now."""
        number = self._replacements(layer, name)
        return f"{self.path(layer, name)}/{SIDES[number % 2]}" if number else self.path(layer, name)

    def exists(self, layer: str, name: str) -> bool:
        try:
            self.spark.read.parquet(self.current_path(layer, name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, layer: str, name: str, merge_schema: bool = False) -> DataFrame:
        reader = self.spark.read
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        return reader.parquet(self.current_path(layer, name))

    def overwrite(
        self, df: DataFrame, layer: str, name: str, required: Iterable[str] = (), keep_schema: bool = False,
        lookup_key: str | None = None,
    ) -> DataFrame:
        """Replace a table's rows; fail before writing if columns are missing.

        With ``keep_schema`` an existing table's columns and types must all be
        present in ``df`` with the same types (extra columns are refused too);
        without it the new rows replace the schema as well. ``df`` may read the table itself.

        Each file is sorted by ``lookup_key`` and gets Bloom filters for it, so that a search for
        one key reads the few pages that can hold it, in whichever order keys arrived.
        """
        missing = [c for c in required if c not in df.columns]
        if missing:
            raise SchemaMismatch(f"{layer}.{name} lacks columns {missing}")
        if keep_schema and self.exists(layer, name):
            current = {f.name: f.dataType for f in self.read(layer, name).schema.fields}
            offered = {f.name: f.dataType for f in df.schema.fields}
            if current != offered:
                raise SchemaMismatch(f"{layer}.{name} has schema {current}, rows have {offered}")
        number = self._replacements(layer, name) + 1
        writer = df.write
        if lookup_key is not None:
            writer = df.sortWithinPartitions(lookup_key).write.option(f"parquet.bloom.filter.enabled#{lookup_key}", "true")
        writer.mode("overwrite").parquet(f"{self.path(layer, name)}/{SIDES[number % 2]}")
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(layer, name)}/{REPLACEMENTS}/{number}")
        done.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(done).close()
        return self.read(layer, name)

    def create_if_absent(self, layer: str, name: str, schema: T.StructType) -> DataFrame:
        """An empty typed table unless one exists; an existing table is kept."""
        if not self.exists(layer, name):
            return self.overwrite(self.spark.createDataFrame([], schema), layer, name)
        return self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str, new_columns: bool = False) -> DataFrame:
        """Append rows, matched to the existing table's columns by name and order.

        With ``new_columns`` the rows may have other columns; read such a table with ``merge_schema``.
        """
        if not self.exists(layer, name):
            return self.overwrite(df, layer, name)
        target = self.read(layer, name)
        if not new_columns:
            df = df.select(*[df[c].cast(target.schema[c].dataType).alias(c) for c in target.columns])
        df.write.mode("append").parquet(self.current_path(layer, name))
        return self.read(layer, name, merge_schema=new_columns)

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Publish a query as a named temporary view that later SQL can read."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def register(self, layer: str, name: str) -> str:
        """Make a stored table known to the catalog as ``<layer>_<name>`` and return that name.

        Every session of the catalog can query it; with a metastore, later ones too. Register it again after a replacement.
        """
        table, catalog = f"{layer}_{name}", self.spark.catalog
        self.spark.sql(f"DROP TABLE IF EXISTS `{table}`")  # an external table; its files stay
        schema = self.read(layer, name, merge_schema=True).schema
        catalog.createTable(table, path=self.current_path(layer, name), source="parquet", schema=schema)
        return table
