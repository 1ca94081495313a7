"""Reading and writing the input tables with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockshift import schemas


class MissingColumnError(ValueError):
    """A required input column is absent; the run must stop."""


def _file_columns(spark: SparkSession, path: str, fmt: str) -> list[str]:
    if fmt == "csv":
        return spark.read.option("header", True).csv(path).columns
    # Parquet, ORC and JSON carry their schema; reading it touches footers only.
    return spark.read.format(fmt).load(path).columns


def _declared(kind: str, present: list[str]) -> T.StructType:
    """The declared schema for ``kind``; the inventory stock column takes its first present alias."""
    schema = schemas.TABLES[kind]
    if kind != "inventory":
        return schema
    alias = next((a for a in schemas.STOCK_COLUMN_ALIASES if a in present), None)
    if alias is None:
        raise MissingColumnError(
            f"inventory has no stock column; expected one of {schemas.STOCK_COLUMN_ALIASES}"
        )
    fields = [
        T.StructField(alias, T.DoubleType()) if f.name == "current_stock" else f
        for f in schema.fields
    ]
    return T.StructType(fields)


def _converted(df: DataFrame, field: T.StructField) -> Column:
    """The column in its declared type; a value that has none there (a NaN id, say) becomes null."""
    column = F.col(f"`{field.name}`")
    return column if df.schema[field.name].dataType == field.dataType else column.try_cast(field.dataType).alias(field.name)


def read_table(spark: SparkSession, path: str, kind: str, format: str = "parquet") -> DataFrame:
    """Scan one input table with its declared schema and required-column check.

    CSV is read as text and each column is cast by name, so reordered columns
    and ids written as ``3.0`` load correctly; an unparseable number becomes
    null. The inventory stock column is renamed to ``current_stock``.
    """
    if kind not in schemas.TABLES:
        raise ValueError(f"unknown table kind {kind!r}")
    present = _file_columns(spark, path, format)
    missing = [c for c in schemas.REQUIRED[kind] if c not in present]
    if missing:
        raise MissingColumnError(f"{kind} at {path} lacks required columns {missing}")
    declared = _declared(kind, present)
    if format == "csv":
        text = spark.read.option("header", True).csv(path)
        cols = []
        for f in declared.fields:
            if f.name not in present:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            elif isinstance(f.dataType, T.LongType):
                cols.append(F.expr(f"try_cast(try_cast(`{f.name}` AS DOUBLE) AS BIGINT)").alias(f.name))
            else:
                cols.append(
                    F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})").alias(f.name)
                )
        df = text.select(*cols)
    else:
        # The file's own types are kept for the scan; a column is only converted where they differ.
        found = spark.read.format(format).load(path)
        df = found.select(
            *[_converted(found, f) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name) for f in declared.fields]
        )
    if kind == "inventory":
        stock = next(a for a in schemas.STOCK_COLUMN_ALIASES if a in present)
        if stock != "current_stock":
            df = df.withColumnRenamed(stock, "current_stock")
    return df


def normalize_table(df: DataFrame, kind: str) -> DataFrame:
    """Brings a table of any column types (text from a CSV, say) to its declared schema.

    Checks the required columns, takes the stock column from its first present
    alias, casts ids through double (so ``3.0`` becomes 3), parses dates and
    timestamps, and turns an unparseable or NaN quantity or stock into 0.
    """
    present = df.columns
    missing = [c for c in schemas.REQUIRED[kind] if c not in present]
    if missing:
        raise MissingColumnError(f"{kind} lacks required columns {missing}")
    declared = _declared(kind, present)
    cols = []
    for f in declared.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`").cast("string")
        if isinstance(f.dataType, T.LongType):
            cols.append(F.expr(f"try_cast(try_cast(`{f.name}` AS DOUBLE) AS BIGINT)").alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(F.expr(f"try_cast(`{f.name}` AS DOUBLE)").alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    out = df.select(*cols)
    if kind == "inventory":
        stock = next(a for a in schemas.STOCK_COLUMN_ALIASES if a in present)
        out = out.withColumnRenamed(stock, "current_stock")
    for value in ("quantity", "current_stock"):
        if value in out.columns and kind in ("store_sales", "inventory"):
            v = F.col(value)
            out = out.withColumn(value, F.coalesce(F.when(~F.isnan(v), v), F.lit(0.0)))
    return out


def write_table(df: DataFrame, path: str, format: str = "parquet", partition_by=None) -> None:
    """Write ``df``, replacing any earlier output at ``path`` (a rerun never appends)."""
    writer = df.write.mode("overwrite").format(format)
    if format == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


@dataclass
class Tables:
    """The input tables of one folder, read lazily with their declared schemas."""

    spark: SparkSession
    root: str
    format: str = "parquet"

    def _read(self, name: str) -> DataFrame:
        suffix = ".parquet" if self.format == "parquet" else ""
        return read_table(self.spark, f"{self.root.rstrip('/')}/{name}{suffix}", name, self.format)

    @property
    def stores(self) -> DataFrame:
        return self._read("stores")

    @property
    def products(self) -> DataFrame:
        return self._read("products")

    @property
    def sales(self) -> DataFrame:
        return self._read("store_sales")

    @property
    def inventory(self) -> DataFrame:
        return self._read("inventory")

    @property
    def lanes(self) -> DataFrame:
        return self._read("lanes")

    @property
    def signals(self) -> DataFrame:
        return self._read("demand_signals")

    @property
    def holidays(self) -> DataFrame:
        return self._read("holiday_calendar")

    @property
    def requests(self) -> DataFrame:
        return self._read("transfer_requests")
