"""Typed loading of the nine raw extract tables and writing of result tables.

Tables live in one folder as ``<table>.parquet`` or ``<table>.csv`` (a file or
a folder of part files).  Columns are bound by name against the fixed schemas
in :mod:`matterlens.schema`; a missing, extra or mistyped column fails the load
with the table's name, and CSV values that do not parse fail the job instead of
turning into NULL.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from matterlens.config import AS_OF
from matterlens.schema import TABLES


# What the parser puts in place of an unquoted empty field; no text file holds it.
_NO_VALUE = "\0"


class ExtractSchemaError(ValueError):
    """A table's columns or types differ from its fixed schema."""


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(source_dir, f"{table}.{fmt}")


def _check_columns(table: str, found: list[str], expected: T.StructType) -> None:
    want = expected.fieldNames()
    missing = [c for c in want if c not in found]
    extra = [c for c in found if c not in want]
    dupes = sorted({c for c in found if found.count(c) > 1})
    if missing or extra or dupes:
        raise ExtractSchemaError(f"table {table}: missing columns {missing}, unexpected columns {extra}, repeated {dupes}")


def _read_parquet(spark: SparkSession, path: str, table: str, expected: T.StructType) -> DataFrame:
    df = spark.read.parquet(path)
    _check_columns(table, df.columns, expected)
    got = {f.name: f.dataType for f in df.schema.fields}
    wrong = [f"{f.name}: {got[f.name].simpleString()} (expected {f.dataType.simpleString()})"
             for f in expected.fields if got[f.name] != f.dataType]
    if wrong:
        raise ExtractSchemaError(f"table {table}: mistyped columns {wrong}")
    return df.select(*expected.fieldNames())


def _read_csv(spark: SparkSession, path: str, table: str, expected: T.StructType) -> DataFrame:
    """Read standard CSV; quoted fields may hold line breaks.

    An unquoted empty field is NULL and ``""`` an empty string.  As only the text
    before a line break tells whether it ends a row, one task reads each file: give
    a large table as a folder of part files.
    """
    header = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').option("multiLine", True).csv(path).columns
    _check_columns(table, header, expected)
    by_name = {f.name: f for f in expected.fields}
    in_file_order = T.StructType([by_name[c] for c in header])
    df = (
        spark.read.schema(in_file_order)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", _NO_VALUE)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.select(*expected.fieldNames())


def read_table(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table of an extract folder under its fixed schema."""
    if table not in TABLES:
        raise KeyError(f"unknown table {table}")
    path = table_path(source_dir, table, fmt)
    if fmt == "parquet":
        return _read_parquet(spark, path, table, TABLES[table])
    if fmt == "csv":
        return _read_csv(spark, path, table, TABLES[table])
    raise ValueError(f"unsupported format {fmt}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write a table, replacing earlier output at ``path``.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so earlier partitions are kept.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    if fmt == "csv":
        # Spark's CSV writer trims values by default; padded text is data here.
        writer.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False).csv(path)
    else:
        writer.format(fmt).save(path)


def register_views(tables: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Expose DataFrames to SQL users as temporary views named ``prefix + name``."""
    names = []
    for name, df in tables.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


class Extract:
    """The raw tables of one extract folder, read lazily, and their cleaned forms.

    ``clean_matters`` and ``clients`` are defined once per instance so that the
    reports of one refresh share a single cleaning plan.
    """

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet", as_of: dt.date = AS_OF):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.as_of = as_of
        self._raw: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_table(self.spark, self.source_dir, table, self.fmt)
        return self._raw[table]

    claimants = property(lambda self: self.raw("claimants"))
    matters = property(lambda self: self.raw("matters"))
    activities = property(lambda self: self.raw("activities"))
    case_documents = property(lambda self: self.raw("case_documents"))
    medical_records = property(lambda self: self.raw("medical_records"))
    settlements = property(lambda self: self.raw("settlements"))
    call_logs = property(lambda self: self.raw("call_logs"))
    attorneys = property(lambda self: self.raw("attorneys"))
    case_managers = property(lambda self: self.raw("case_managers"))

    def use_cleaned(self, clean_matters: DataFrame, clients: DataFrame) -> None:
        """Serve stored cleaned tables instead of cleaning the raw ones again."""
        self.__dict__["clean_matters"] = clean_matters
        self.__dict__["clients"] = clients

    @cached_property
    def clean_matters(self) -> DataFrame:
        from matterlens.operators.cleaning import clean_matters

        return clean_matters(self.claimants, self.matters, self.as_of)

    @cached_property
    def clients(self) -> DataFrame:
        from matterlens.operators.cleaning import dedup_clients

        return dedup_clients(self.claimants)
