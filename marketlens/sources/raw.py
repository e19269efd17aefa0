"""Loading the raw exports with declared schemas, binding columns by name.

Parquet exports are read with the declared schema after checking the file schema:
every declared column must be present with a compatible type (extra columns and
column order do not matter). Delimited-text exports are read as text with the
header's column order, then each declared column is cast strictly, so a value that
does not fit fails the job instead of turning into NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from marketlens.sources.schemas import RAW_SCHEMAS

RAW_TABLES = tuple(RAW_SCHEMAS)

# Review comments carry quotes, commas and CR LF line breaks inside quoted fields;
# only that export needs whole-file (multi-line) parsing, which cannot split files.
_MULTILINE = {"order_reviews"}


class RawSchemaError(ValueError):
    """A raw export is missing, lacks a declared column or holds an incompatible type."""


@dataclass(frozen=True)
class RawTables:
    """The eight raw exports as DataFrames with their declared schemas."""

    order_headers: DataFrame
    order_items: DataFrame
    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    order_reviews: DataFrame
    order_payments: DataFrame
    category_translation: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def _compatible(declared, found) -> bool:
    if declared == found:
        return True
    # Narrower exact numerics widen losslessly; everything else must match.
    from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

    if isinstance(declared, DecimalType) and isinstance(found, DecimalType):
        return found.scale <= declared.scale and (found.precision - found.scale) <= (
            declared.precision - declared.scale
        )
    if isinstance(declared, (IntegerType, LongType)) and isinstance(found, (ByteType, ShortType, IntegerType)):
        return True
    return False


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.parquet(path)
    found = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in found:
            raise RawSchemaError(f"{path}: column {field.name} is missing")
        if not _compatible(field.dataType, found[field.name]):
            raise RawSchemaError(
                f"{path}: column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return df.select(
        [
            (F.col(f.name) if found[f.name] == f.dataType else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def _read_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool) -> DataFrame:
    options = {
        "header": "true",
        "escape": '"',
        "mode": "FAILFAST",
        "multiLine": str(multiline).lower(),
        # Raw values are loaded unchanged: padding is data that staging reports on.
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    header = spark.read.options(**options).csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise RawSchemaError(f"{path}: columns {missing} are missing")
    declared = {f.name: f.dataType for f in schema.fields}
    # Bind by header name: the file's own column order, declared types where known.
    # Decimals are read as text, since the reader would round what has too many places.
    as_read = {c: StringType() if isinstance(t, DecimalType) else t for c, t in declared.items()}
    file_schema = StructType([StructField(c, as_read.get(c, StringType()), True) for c in header])
    df = spark.read.options(**options).schema(file_schema).csv(path)
    return df.select([_exact(f) if isinstance(f.dataType, DecimalType) else F.col(f.name) for f in schema.fields])


def _exact(field: StructField) -> Column:
    """The text column as its decimal type; a value that doesn't fit fails the job."""
    text = F.col(field.name)
    value, precise = text.try_cast(field.dataType), text.try_cast("decimal(38,18)")
    fits = text.isNull() | F.coalesce(value == precise, F.lit(False))
    wrong = F.raise_error(F.concat(F.lit(f"{field.name} does not fit {field.dataType.simpleString()}: "), text))
    return F.when(fits, value).otherwise(wrong.cast(field.dataType)).alias(field.name)


def _export_path(spark: SparkSession, folder: str, table: str, fmt: str) -> tuple[str, str, str]:
    """The export's path, its format and a fingerprint of its files (name, size, mtime)."""
    base = folder.rstrip("/")
    candidates = [fmt] if fmt != "auto" else ["parquet", "csv"]
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for kind in candidates:
        path = f"{base}/{table}.{kind}"
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            files = fs.listFiles(hpath, True)
            entries = []
            while files.hasNext():
                status = files.next()
                entries.append(f"{status.getPath().getName()}:{status.getLen()}:{status.getModificationTime()}")
            return path, kind, "|".join(sorted(entries))
    raise RawSchemaError(f"raw export {table} not found in {folder} (looked for {candidates})")


# Planned (lazy) raw tables per session and folder, reused while the files are
# unchanged: listing and footer reads are the fixed cost of planning a job.
_PLANNED: dict[tuple, tuple[str, RawTables]] = {}


def load_raw_exports(spark: SparkSession, folder: str, fmt: str = "auto") -> RawTables:
    """Read the eight exports of ``folder`` (``<table>.parquet`` or ``<table>.csv``).

    Nothing is trimmed, filtered, cast differently or deduplicated. A missing export,
    a missing column or a type mismatch raises ``RawSchemaError`` (text values that do
    not parse fail the read itself).
    """
    located = {table: _export_path(spark, folder, table, fmt) for table in RAW_SCHEMAS}
    fingerprint = "\n".join(f"{t}={p}={k}={f}" for t, (p, k, f) in sorted(located.items()))
    key = (spark.sparkContext.applicationId, id(spark), folder.rstrip("/"), fmt)
    cached = _PLANNED.get(key)
    if cached is not None and cached[0] == fingerprint:
        return cached[1]
    tables = {}
    for table, schema in RAW_SCHEMAS.items():
        path, kind, _ = located[table]
        if kind == "parquet":
            tables[table] = _read_parquet(spark, path, schema)
        else:
            tables[table] = _read_csv(spark, path, schema, table in _MULTILINE)
    raw = RawTables(**tables)
    _PLANNED[key] = (fingerprint, raw)
    return raw


def raw_from_folder(spark: SparkSession, folder: str) -> RawTables:
    """Raw tables stored as Parquet under ``folder`` (the raw layer or the exports)."""
    return load_raw_exports(spark, folder, fmt="parquet")
