"""Raw feed tables: declared schemas and readers.

The feeds arrive as one file per table with camelCase column names.  Every
read binds the declared schema, so no job infers types and a changed feed
shows up in :func:`paddock.plans.quality.raw_schema_check` before any load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ID = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_DBL = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_RESULT_FIELDS = (
    ("resultId", _ID), ("raceId", _ID), ("driverId", _ID), ("constructorId", _ID),
    ("number", _INT), ("grid", _INT), ("position", _INT), ("positionText", _STR),
    ("positionOrder", _INT), ("points", _DBL), ("laps", _INT), ("time", _STR),
    ("milliseconds", _INT), ("fastestLap", _INT), ("rank", _INT),
    ("fastestLaptime", _STR), ("fastestLapSpeed", _STR), ("statusId", _INT),
)

# Declared column names and types of the nine raw feeds, in file order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "circuits": _schema(
        ("circuitId", _ID), ("circuitRef", _STR), ("name", _STR), ("location", _STR),
        ("country", _STR), ("lat", _DBL), ("lng", _DBL), ("alt", _INT), ("url", _STR),
    ),
    "races": _schema(
        ("raceId", _ID), ("year", _INT), ("round", _INT), ("circuitId", _ID), ("name", _STR),
        ("date", _STR), ("time", _STR), ("url", _STR),
        ("fp1_date", _STR), ("fp1_time", _STR), ("fp2_date", _STR), ("fp2_time", _STR),
        ("fp3_date", _STR), ("fp3_time", _STR), ("quali_date", _STR), ("quali_time", _STR),
        ("sprint_date", _STR), ("sprint_time", _STR),
    ),
    "constructors": _schema(
        ("constructorId", _ID), ("constructorRef", _STR), ("name", _STR),
        ("nationality", _STR), ("url", _STR),
    ),
    "drivers": _schema(
        ("driverId", _ID), ("driverRef", _STR), ("number", _INT), ("code", _STR),
        ("forename", _STR), ("surname", _STR), ("dob", T.DateType()), ("nationality", _STR),
        ("url", _STR),
    ),
    "results": _schema(*_RESULT_FIELDS),
    "result_updates": _schema(*_RESULT_FIELDS),
    "pit_stops": _schema(
        ("raceId", _ID), ("driverId", _ID), ("stop", _STR), ("lap", _INT), ("time", _STR),
        ("duration", _STR), ("milliseconds", _INT),
    ),
    "lap_times": _schema(
        ("raceId", _ID), ("driverId", _ID), ("lap", _INT), ("position", _INT), ("time", _STR),
        ("milliseconds", _INT),
    ),
    "qualifying": _schema(
        ("qualifyId", _ID), ("raceId", _ID), ("driverId", _ID), ("constructorId", _ID),
        ("number", _INT), ("position", _INT), ("q1", _STR), ("q2", _STR), ("q3", _STR),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# The constructors feed declared as DDL text, the other way a schema can be given.
CONSTRUCTORS_DDL = "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"


# Stands for an empty field while a CSV file is read, so that a quoted empty text is not taken for one.
_MISSING = "\0missing\0"

# File formats that a feed may be delivered in.
FORMATS = ("parquet", "csv")


def raw_path(raw_dir: str, table: str, file_format: str = "parquet") -> str:
    return f"{raw_dir.rstrip('/')}/{table}.{file_format}"


def read_raw(spark: SparkSession, raw_dir: str, table: str, file_format: str = "parquet") -> DataFrame:
    """Read one raw feed table (``table.parquet`` or ``table.csv``) with its declared schema.

    In CSV feeds ``\\N`` is NULL in a number or date column and stays as written in a text column;
    an empty field is NULL and a quoted empty one is empty text.  Text with quotes, commas or line
    breaks is quoted, with quotes inside doubled; everything else stands as it is.
    """
    path = raw_path(raw_dir, table, file_format)
    if file_format == "csv":
        return read_csv(spark, path, RAW_SCHEMAS[table], enforceSchema="false", multiLine="true", escape='"',
                        nullValue=_MISSING)
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(path)


def found_columns(spark: SparkSession, raw_dir: str, table: str, file_format: str = "parquet") -> dict[str, str]:
    """Names and types of the columns that a feed's files carry.

    A CSV file has names only, compared without regard to case; its columns count as of the declared type.
    """
    path = raw_path(raw_dir, table, file_format)
    if file_format != "csv":
        return {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema.fields}
    declared = {f.name.lower(): f for f in RAW_SCHEMAS[table].fields}
    names = spark.read.option("header", "true").csv(path).columns
    return {declared[n.lower()].name if n.lower() in declared else n:
            declared[n.lower()].dataType.simpleString() if n.lower() in declared else "string" for n in names}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, **options: str) -> DataFrame:
    """Read a CSV feed with a header row against a declared schema.

    ``schema`` is a ``StructType`` or DDL text such as ``"a BIGINT, b STRING"``.
    Columns bind by position; the header row is skipped.  Parsing is permissive
    by default: a bad number or date becomes NULL.  Extra reader options pass
    through, for example ``enforceSchema="false"`` to check header names.
    """
    reader = spark.read.option("header", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.schema(schema).csv(path)
