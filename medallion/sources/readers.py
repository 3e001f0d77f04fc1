"""Readers for bronze files: JSON, CSV, Avro and partitioned folders.

Every reader accepts a schema. With one, no inference pass runs, column
order follows the schema and malformed input lands in a corrupt-record
column instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

# Full class name of Spark's Avro source; the short name needs the module registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Timestamp text with all six fraction digits, so files round-trip losslessly.
MICROS_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def with_corrupt_column(schema: T.StructType, name: str) -> T.StructType:
    """The schema plus a text column for unreadable input, unless already present."""
    if name in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField(name, T.StringType(), True)])


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              multiline: bool = True, corrupt_column: str | None = None, recursive: bool = False) -> DataFrame:
    """Read bronze JSON.

    ``multiline=True`` reads each file as one document, either a JSON array
    of records or a single record; a file that does not parse becomes one
    row whose ``corrupt_column`` holds its text. ``multiline=False`` reads
    JSON Lines, one record per line. ``recursive`` reads files in every
    sub-folder without treating folder names as partition columns.
    """
    reader = spark.read.option("multiLine", multiline).option("mode", "PERMISSIVE")
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    reader = reader.option("timestampNTZFormat", MICROS_NTZ_FORMAT)
    if schema is not None:
        if corrupt_column:
            schema = with_corrupt_column(schema, corrupt_column)
        reader = reader.schema(schema)
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.json(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             corrupt_column: str | None = None, null_value: str = "<NULL>",
             multiline: bool = False, recursive: bool = False) -> DataFrame:
    """Read bronze CSV with a header line.

    With a schema, malformed lines (too few or too many fields, values that
    do not parse) are kept: their text goes to ``corrupt_column`` and the
    fields parse as far as they can. ``null_value`` marks NULL, so an empty
    quoted field stays ''. ``multiline`` allows quoted values that span lines.
    """
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("nullValue", null_value).option("multiLine", multiline)
              .option("recursiveFileLookup", recursive)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampNTZFormat", MICROS_NTZ_FORMAT))
    if schema is not None:
        if corrupt_column:
            schema = with_corrupt_column(schema, corrupt_column)
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.csv(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro container files; the schema comes from the files themselves."""
    return spark.read.format(AVRO_FORMAT).load(path)


def read_partitioned(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None,
                     where: Column | None = None, **options: str) -> DataFrame:
    """Read a directory-partitioned folder (``key=value`` sub-folders).

    ``where`` on partition columns prunes folders before any file is opened;
    ``schema`` should include the partition columns with their types.
    """
    reader = spark.read.format(fmt).option("basePath", path)
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.where(where) if where is not None else df
