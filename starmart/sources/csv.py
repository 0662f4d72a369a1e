"""Readers and writers for the lake's CSV dialect.

The lake's files are `;`-separated, ISO-8859-1 encoded, with a header line;
fields that hold the separator or a quote are quoted and inner quotes are
doubled.  Declared schemas are checked against each file's header, so a
file with reordered columns fails instead of being read by position.

Schema inference costs an extra pass over the input and turns codes such as
`013` into the number 13; it is offered for small lookup files only.  The
feeds are read with declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAKE_ENCODING = "iso-8859-1"

# Options of the lake's dialect, for reading and writing.
LAKE_DIALECT = {
    "sep": ";",
    "header": True,
    "encoding": LAKE_ENCODING,
    "quote": '"',
    "escape": '"',
}

# Options added when reading: an empty unquoted field is NULL while a quoted
# empty field ("") stays empty text, so the null marker must differ from "".
READ_OPTIONS = {**LAKE_DIALECT, "nullValue": "\u0000"}

# Compare each file's header with the declared columns: with all of them, also when a query needs a few or none.
CHECKED_HEADER = {"enforceSchema": False, "columnPruning": False}

# Declared schema of the yearly trade files (positional in the lake, checked by name here).
TRADE_CSV_SCHEMA = (
    "CO_ANO int, CO_MES int, SH4 string, CO_PAIS string, SG_UF_MUN string, "
    "CO_MUN string, KG_LIQUIDO bigint, VL_FOB bigint"
)

# The sixteen columns of the goods list, all text.
PRODUCTS_CSV_COLUMNS = (
    "CO_SH6", "NO_SH6_POR", "NO_SH6_ESP", "NO_SH6_ING", "CO_SH4", "NO_SH4_POR", "NO_SH4_ESP", "NO_SH4_ING",
    "CO_SH2", "NO_SH2_POR", "NO_SH2_ESP", "NO_SH2_ING", "CO_NCM_SECROM", "NO_SEC_POR", "NO_SEC_ESP", "NO_SEC_ING",
)
PRODUCTS_CSV_SCHEMA = ", ".join(f"{c} string" for c in PRODUCTS_CSV_COLUMNS)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read lake CSV with column types inferred from the values."""
    return spark.read.options(**READ_OPTIONS, inferSchema=True).csv(path)


def read_csv_declared(spark: SparkSession, path: str, schema: str | StructType,
                      check_header: bool = True) -> DataFrame:
    """Read lake CSV with a declared schema.

    Codes keep their text (leading zeros included); an empty or unparsable
    field in a numeric column becomes NULL while the rest of the line is
    kept.  With `check_header`, every file's header must name the declared
    columns in order, or the read fails, also if it needs only some of them.
    """
    return (spark.read.schema(schema)
            .options(**READ_OPTIONS, **(CHECKED_HEADER if check_header else {}), mode="PERMISSIVE")
            .csv(path))


def read_csv_quoted(spark: SparkSession, path: str, schema: str | StructType = PRODUCTS_CSV_SCHEMA) -> DataFrame:
    """Read lake CSV whose quoted fields hold doubled quotes, separators or line breaks."""
    return (spark.read.schema(schema)
            .options(**READ_OPTIONS, **CHECKED_HEADER, multiLine=True, mode="PERMISSIVE")
            .csv(path))


def read_csv_directory(spark: SparkSession, folder: str, schema: str | StructType,
                       timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read every CSV file below a folder as one table; each file has its own header.

    Sub-folders are searched too, and their names are not read as columns.
    """
    return (spark.read.schema(schema)
            .options(**READ_OPTIONS, **CHECKED_HEADER, mode="PERMISSIVE",
                     timestampNTZFormat=timestamp_format, pathGlobFilter="*.csv", recursiveFileLookup=True)
            .csv(folder))


def write_lake_csv(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
                   partition_by: list[str] | None = None) -> None:
    """Write a table in the lake's CSV dialect (NULL as an empty field)."""
    writer = (df.write.mode("overwrite")
              .options(**LAKE_DIALECT, timestampNTZFormat=timestamp_format, emptyValue='""',
                       ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_result_csv(df: DataFrame, path: str) -> None:
    """Save a result as comma-separated UTF-8 text with one header line.

    A second export to the same place replaces the first.
    """
    (df.write.mode("overwrite")
     .options(header=True, sep=",", encoding="UTF-8", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
     .csv(path))


def read_result_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    return spark.read.schema(schema).options(header=True, sep=",", encoding="UTF-8", enforceSchema=False).csv(path)
