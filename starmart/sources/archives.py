"""Reading zipped CSV archives that are already in storage.

The CSV reader cannot open ZIP files.  Here a data source first lists what the
archives hold, from the directory at the end of each, and makes every CSV
member a partition of its own.  A task seeks to its member and reads it as a
stream, so neither an archive nor a member is ever held whole.  Members are
parsed by a real CSV reader, so quoted fields with separators, doubled quotes
and line breaks survive.  Text columns come back as strings and are cast to
the declared types by Spark.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from fnmatch import fnmatch

import pyarrow as pa
import pyarrow.csv as pacsv
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

#: Bytes per CSV parsing block, and so per batch handed to Spark.
BATCH_BLOCK_BYTES = 4 << 20
#: Bytes read from storage at once, and archives listed side by side.
READ_BYTES, LISTED_AT_ONCE = 1 << 20, 16
#: Bytes of the smallest archive that has a member.
LEAST_BYTES = 100


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass(frozen=True)
class Member(InputPartition):
    """One CSV file within an archive."""

    archive: str
    name: str


class ZippedCsvReader(DataSourceReader):
    def __init__(self, columns: list[str], options: dict[str, str]):
        self.columns, self.options = columns, options

    def members(self, archive: str) -> list[Member]:
        with zipfile.ZipFile(self.opened(archive)) as held:
            return [Member(archive, x.filename) for x in held.infolist()
                    if x.file_size and x.filename.lower().endswith(self.options["member_suffix"])]

    def opened(self, archive: str) -> io.BufferedReader:
        return io.BufferedReader(storage(self.options["path"])[0].open_input_file(archive), READ_BYTES)

    def partitions(self) -> list[Member]:
        held, root = storage(self.options["path"])
        found = held.get_file_info(root)
        files = held.get_file_info(fs.FileSelector(root, recursive=True)) if found.type == fs.FileType.Directory else [found]
        archives = [x.path for x in files if x.is_file and x.size >= LEAST_BYTES and fnmatch(x.base_name, self.options["archive_glob"])]
        with ThreadPoolExecutor(LISTED_AT_ONCE) as pool:
            return [member for members in pool.map(self.members, archives) for member in members]

    def read(self, member: Member | None) -> Iterator[pa.RecordBatch]:
        if member is None:  # what Spark asks for if there are no partitions
            return
        with zipfile.ZipFile(self.opened(member.archive)) as archive, archive.open(member.name) as text:
            blocks = pacsv.open_csv(
                text, read_options=pacsv.ReadOptions(encoding=self.options["encoding"], block_size=BATCH_BLOCK_BYTES),
                parse_options=pacsv.ParseOptions(delimiter=self.options["separator"], newlines_in_values=True),
                convert_options=pacsv.ConvertOptions(
                    column_types=dict.fromkeys(self.columns, pa.string()), include_columns=self.columns, null_values=[""],
                    strings_can_be_null=True, quoted_strings_can_be_null=False))
            yield from blocks


class ZippedCsv(DataSource):
    """CSV members of the ZIP archives at `path`, all columns as text."""

    @classmethod
    def name(cls) -> str:
        return "zipped_csv"

    def reader(self, schema: StructType) -> ZippedCsvReader:
        return ZippedCsvReader(schema.fieldNames(), dict(self.options))


def read_zipped_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = "iso-8859-1",
                    sep: str = ";", archive_glob: str = "*.zip", member_suffix: str = ".csv") -> DataFrame:
    """Read every CSV member of every ZIP archive under `path` as one table, one task for each member.

    `path` is a folder or an archive, in any storage that Arrow's file systems
    reach.  Each member must have a header naming the columns of `schema` (in
    any order; extra columns are ignored); members without a single byte are
    passed over.  Values are cast to the schema's types; a value that does not
    parse becomes NULL.
    """
    spark.dataSource.register(ZippedCsv)
    text = spark.read.format(ZippedCsv.name()).schema(StructType([StructField(x, StringType()) for x in schema.fieldNames()])).options(
        encoding=encoding, separator=sep, archive_glob=archive_glob, member_suffix=member_suffix).load(path)
    return text.select(*[
        (F.col(f.name) if isinstance(f.dataType, StringType) else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])
