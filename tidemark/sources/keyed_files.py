"""One file per reservoir: writing and reading folders of per-id CSV files.

The exporter's layout keeps the reservoir id in the file name (zero-padded
to at least seven digits) and the other columns in a CSV with a header.

Writing streams each Spark partition: rows are hash-partitioned by id and
sorted, so one task writes an id's rows in order without holding them in
memory. Spark turns rows into lines, and the task only puts them into files. Each file is written under a temporary name and renamed when done,
so a retried or speculative task replaces a file whole. ``pyarrow.fs``
resolves the folder URI, so local, HDFS and object-store folders work alike.

Reading first looks for each file's header among its lines, then takes every
record with its file's header and maps the fields by the header's names, so files
may order their columns differently. Text that holds a comma, a quote or a line end
is quoted. Empty, newline-only and header-only files give no rows. A reader that
names the reservoirs it wants opens their files only.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import materialize, ship_functions

ID_DIGITS = 7
#: Most columns that a file may have.
MOST_COLUMNS = 64


def id_file_name(fid: int) -> str:
    """``0000123.csv``; ids longer than seven digits keep all their digits."""
    return f"{int(fid):0{ID_DIGITS}d}.csv"


def folder_filesystem(folder: str):
    """The ``pyarrow.fs`` filesystem and root path of a folder URI or local path."""
    from pyarrow import fs
    filesystem, root = fs.FileSystem.from_uri(folder if "://" in folder else "file://" + os.path.abspath(folder))
    return filesystem, root


def _field(column: T.StructField) -> Column:
    """A value as CSV text: nothing for null and NaN; text with a comma, a quote or a line end is quoted."""
    value = F.col(column.name)
    if isinstance(column.dataType, T.FloatType | T.DoubleType):
        value = F.when(~F.isnan(value), value)
    text = value.cast("string")
    if isinstance(column.dataType, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(text.rlike('[,"\n\r]'), quoted).otherwise(text)
    return F.coalesce(text, F.lit(""))


def write_per_id_csv(df: DataFrame, folder: str, key: str, columns: list[str],
                     order: list[str]) -> None:
    """Write ``columns`` of each ``key`` value to ``folder/<padded key>.csv``."""
    ship_functions()
    filesystem, root = folder_filesystem(folder)
    filesystem.create_dir(root, recursive=True)
    header = ",".join(columns) + "\n"

    def write_partition(batches):
        current, handle, tmp = None, None, None

        def close():
            if handle is not None:
                handle.close()
                filesystem.move(tmp, f"{root}/{id_file_name(current)}")

        written = []
        for pdf in batches:
            for fid, group in pdf.groupby(key, sort=False):
                if fid != current:
                    close()
                    current = fid
                    tmp = f"{root}/.{id_file_name(fid)}.{uuid.uuid4().hex}.tmp"
                    handle = filesystem.open_output_stream(tmp)
                    handle.write(header.encode())
                    written.append(int(fid))
                handle.write("".join(group["line"]).encode())
        close()
        yield pd.DataFrame({key: pd.Series(written, dtype="int64")})

    laid_out = df.repartition(key).sortWithinPartitions(key, *order)
    line = F.concat(F.concat_ws(",", *(_field(df.schema[name]) for name in columns)), F.lit("\n"))
    laid_out.select(key, line.alias("line")).mapInPandas(write_partition, f"{key} long").write.format("noop").mode("overwrite").save()


def list_id_files(spark: SparkSession, folder: str, key: str = "fid") -> DataFrame:
    """``key``, ``path`` and ``length`` of every non-empty ``<id>.csv`` in ``folder``.

    The binary-file source lists the files; with only path and length
    selected, no file content is read. Spark's file sources skip zero-byte
    files, so those never appear here.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
             .select("path", "length"))
    ident = F.regexp_extract("path", r"/(\d+)\.csv$", 1)
    return (files.select(F.when(ident != "", ident).cast("long").alias(key), "path", "length")
            .filter(F.col(key).isNotNull()))


def read_per_id_csv(spark: SparkSession, folder: str, key: str, schema, ids: Iterable[int] | None = None) -> DataFrame:
    """Read a folder of ``<id>.csv`` files into rows with ``key`` from the name.

    ``schema`` lists the key and the columns wanted; values are bound by the
    header's names and cast to the schema's types. Missing fields are null.
    With ``ids``, only the files of these are opened; ids without a file give no rows.
    """
    from pyarrow import fs

    paths = [folder]
    if ids is not None:
        filesystem, root = folder_filesystem(folder)
        names = [id_file_name(fid) for fid in ids]
        found = filesystem.get_file_info([f"{root}/{name}" for name in names]) if names else []
        paths = [f"{folder.rstrip('/')}/{name}" for name, info in zip(names, found) if info.type == fs.FileType.File and info.size]
        if not paths:
            return spark.createDataFrame([], schema)
    wanted = [field for field in schema.fields if field.name != key]
    headers = _headers(spark, paths, [field.name for field in wanted])
    width = headers.agg(F.max("width")).first()[0]
    if not width:
        return spark.createDataFrame([], schema)
    columns = [f"_c{at}" for at in range(width)]
    records = (spark.read.schema(", ".join(f"{name} string" for name in columns))
               .options(pathGlobFilter="*.csv", multiLine=True, quote='"', escape='"').csv(paths)
               .select(F.array(*columns).alias("values"), F.col("_metadata.file_path").alias("path"),
                       F.col("_metadata.file_name").alias("file")))
    # Spark lists all files in one place anyway, and this is one short row for each.
    named = records.join(F.broadcast(headers.drop("width")), on="path")
    found = [F.get("values", F.col("places")[at]) for at in range(len(wanted))]
    is_header = F.lit(False)
    for value, field in zip(found, wanted):
        is_header |= F.coalesce(value == field.name, F.lit(False))
    return named.filter(~is_header).select(
        F.regexp_extract("file", r"^(\d+)\.csv$", 1).cast(schema[key].dataType).alias(key),
        *(F.when(value != "", value).cast(field.dataType).alias(field.name) for value, field in zip(found, wanted)))


def _headers(spark: SparkSession, paths: list[str], names: list[str]) -> DataFrame:
    """(path, width, places) of every file with a header: its number of columns, and where each of ``names`` stands.

    A header is the first line that names a wanted column.
    """
    lines = (spark.read.options(pathGlobFilter="*.csv").text(paths)
             .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("at")))
    schema = ", ".join(f"_c{at} string" for at in range(MOST_COLUMNS))
    fields = F.from_csv("value", F.lit(schema), {"quote": '"', "escape": '"'})
    some = F.lit(False)
    for name in names:
        some |= F.col("value").contains(name)
    parsed = lines.filter(some).withColumn("fields", fields).withColumn(
        "header", F.array(*(F.col(f"fields._c{at}") for at in range(MOST_COLUMNS))))
    first = (parsed.filter(F.arrays_overlap(F.array_compact("header"), F.array(*map(F.lit, names))))
             .groupBy("path").agg(F.min_by("header", F.struct("block", "at")).alias("header")))
    # Places count from 0; -1 where the file lacks the column.
    places = F.array(*(F.array_position("header", name).cast("int") - 1 for name in names))
    width = F.array_max(F.transform("header", lambda name, at: F.when(name.isNotNull(), at + 1)))
    return materialize(first.select("path", width.alias("width"), places.alias("places")))
