"""File and catalog sinks."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsmith.operators.cells import CELL_KEY, sorted_cells
from tagsmith.operators.regions import cell_size, region_of, region_starts
from tagsmith.session import new_load_name

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    The write never replaces anything: it fails if ``path`` exists.  A
    partitioned write is clustered by its partition columns with the
    ``rebalance`` hint, so adaptive execution sizes the writers: few files per
    partition value, and a large value split over several tasks.  The table
    is read back with the written schema, so an empty result reads as empty.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_view(written: DataFrame, name: str, path: str) -> None:
    """Make the catalog view ``name`` show ``written``, which was read back from Parquet at ``path``.

    The view is replaced as a whole, so readers by name see one copy, the old or
    the new one.  Column types are those of ``written``.  Text that the table is
    partitioned by must not look like a number, as the catalog reads it as one.
    """
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a table name: {name!r}")
    files = bool(written.inputFiles())  # a partitioned write without rows leaves none
    columns = ", ".join(f"CAST({_quoted(f.name) if files else 'NULL'} AS {f.dataType.simpleString()}) AS {_quoted(f.name)}" for f in written.schema.fields)
    source = f" FROM parquet.{_quoted(path)}" if files else " WHERE false"
    written.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns}{source}")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def write_version(df: DataFrame, root: str, partition_by: Sequence[str] = (), view: str | None = None) -> DataFrame:
    """Add ``df`` as the newest version of the table at ``root`` and return it read back.

    A table that each run replaces is kept as versions under ``<root>/data``;
    once a version's data is written, one row naming it is appended to the
    manifest ``<root>/versions``.  Readers take the newest manifest entry
    (``read_latest``), so a half-written version is never current, an empty
    version is current like any other, earlier versions stay as history, and
    nothing is ever overwritten or deleted.  With ``view``, the catalog view of
    that name then shows the new version.
    """
    version = f"v{new_load_name()}"
    path = f"{root}/data/version={version}"
    written = write_snapshot(df, path, partition_by)
    entry = df.sparkSession.createDataFrame([(version, path)], "version string, path string")
    entry.coalesce(1).write.mode("append").parquet(f"{root}/versions")
    if view:
        publish_view(written, view, path)
    return written


def read_latest(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The newest version of the table at ``root`` (see ``write_version``).

    The manifest holds one row per version, so finding the newest is a small
    read; pass the table's ``schema`` to read an empty version.
    """
    newest = spark.read.parquet(f"{root}/versions").orderBy(F.col("version").desc()).first()
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(newest["path"])


def write_to_store(df: DataFrame, fmt: str, options: Mapping[str, str] | None = None,
                   mode: str = "append", target: str | None = None) -> None:
    """Hand ``df`` to a data source connector (a search index, a wide-column store ...).

    Upsert semantics are the connector's (for example an id-mapping option);
    the DataFrame should already hold one row per key.
    """
    writer = df.write.format(fmt).mode(mode)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(target) if target else writer.save()


# Formats that write files below a path, with what they need to give values back unchanged.
FILE_FORMATS: dict[str, dict[str, str]] = {
    "parquet": {}, "orc": {}, "json": {},
    "csv": {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true",
            "nullValue": "\\N"},
}


def deliver(df: DataFrame, fmt: str, target: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Replace what ``target`` holds by ``df`` through any data source format; returns the target read back.

    For file formats every delivery goes to a new folder below ``target``, and the
    newest one counts (``<target>/versions`` lists them), so no file of the
    target is ever removed.  Other formats get the rows in the mode
    ``overwrite``, which their connector carries out.  Columns that are no plain
    values travel as JSON text in ``csv``.
    """
    options, spark = dict(options or {}), df.sparkSession
    if fmt not in FILE_FORMATS:
        write_to_store(df, fmt, options, "overwrite", target)
        return spark.read.format(fmt).options(**options).load(target).select(*df.columns)
    options = FILE_FORMATS[fmt] | options
    nested = [f for f in df.schema.fields if fmt == "csv" and isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    flat = df.withColumns({f.name: F.to_json(f.name) for f in nested})
    version = new_load_name()
    write_to_store(flat, fmt, options, "errorifexists", f"{target}/data/version={version}")
    entry = spark.createDataFrame([(version, f"{target}/data/version={version}")], "version string, path string")
    entry.coalesce(1).write.mode("append").parquet(f"{target}/versions")
    stored = spark.read.format(fmt).options(**options).schema(flat.schema).load(f"{target}/data/version={version}")
    return stored.withColumns({f.name: F.from_json(f.name, f.dataType) for f in nested}).select(*df.columns)


def append_to_text_table(spark: SparkSession, df: DataFrame, table: str, location: str, ddl: str) -> None:
    """Create a comma-delimited text table if missing and append ``df`` by column position.

    Appending again appends the rows again, as a text table has no keys.
    """
    if not _IDENTIFIER.match(table):
        raise ValueError(f"not a table name: {table!r}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING csv "
              f"OPTIONS (sep ',', header 'false') LOCATION '{location}'")
    df.write.insertInto(table)


def write_bulk_records(records: DataFrame, path: str, batch_size: int, partitions: int) -> None:
    """Write bulk-index records as text: ``partitions`` writers, at most ``batch_size`` records per file."""
    (records.select("record").repartition(partitions).write.mode("errorifexists")
     .option("maxRecordsPerFile", batch_size).text(path))


def read_bulk_records(spark: SparkSession, path: str) -> DataFrame:
    """Bulk-index files back as (doc_id, record).

    Each file is read whole (a file holds at most one batch), split into lines
    and paired: action line, then document line.
    """
    files = spark.read.text(path, wholetext=True)
    lines = files.select(F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("i", "line"),
                         F.input_file_name().alias("_f"))
    pairs = (lines.groupBy("_f", F.floor(F.col("i") / 2).alias("_n"))
             .agg(F.max(F.when(F.col("i") % 2 == 0, F.col("line"))).alias("action"),
                  F.max(F.when(F.col("i") % 2 == 1, F.col("line"))).alias("doc")))
    return pairs.select(F.get_json_object("action", "$.index._id").alias("doc_id"),
                        F.concat_ws("\n", "action", "doc").alias("record"))


def write_sorted_cell_files(cells: DataFrame, path: str, compression: Mapping[str, str], num_partitions: int | None,
                            default_compression: str = "snappy", families: Sequence[str] | None = None) -> DataFrame:
    """Stage cells for a bulk load: one folder per family, key-sorted files with disjoint ranges.

    With None for ``num_partitions``, the cells are written as they come, so they
    must be sorted already (see ``sorted_cells``).  Each family is written with its own
    compression codec; ``families`` that are not given are looked up in the
    table (one small distinct scan).  Returns the staged cells read back.
    """
    spark = cells.sparkSession
    if families is None:
        # The set of column families is a property of the store's schema: a handful of names.
        families = [r["family"] for r in cells.select("family").distinct().collect()]
    for family in sorted(families):
        part = cells.where(F.col("family") == family)
        if num_partitions:
            part = sorted_cells(part, num_partitions)
        (part.select(*CELL_KEY, "value").write.mode("errorifexists")
         .option("compression", compression.get(family, default_compression))
         .parquet(f"{path}/family={family}"))
    if not families:
        return cells.limit(0).select(*CELL_KEY, "value")
    return spark.read.parquet(*[f"{path}/family={f}" for f in sorted(families)]).select(*CELL_KEY, "value")


#: Most files that a bulk load takes for one region and family.
MOST_REGION_FILES = 32


def write_region_files(cells: DataFrame, path: str, starts: Sequence[str], file_bytes: int = 1 << 30) -> DataFrame:
    """Stage cells for a bulk load into the regions that begin at ``starts`` (and at the lowest key).

    Files go to ``<path>/region=<n>/family=<name>``, sorted by row key, family and
    qualifier.  A region is written by as many tasks as it has ``file_bytes`` of
    cells, 32 at most, each holding a key range of its own; so no file crosses a
    region's bounds.  Returns the staged cells, with ``region``, read back.
    """
    sized = cells.select(*CELL_KEY, "value", region_of(F.col("row_key"), starts).alias("region"))
    total = sized.groupBy("region").agg(F.sum(cell_size()).alias("bytes")).agg(F.max("bytes")).first()[0] or 0
    files = min(MOST_REGION_FILES, max(1, -(-total // file_bytes)))
    every = list(starts)
    if files > 1:
        # Cuts within each region; rows of very different size can bring more than a region may have.
        within: dict[int, list[str]] = {}
        for key in region_starts(cells, (len(starts) + 1) * files):
            if key not in starts:
                within.setdefault(sum(s.encode() < key.encode() for s in starts), []).append(key)
        every += [key for cuts in within.values() for key in cuts[::-(-len(cuts) // (files - 1))]]
        every.sort(key=str.encode)
    placed = sized.withColumn("_file", region_of(F.col("row_key"), every, 0)).repartitionById(len(every) + 1, F.col("_file"))
    (placed.drop("_file").sortWithinPartitions("region", "family", "row_key", "qualifier")
     .write.mode("errorifexists").partitionBy("region", "family").parquet(path))
    schema = T.StructType([*cells.select(*CELL_KEY, "value").schema.fields, T.StructField("region", T.IntegerType())])
    return cells.sparkSession.read.schema(schema).parquet(path).select(*CELL_KEY, "value", "region")
