"""Readers for the workload's tables.

Every table has a declared schema, so a job never depends on inference and a
drifting file fails loudly instead of silently changing types.  Tables are
read from ``<base_dir>/<name>.parquet`` (a file or a folder of files), from the
session catalog, or over JDBC.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D, TS, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType(), T.BinaryType()


def table_schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    """Nullable columns from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "tag_rules": table_schema(("tag_id", I), ("tag_name", S), ("rule", S), ("result", S),
                         ("begin_time", S), ("end_time", S), ("remark", S)),
    "screen_rules": table_schema(("rule_id", I), ("rule", S), ("remark", S)),
    "browse_log": table_schema(("account_id", S), ("dt", S), ("bro", S), ("market", S), ("even", S),
                          ("type", S), ("cp", S), ("rate", I), ("page_url", S), ("ingest_ts", TS)),
    "shop_log": table_schema(("account_id", S), ("dt", S), ("order_no", S), ("prod_id", S), ("qty", I),
                        ("amount", D), ("status", S), ("ingest_ts", TS)),
    "pay_log": table_schema(("account_id", S), ("dt", S), ("pay_no", S), ("amount", D), ("channel", S),
                       ("ingest_ts", TS)),
    "account_profiles": table_schema(("account_id", S), ("age", I), ("sex", S), ("account_type", I),
                                ("city", S), ("occu", S), ("jiguan", S), ("province", S),
                                ("nation", S), ("load_ts", TS)),
    "profile_docs": table_schema(("doc_id", S), ("source", S)),
    "cell_snapshot": table_schema(("row_key", S), ("family", S), ("qualifier", S), ("value", B),
                             ("cell_ts", TS)),
    "holdings": table_schema(("account_id", S), ("share", S), ("rate", S)),
    "quotes": table_schema(("account_id", S), ("hq", S)),
    "asset_balances": table_schema(("account_id", S), ("assets", S)),
    "score_sheet": table_schema(("student_no", L), ("grade", I), ("clas", I), ("math", I), ("exam_dt", S)),
}

# The activity logs a tag rule may name, with the behaviour each one records.
ACTIVITY_TABLES: dict[str, str] = {"browse_log": "browse", "shop_log": "shop", "pay_log": "pay"}

# The nine profile attributes published as documents, in table order.
PROFILE_ATTRIBUTES = ["account_id", "age", "sex", "account_type", "city", "occu", "jiguan",
                      "province", "nation"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table of the workload with its declared schema (or as stored if undeclared)."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def file_signature(df: DataFrame) -> str | None:
    """A text that changes when the files behind ``df`` do; null when it does not read files.

    Only file names, sizes and times are read.
    """
    try:
        files = df.select(F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file"))
    except AnalysisException:
        return None
    row = files.distinct().agg(F.count(F.lit(1)).alias("n"), F.bit_xor("file").alias("x")).first()
    return f"{row['n']}:{row['x']}"


def table_scan(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a catalog table by qualified name, or by name in ``database``."""
    return spark.table(f"{database}.{name}" if database else name)


def jdbc_scan(spark: SparkSession, url: str, query: str, user: str | None = None,
              password: str | None = None, driver: str | None = None,
              **options: str) -> DataFrame:
    """Read a subquery over JDBC; filters applied afterwards are pushed to the database."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            reader = reader.option(key, value)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


class TableSet:
    """Named tables of one workload, read lazily from a folder.

    Rules name their tables (``browse_log``, ``holdings`` ...), so the jobs
    look tables up here by name; ``overrides`` lets a caller supply any table
    as a DataFrame instead (a catalog table, a JDBC read, a test frame).
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None,
                 overrides: dict[str, DataFrame] | None = None) -> None:
        self.spark = spark
        self.base_dir = base_dir
        self.overrides = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.base_dir is None:
            return table_scan(self.spark, name)
        return read_table(self.spark, self.base_dir, name)

    def __contains__(self, name: str) -> bool:
        return name in self.overrides or name in TABLE_SCHEMAS or self.base_dir is None
