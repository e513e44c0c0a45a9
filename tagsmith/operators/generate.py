"""Large repeatable synthetic tables whose columns follow a real table's values.

Each generated cell is drawn independently from the non-null values of the
matching source column, repeats acting as weights.  The draw depends only on
seed, column and row id, so the output is the same for any partitioning.

The lookup is an alias table: each column has as many slots as distinct values,
all equally likely, and a slot holds one value or is shared by two.  A row hashes
to a slot and, by a second hash, to one of its values, so it meets one row of
the table however many values there are.  The table is computed once; when it
is small (checked) it is broadcast and generation needs no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.operators.running import running_totals
from tagsmith.operators.sizing import broadcast_if_small
from tagsmith.session import materialize


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value as text, cnt) over the non-null values of ``columns``."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in columns])).alias("_c")
    return (df.select(cells).select("_c.*").where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")))


def alias_slots(counts: DataFrame) -> DataFrame:
    """Slots of each column of ``counts`` (column_name, value, cnt).

    Columns: column_name, slot (from 0), value, own (how many of ``total`` equal
    parts of the slot are the value's), other (whose the rest is), n (slots of
    the column) and total (the sum of its counts).

    A value's parts are its count times n.  Values with fewer parts than a slot
    lack some; the others have some to give.  In a fixed order, the first giver
    with parts left fills up a slot, even beyond what it can spare; the next
    giver then makes up for that in the first one's own slot.  Who fills whom
    follows from running totals of what is lacking and given.
    """
    sizes = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"), F.sum("cnt").alias("total"))  # one row per column
    parts = (F.col("cnt").cast("decimal(18,0)") * F.col("n").cast("decimal(18,0)") - F.col("total")).cast("decimal(37,0)")
    items = (counts.join(F.broadcast(sizes), "column_name").withColumn("spare", parts)
             .withColumn("gives", (F.col("spare") > 0).cast("long")).withColumn("takes", (F.col("spare") <= 0).cast("long"))
             .withColumn("given", F.greatest("spare", F.lit(0))).withColumn("lacking", F.greatest(-F.col("spare"), F.lit(0))))
    run = running_totals(items, [F.col("column_name").asc(), F.col("value").asc()], ["gives", "takes", "given", "lacking"])
    giver = F.col("gives") == 1
    # Takers stand where their lack begins, givers where what they can spare ends.
    at = F.when(giver, F.col("before_given") + F.col("given")).otherwise(F.col("before_lacking"))
    marks = running_totals(run.select(F.col("place").alias("item"), "gives", "takes", at.alias("at")),
                           [F.col("at").asc(), F.col("gives").desc(), F.col("item").asc()], ["gives", "takes"]).select(
        "item", F.col("before_gives").alias("filler"), (F.col("before_takes") - 1).alias("last_taker"))
    givers = run.where(giver).select(F.col("before_gives").alias("giver_no"), F.col("value").alias("other"))
    takers = run.where(~giver).select(F.col("before_takes").alias("taker_no"), (F.col("before_lacking") + F.col("lacking")).alias("taken"))
    firsts = run.groupBy("column_name").agg(F.min("place").alias("first"))  # one row per column
    over = F.greatest(F.coalesce(F.col("taken") - F.col("before_given") - F.col("given"), F.lit(0)), F.lit(0))
    own = F.when(giver, F.col("total") - over).otherwise(F.col("total") + F.col("spare"))
    return (run.join(marks, F.col("place") == F.col("item"))
            .join(givers, F.col("giver_no") == F.when(giver, F.col("before_gives") + 1).otherwise(F.col("filler")), "left")
            .join(takers, giver & (F.col("taker_no") == F.col("last_taker")), "left")
            .join(F.broadcast(firsts), "column_name")
            .select("column_name", (F.col("place") - F.col("first")).alias("slot"), "value", own.cast("long").alias("own"), "other", "n", "total"))


def _lookup(counts: DataFrame) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """The alias table of ``counts``, and each column's number of slots and total count."""
    slots = materialize(alias_slots(counts))
    sizes = {r["column_name"]: (r["n"], r["total"]) for r in slots.where("slot = 0").collect()}  # one row per column
    return broadcast_if_small(slots.select("column_name", "slot", "value", "own", "other")), sizes


def _draw(rows: DataFrame, table: DataFrame, sizes: dict[str, tuple[int, int]], field: str, seed: int, keys: Sequence[str],
          out_type) -> DataFrame:
    """Add column ``field`` drawn for each row from the alias ``table`` (see module docstring)."""
    if field not in sizes:
        return rows.withColumn(field, F.lit(None).cast(out_type))
    n, total = sizes[field]

    def pick(purpose: str, size: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), F.lit(field), *[F.col(k) for k in keys]), F.lit(size))

    side = table.where(F.col("column_name") == field).select(
        F.col("slot").alias("_slot"), F.col("own").alias("_own"), F.col("value").alias("_val"), F.col("other").alias("_other"))
    value = F.when(pick("part", total) < F.col("_own"), F.col("_val")).otherwise(F.col("_other"))
    return (rows.withColumn("_slot", pick("slot", n)).join(side, "_slot")
            .withColumn(field, value.cast(out_type)).drop("_slot", "_own", "_val", "_other"))


def generate_like(spark: SparkSession, source: DataFrame, columns: Sequence[str], n: int, seed: int,
                  id_col: str = "account_id", num_partitions: int | None = None) -> DataFrame:
    """``n`` rows with ids 1..n and ``columns`` drawn from ``source``'s value distributions.

    Columns keep the source's types.  A column with no non-null value is all null.
    """
    table, sizes = _lookup(value_counts(source, columns))
    rows = spark.range(1, n + 1, numPartitions=num_partitions).withColumnRenamed("id", id_col)
    for c in columns:
        rows = _draw(rows, table, sizes, c, seed, [id_col], source.schema[c].dataType)
    return rows.select(F.col(id_col).cast("long").alias(id_col), *columns)


def csv_field(text: Column) -> Column:
    """A value as one comma-separated field: quoted, with quotes doubled, when it holds a comma, quote or line break."""
    needs = text.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))).otherwise(text)


def generate_wide_lines(spark: SparkSession, sources: Sequence[tuple[DataFrame, str]], start: int, end: int,
                        groups: int, seed: int, num_partitions: int | None = None) -> DataFrame:
    """Very wide repeatable rows as delimited text: ``(id, line)`` for ids ``start..end-1``.

    Each line is ``groups`` groups of ``id`` followed by one fresh draw of
    every source field, comma-separated.  A draw depends on (seed, field,
    group, id) only.  Rows are generated as one row per (id, group) inside the
    id's task and joined into a line per id; a line holds exactly ``groups``
    parts, so no group grows with the data.
    """
    counts = None
    for df, column in sources:
        part = value_counts(df, [column])
        counts = part if counts is None else counts.unionByName(part)
    table, sizes = _lookup(counts)
    cells = spark.range(start, end, numPartitions=num_partitions).select(
        "id", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("grp"))
    fields = [column for _, column in sources]
    for f in fields:
        cells = _draw(cells, table, sizes, f, seed, ["grp", "id"], "string")
    texts = [csv_field(F.col(f)) for f in fields]
    parts = cells.select("id", F.struct("grp", F.concat_ws(",", F.col("id").cast("string"), *texts).alias("text"))
                         .alias("part"))
    return parts.groupBy("id").agg(F.array_join(F.transform(F.array_sort(F.collect_list("part")),
                                                            lambda p: p["text"]), ",").alias("line"))
