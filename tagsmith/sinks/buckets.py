"""Keyed tables stored in hash buckets, of which a write replaces only those that change.

Rows go to buckets by a hash of one key column.  A write puts the new content of
each changed bucket into a folder of its own and then adds a manifest, which
names the current folder, the number of rows and a digest of every bucket.
Readers take the newest manifest, so a write that stops half-way is never seen,
and nothing is overwritten or deleted.

Columns can be *derived* from the stored ones (typed fields of a JSON text, for
example).  They are kept beside the row and computed again only when it changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsmith.functions.numbers import wide_sum
from tagsmith.session import materialize, shuffle_partitions
from tagsmith.sinks.files import read_latest, write_version

_MANIFEST = "bucket int, buckets int, path string, rows long, digest string, origin string"


class BucketedTable:
    """The table of ``columns`` (a schema) at ``root``, one row for each value of ``keys``.

    ``derive`` adds the ``derived`` columns to a frame of ``columns``.  Rows are
    dealt to ``buckets`` (by default the session's shuffle partitions) by the
    first key; the number is fixed by the first write.  ``keys`` are never null.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], columns: T.StructType,
                 derived: T.StructType | None = None, derive: Callable[[DataFrame], DataFrame] | None = None,
                 buckets: int | None = None) -> None:
        self.spark, self.root, self.keys, self.columns = spark, root.rstrip("/"), list(keys), columns
        self.derive, self.buckets = derive or (lambda rows: rows), buckets or shuffle_partitions(spark)
        self._manifest: dict[int, dict] | None = None
        self._stored = T.StructType([*columns.fields, *(derived.fields if derived else []), T.StructField("row_hash", T.LongType())])

    def manifest(self) -> dict[int, dict]:
        """What is current, by bucket; empty before the first write.  As many rows as buckets; read once."""
        if self._manifest is not None:
            return self._manifest
        try:
            rows = read_latest(self.spark, f"{self.root}/manifest", _MANIFEST).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        if rows:
            self.buckets = rows[0]["buckets"]
        self._manifest = {r["bucket"]: r.asDict() for r in rows}
        return self._manifest

    def origin(self) -> str | None:
        """What the last ``replace`` said about the source of its rows."""
        return next((b["origin"] for b in self.manifest().values()), None)

    def read(self) -> DataFrame:
        """The current rows, with derived columns."""
        return self._read(self.manifest()).drop("row_hash")

    def _read(self, manifest: dict[int, dict], buckets: Sequence[int] | None = None) -> DataFrame:
        paths = sorted(b["path"] for n, b in manifest.items() if b["rows"] and (buckets is None or n in buckets))
        if not paths:
            return self.spark.createDataFrame([], self._stored)
        return self.spark.read.schema(self._stored).parquet(*paths)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets)).cast("int").alias("bucket")

    def _keyed(self, rows: DataFrame) -> DataFrame:
        names = self.columns.names
        return rows.select(*names, F.xxhash64(*names).alias("row_hash"), self._bucket())

    def replace(self, rows: DataFrame, origin: str = "") -> list[int]:
        """Make the table hold exactly ``rows``; returns the buckets that were written.

        Buckets with the same number of rows and the same digest as before are
        left alone, and rows that were there before keep their derived columns.
        """
        manifest = self.manifest()
        keyed = self._keyed(rows)
        found = {r["bucket"]: r for r in _digests(keyed).collect()} if manifest else {}
        changed = [n for n in range(self.buckets) if not _same(found.get(n), manifest.get(n))]
        if changed or origin != next((b["origin"] for b in manifest.values()), None):
            new = keyed.where(F.col("bucket").isin(changed)) if len(changed) < self.buckets else keyed
            if manifest:
                before = self._read(manifest, changed)
                known = [*self.keys, "row_hash"]
                kept = before.join(new.select(known), known, "left_semi").select(*self._stored.names, self._bucket())
                new = self._derived(new.join(before.select(known), known, "left_anti")).unionByName(kept)
            else:
                new = self._derived(new)
            self._write(manifest, new, changed, origin)
        return changed

    def replace_merged(self, start: DataFrame, rows: DataFrame, origin: str = "") -> list[int]:
        """``replace`` by ``start`` and then ``upsert`` of ``rows``, with one join and one write for both."""
        kept = start.select(*self.columns.names).join(rows.select(*self.keys), self.keys, "left_anti")
        return self.replace(kept.unionByName(rows.select(*self.columns.names)), origin)

    def upsert(self, rows: DataFrame) -> list[int]:
        """Put ``rows``, one for each key, in place of those with the same keys; returns the buckets that were written.

        Only buckets that ``rows`` fall into are read, and only those where a row is new or differs are written.
        """
        manifest = self.manifest()
        load = materialize(self._keyed(rows))
        touched = [r["bucket"] for r in load.select("bucket").distinct().collect()]
        before = self._read(manifest, touched)
        differing = load.join(before.select(*self.keys, "row_hash"), [*self.keys, "row_hash"], "left_anti")
        changed = sorted(r["bucket"] for r in differing.select("bucket").distinct().collect())
        if changed:
            kept = self._read(manifest, changed).join(differing.select(*self.keys), self.keys, "left_anti")
            merged = kept.select(*self._stored.names, self._bucket()).unionByName(self._derived(differing))
            self._write(manifest, merged, changed, next((b["origin"] for b in manifest.values()), ""))
        return changed

    def _derived(self, keyed: DataFrame) -> DataFrame:
        return self.derive(keyed).select(*self._stored.names, "bucket")

    def _write(self, manifest: dict[int, dict], rows: DataFrame, changed: Sequence[int], origin: str) -> None:
        """Write the ``changed`` buckets from ``rows`` and make them current."""
        current = dict(manifest)
        if changed:
            stored = write_version(rows, f"{self.root}/rows", ("bucket",))
            folders = {f.rpartition("/")[0] for f in stored.inputFiles()}
            paths = {int(f.rpartition("=")[2]): f for f in folders}
            digests = {r["bucket"]: r for r in _digests(stored).collect()}
            for n in changed:
                d = digests.get(n)
                current[n] = {"bucket": n, "path": paths.get(n, ""), "rows": d["rows"] if d else 0, "digest": d["digest"] if d else ""}
        current = {n: b | {"origin": origin} for n, b in current.items()}
        entries = [(n, self.buckets, b["path"], b["rows"], b["digest"], origin) for n, b in sorted(current.items())]
        write_version(self.spark.createDataFrame(entries, _MANIFEST).coalesce(1), f"{self.root}/manifest")
        self._manifest = current


def _digests(keyed: DataFrame) -> DataFrame:
    """Rows and digest of each bucket; the digest is a sum, so neither order nor repeated rows cancel out."""
    return keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"), wide_sum(F.col("row_hash")).cast("string").alias("digest"))


def _same(found, known) -> bool:
    if not found or not known:
        return not found and bool(known) and not known["rows"]
    return found["rows"] == known["rows"] and found["digest"] == known["digest"]
