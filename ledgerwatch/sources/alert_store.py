"""The alert cell store: one row per stored cell version.

A stored alert is a row key with text cells in two families (``transaction``
and ``fraud``).  Cells are versioned by ``cell_ts``; the current view takes the
newest version of every (row_key, family, qualifier).  The store is
append-only: an upsert appends newer versions, so older ones stay readable.
Rewrites (compaction, key migration) produce a new version folder and switch a
small pointer file atomically, so readers see either the old or the new files.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ALL_REASONS, HIGH_VALUE, UNKNOWN
from ..functions.timestamps import parse_instant, parse_stored_time
from ..schema import ALERT_CELLS_SCHEMA, ALERT_COLUMNS, ALL_CELLS, COMMON_CELLS, HIGH_VALUE_CELLS

POINTER_FILE = "_manifest"

_LONG_FIELDS = ("batchId", "withdrawalCount", "cityCount", "failedPinAttempts")
_DOUBLE_FIELDS = ("amount", "totalAmount")
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^(NaN|-?Infinity)\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ALERT_CELLS_SCHEMA).parquet(path)


def distinct_versions(cells: DataFrame) -> DataFrame:
    """Exported copies removed: copies agree on (row_key, family, qualifier, cell_ts)."""
    return cells.dropDuplicates(["row_key", "family", "qualifier", "cell_ts"])


def current_cells(cells: DataFrame) -> DataFrame:
    """Newest version per (row_key, family, qualifier); copies of a version are identical."""
    newest = F.max(F.struct("cell_ts", "cell_value"))
    return (
        cells.groupBy("row_key", "family", "qualifier")
        .agg(newest.alias("_v"))
        .select("row_key", "family", "qualifier", F.col("_v.cell_value").alias("cell_value"), F.col("_v.cell_ts").alias("cell_ts"))
    )


def _long(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def _double(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def _cities(text: Column) -> Column:
    return F.when(text.isNotNull(), F.array_sort(F.split(text, ",", -1)))


def typed_alerts(cells: DataFrame) -> DataFrame:
    """One typed alert per row key, newest cell version winning per field.

    A single aggregate per row key: for each (family, qualifier) the value of
    the greatest cell_ts.  Numbers, batch ids and times that do not parse give
    null.
    """
    picks = []
    for family, qualifier in ALL_CELLS:
        match = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        picks.append(F.max(F.when(match, F.struct("cell_ts", "cell_value"))).alias(qualifier))
    wide = cells.groupBy("row_key").agg(*picks)
    text = {q: F.col(f"{q}.cell_value") for _, q in ALL_CELLS}
    typed = {}
    for name in ALERT_COLUMNS:
        if name == "rowKey":
            typed[name] = F.col("row_key")
        elif name == "alertTime":
            typed[name] = parse_stored_time(text["timestamp"])
        elif name == "detectedAt":
            typed[name] = parse_instant(text["detectedAt"])
        elif name in _LONG_FIELDS:
            typed[name] = _long(text[name])
        elif name in _DOUBLE_FIELDS:
            typed[name] = _double(text[name])
        elif name == "cities":
            typed[name] = _cities(text[name])
        else:
            typed[name] = text[name]
    return wide.select(*[typed[n].alias(n) for n in ALERT_COLUMNS])


def latest_alert_state(alerts: DataFrame) -> DataFrame:
    """Latest version of each alert identity (accountId, reason, timestamp, transactionId).

    The highest numeric batchId wins, ties broken by the greatest rowKey.  A
    max-by aggregate (not a ranking window) so versions combine map-side.
    """
    others = [c for c in ALERT_COLUMNS]
    order = F.struct(F.col("batchId"), F.col("rowKey"))
    ident = ["accountId", "reason", "timestamp", "transactionId"]
    best = F.max_by(F.struct(*others), order)
    return alerts.groupBy(*ident).agg(best.alias("_a")).select(*[F.col("_a." + c).alias(c) for c in ALERT_COLUMNS])


def alert_batch_counts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("reason", "batchId").agg(F.countDistinct("rowKey").alias("alerts"))


def alert_update_history(alerts: DataFrame) -> DataFrame:
    """Per windowed alert (accountId, reason, timestamp): how many versions, first and last batch, last count."""
    windowed = alerts.where(F.col("reason").isin("MULTIPLE_WITHDRAWALS", "MULTIPLE_CITIES", "REPEATED_FAILED_PIN"))
    measure = (
        F.when(F.col("reason") == "MULTIPLE_WITHDRAWALS", F.col("withdrawalCount"))
        .when(F.col("reason") == "MULTIPLE_CITIES", F.col("cityCount"))
        .otherwise(F.col("failedPinAttempts"))
    )
    return windowed.groupBy("accountId", "reason", "timestamp").agg(
        F.countDistinct("rowKey").alias("versions"),
        F.min("batchId").alias("firstBatchId"),
        F.max("batchId").alias("lastBatchId"),
        F.max_by(measure, F.struct("batchId", "rowKey")).alias("lastCount"),
    )


def stored_alert_problems(current: DataFrame) -> DataFrame:
    """Alerts missing required cells or holding values that do not parse.

    Input: the current cells.  One aggregate per row key gathers the fields
    needed to check it; the problems are then listed per row key.
    """
    wide = current.groupBy("row_key").agg(
        *[
            F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == q), F.col("cell_value"))).alias(f"{fam}:{q}")
            for fam, q in ALL_CELLS
        ]
    )

    def v(fam: str, q: str) -> Column:
        return F.col(f"`{fam}:{q}`")

    reason = v("fraud", "reason")
    checks: list[Column] = []
    for fam, q in COMMON_CELLS:
        checks.append(F.when(v(fam, q).isNull(), F.lit(f"missing:{fam}:{q}")))
    for fam, q in HIGH_VALUE_CELLS:
        checks.append(F.when((reason == HIGH_VALUE) & v(fam, q).isNull(), F.lit(f"missing:{fam}:{q}")))
    evidence = {
        "MULTIPLE_WITHDRAWALS": ("withdrawalCount", "totalAmount"),
        "MULTIPLE_CITIES": ("cityCount", "cities"),
        "REPEATED_FAILED_PIN": ("failedPinAttempts",),
    }
    for rsn, quals in evidence.items():
        for q in quals:
            checks.append(F.when((reason == rsn) & v("fraud", q).isNull(), F.lit(f"missing:fraud:{q}")))
    for fam, q in ALL_CELLS:
        if q in _LONG_FIELDS:
            bad = v(fam, q).isNotNull() & _long(v(fam, q)).isNull()
        elif q in _DOUBLE_FIELDS:
            bad = v(fam, q).isNotNull() & _double(v(fam, q)).isNull()
        elif q == "detectedAt":
            bad = v(fam, q).isNotNull() & parse_instant(v(fam, q)).isNull()
        else:
            continue
        checks.append(F.when(bad, F.lit(f"unparseable:{q}")))
    checks.append(F.when(v("transaction", "accountId") == UNKNOWN, F.lit("unknown_account")))
    checks.append(F.when(reason.isNotNull() & ~reason.isin(*ALL_REASONS), F.lit("unknown_reason")))
    city_list = v("fraud", "cities")
    n_cities = F.when(city_list.isNotNull(), F.size(F.split(city_list, ",", -1)))
    checks.append(
        F.when(
            city_list.isNotNull() & (_long(v("fraud", "cityCount")) != n_cities),
            F.lit("city_count"),
        )
    )
    problems = F.array_compact(F.array(*checks))
    return wide.select(F.col("row_key").alias("rowKey"), F.explode(F.array_distinct(problems)).alias("problem"))


def high_value_key_migration(current: DataFrame) -> DataFrame:
    """Old high-value keys (without the transaction id suffix) and their new keys.

    Columns: oldKey, newKey, cells (current cells to move).
    """
    per_key = current.groupBy("row_key").agg(
        F.max(F.when((F.col("family") == "fraud") & (F.col("qualifier") == "reason"), F.col("cell_value"))).alias("reason"),
        F.max(F.when((F.col("family") == "transaction") & (F.col("qualifier") == "transactionId"), F.col("cell_value"))).alias("txid"),
        F.count(F.lit(1)).alias("cells"),
    )
    return per_key.where(
        (F.col("reason") == HIGH_VALUE) & F.col("txid").isNotNull()
        & ~F.col("row_key").endswith(F.concat(F.lit("_"), F.col("txid")))
    ).select(
        F.col("row_key").alias("oldKey"),
        F.concat_ws("_", F.col("row_key"), F.col("txid")).alias("newKey"),
        "cells",
    )


def cells_from_encoded(encoded: DataFrame, cell_ts: _dt.datetime) -> DataFrame:
    """Encoded alert cells (rowKey, family, qualifier, value) as store rows at one write time."""
    if cell_ts.tzinfo is None:
        cell_ts = cell_ts.replace(tzinfo=_dt.timezone.utc)
    return encoded.select(
        F.col("rowKey").alias("row_key"),
        "family",
        "qualifier",
        F.col("value").alias("cell_value"),
        F.lit(cell_ts).cast("timestamp").alias("cell_ts"),
    )


def current_view(cells: DataFrame) -> DataFrame:
    """The store's current view as (rowKey, family, qualifier, value)."""
    return current_cells(cells).select(
        F.col("row_key").alias("rowKey"), "family", "qualifier", F.col("cell_value").alias("value")
    )


class CellStore:
    """A versioned cell store: data folders listed in a manifest.

    Manifests are immutable files ``<root>/_manifest-<n>``; the one with the
    greatest number is current and lists the folders that hold the store's
    cells, one per line (absolute paths, so an existing export can be adopted
    in place without copying).  ``append`` writes new cell versions to a fresh
    folder and publishes a manifest that adds it: an upsert by key in which
    older versions stay readable.  ``rewrite`` writes one new folder and
    publishes a manifest naming only it.  A manifest appears through a single
    rename of a finished file, so a reader or a crashed writer never leaves a
    half-written store; two writers racing for one number cannot both win.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last_read: int | None = None
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _manifests(self) -> list[tuple[int, str]]:
        if not self._fs.exists(self._path(self.root)):
            return []
        found = []
        for status in self._fs.listStatus(self._path(self.root)):
            name = status.getPath().getName()
            if name.startswith(POINTER_FILE + "-"):
                found.append((int(name[len(POINTER_FILE) + 1:]), name))
        return sorted(found)

    def folders(self) -> list[str]:
        return self._current()[1]

    def _current(self) -> tuple[int, list[str]]:
        """The current manifest's number (0 if there is none) and folders."""
        manifests = self._manifests()
        if not manifests:
            return 0, []
        stream = self._fs.open(self._path(f"{self.root}/{manifests[-1][1]}"))
        try:
            io = self.spark._jvm.java.io
            reader = io.BufferedReader(io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                if line.strip():
                    lines.append(line.strip())
                line = reader.readLine()
        finally:
            stream.close()
        return manifests[-1][0], lines

    def _switch_to(self, folders: list[str], after: int | None = None) -> None:
        """Publish the manifest that follows number ``after`` (by default the current one).

        Raises if another writer has published that manifest meanwhile.
        """
        number = (self._current()[0] if after is None else after) + 1
        tmp = self._path(f"{self.root}/.{POINTER_FILE}.{uuid.uuid4().hex}")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray("\n".join(folders).encode("utf-8")))
        finally:
            out.close()
        target = self._path(f"{self.root}/{POINTER_FILE}-{number:012d}")
        if self._fs.exists(target) or not self._fs.rename(tmp, target):
            self._fs.delete(tmp, False)
            raise OSError(f"another writer changed {self.root}; retry")

    def adopt(self, folder: str) -> None:
        """Start the store from an existing folder of cells, read in place."""
        self._fs.mkdirs(self._path(self.root))
        self._switch_to([folder])

    def read(self) -> DataFrame:
        self._last_read, folders = self._current()
        if not folders:
            return self.spark.createDataFrame([], ALERT_CELLS_SCHEMA)
        return self.spark.read.schema(ALERT_CELLS_SCHEMA).parquet(*folders)

    def _new_folder(self) -> str:
        return f"{self.root}/v-{uuid.uuid4().hex[:12]}"

    def _write(self, cells: DataFrame, folder: str, files: int | None) -> None:
        data = cells.select(*[f.name for f in ALERT_CELLS_SCHEMA.fields])
        if files:
            data = data.repartitionByRange(files, "row_key", "family", "qualifier", "cell_ts")
        data.sortWithinPartitions("row_key", "family", "qualifier", "cell_ts").write.mode("errorifexists").parquet(folder)

    def rewrite(self, cells: DataFrame, files: int | None = None) -> str:
        """Write ``cells`` as the store's only folder, sorted by key, then switch to it.

        Raises if the store has changed since ``read``, as the new cells would be lost.
        """
        folder = self._new_folder()
        self._write(cells, folder, files)
        self._switch_to([folder], after=self._last_read)
        return folder

    def append(self, cells: DataFrame) -> str:
        folder = self._new_folder()
        self._write(cells, folder, None)
        number, folders = self._current()
        self._switch_to([*folders, folder], after=number)
        return folder

    def file_count(self) -> int:
        total = 0
        for folder in self.folders():
            for status in self._fs.listStatus(self._path(folder)):
                if status.getPath().getName().endswith(".parquet"):
                    total += 1
        return total
