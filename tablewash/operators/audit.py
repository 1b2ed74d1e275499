"""Step-by-step cleaning with a measured audit log.

A :class:`CleaningRun` applies steps in order and records, per step, the rows
it changed (for updates) or removed (for deletions). Counts come from
``DataFrame.observe`` metrics gathered while the data is written or
checkpointed anyway, so logging costs no extra pass over the data.

An observed node must sit on a single path of the plan: a step that reads its
input twice (a self-join or a lookup built from the same table) first cuts
lineage with a reliable checkpoint, which also fires the metrics of the steps
before it and keeps the plan from growing with every lookup.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.session import cut_lineage, run_dir

AUDIT_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("cleaning_date", T.DateType(), True),
    T.StructField("operation", T.StringType(), True),
    T.StructField("affected_rows", T.LongType(), True),
    T.StructField("notes", T.StringType(), True),
])


@dataclass
class _Entry:
    operation: str
    notes: str
    kind: str                     # "update", "delete", "rows" or "fixed"
    obs: Observation | None = None
    prev: "_Entry | None" = None  # the entry whose row count precedes a deletion
    value: int | None = None
    metric: str = "changed"


@dataclass
class CleaningRun:
    """Applies cleaning steps to a DataFrame and logs their effect.

    Each update adds a per-row "changed" flag right after it runs. Flags are
    counted together by one observation placed just before the next deletion,
    lineage cut or the end of the run (:meth:`finish`), so a run of row-local
    steps fuses into one generated-code stage instead of being split by a
    metrics node per step. Deleted rows never reach a later count, and updates
    before a deletion are counted before it, so every count is what the step
    would report if run on its own.
    """

    df: DataFrame
    run_date: _dt.date = field(default_factory=_dt.date.today)
    entries: list[_Entry] = field(default_factory=list)
    _last_rows: _Entry | None = None
    _seq: int = 0
    _pending: list[tuple[_Entry, str | None]] = field(default_factory=list)

    def __post_init__(self):
        self._observe_rows("load", "rows staged", log=False)

    def _name(self) -> str:
        self._seq += 1
        return f"audit_{id(self)}_{self._seq}"

    def _observe_rows(self, operation: str, notes: str, log: bool = True) -> _Entry:
        obs = Observation(self._name())
        self.df = self.df.observe(obs, F.count(F.lit(1)).alias("rows"))
        entry = _Entry(operation, notes, "rows", obs)
        if log:
            self.entries.append(entry)
        self._last_rows = entry
        return entry

    def _flush(self) -> None:
        """Count all pending change flags (and the row count) in one observation."""
        if not self._pending:
            return
        obs = Observation(self._name())
        metrics = [F.count(F.lit(1)).alias("rows")]
        flags = []
        for i, (entry, flag) in enumerate(self._pending):
            entry.obs = obs
            if flag is not None:
                entry.metric = f"changed_{i}"
                metrics.append(F.count_if(F.col(flag)).alias(entry.metric))
                flags.append(flag)
        self.df = self.df.observe(obs, *metrics).drop(*flags)
        self._last_rows = _Entry("rows", "", "rows", obs)
        self._pending = []

    def finish(self) -> DataFrame:
        """Place the last observation; materialise the returned table before :meth:`log`."""
        self._flush()
        return self.df

    def cut(self) -> None:
        """Materialise the current table in the shared folder and restart its plan."""
        self._flush()
        self.df = cut_lineage(self.df)

    def _apply_flagged(self, df: DataFrame, fn: Callable[[DataFrame], DataFrame], cols: list[str],
                       flag: str) -> DataFrame:
        out = fn(df.withColumns({f"__pre_{c}": F.col(c) for c in cols}))
        changed = None
        for c in cols:
            new, old = F.col(c), F.col(f"__pre_{c}")
            e = ~new.eqNullSafe(old)
            if out.schema[c].dataType != out.schema[f"__pre_{c}"].dataType:
                # Text that only became the number it spells is unchanged.
                e = ~new.eqNullSafe(old.try_cast(out.schema[c].dataType)) | (new.isNull() & old.isNotNull())
            changed = e if changed is None else (changed | e)
        return out.withColumn(flag, changed).drop(*[f"__pre_{c}" for c in cols])

    def update(self, operation: str, fn: Callable[[DataFrame], DataFrame], cols: Iterable[str],
               notes: str = "", reads_twice: bool = False) -> "CleaningRun":
        """Apply ``fn`` and log the rows where any of ``cols`` changed (NULL-safe)."""
        if reads_twice:
            self.cut()
        flag = f"__chg_{self._name()}"
        self.df = self._apply_flagged(self.df, fn, list(cols), flag)
        entry = _Entry(operation, notes, "update")
        self.entries.append(entry)
        self._pending.append((entry, flag))
        return self

    def update_group(self, steps: list[tuple[str, Callable[[DataFrame], DataFrame], Iterable[str] | None, str]],
                     reads_twice: bool = True) -> "CleaningRun":
        """Apply several steps after one lineage cut and log each separately.

        ``steps`` are ``(operation, fn, cols, notes)``; ``cols=None`` marks a
        deletion, allowed once and only first. Steps run in order on the output
        of earlier ones, so a lookup sees the table as the previous step left
        it, and dependent lookups share one materialisation. A deletion's count
        is the rows before the group minus the rows after; updates follow it,
        so they are counted over the same surviving rows as one by one.
        """
        deletes = [i for i, st in enumerate(steps) if st[2] is None]
        if len(deletes) > 1 or (deletes and deletes[0] != 0):
            raise ValueError("a step group may start with one deletion and hold no other")
        if reads_twice:
            self.cut()
        self._flush()
        prev = self._last_rows
        for operation, fn, cols, notes in steps:
            if cols is None:
                self.df = fn(self.df)
                entry = _Entry(operation, notes, "delete", prev=prev)
                self.entries.append(entry)
                self._pending.append((entry, None))
            else:
                self.update(operation, fn, cols, notes)
        self._flush()
        return self

    def delete(self, operation: str, fn: Callable[[DataFrame], DataFrame], notes: str = "",
               reads_twice: bool = False) -> "CleaningRun":
        """Apply a row-removing ``fn`` and log how many rows it removed."""
        if reads_twice:
            self.cut()
        self._flush()
        prev = self._last_rows
        self.df = fn(self.df)
        entry = _Entry(operation, notes, "delete", prev=prev)
        self.entries.append(entry)
        self._pending.append((entry, None))
        self._flush()
        return self

    def note(self, operation: str, fn: Callable[[DataFrame], DataFrame], notes: str = "",
             affected: str = "rows") -> "CleaningRun":
        """Apply a schema change (rename, cast, drop) and log ``affected``: the
        table size for ``"rows"``, or 0 for ``"none"``. Pending counts are
        placed first, since a schema change may drop their flag columns."""
        self._flush()
        self.df = fn(self.df)
        if affected == "rows":
            entry = _Entry(operation, notes, "rows")
            self.entries.append(entry)
            self._pending.append((entry, None))
        else:
            self.entries.append(_Entry(operation, notes, "fixed", value=0))
        return self

    def log_value(self, operation: str, value: int, notes: str = "") -> None:
        """Append an entry whose count is already known, e.g. a report's size."""
        self.entries.append(_Entry(operation, notes, "fixed", value=int(value)))

    def _count(self, e: _Entry) -> int | None:
        if e.kind == "fixed":
            return e.value
        metrics = e.obs.get
        if e.kind == "update":
            return int(metrics[e.metric])
        if e.kind == "rows":
            return int(metrics["rows"])
        return int(e.prev.obs.get["rows"]) - int(metrics["rows"])

    def log(self, spark: SparkSession, start_id: int = 1) -> DataFrame:
        """The audit log as a small DataFrame; call after the table was materialised."""
        if self._pending:
            raise RuntimeError("call finish() and materialise its table before reading the log")
        rows = [(start_id + i, self.run_date, e.operation, self._count(e), e.notes)
                for i, e in enumerate(self.entries)]
        return spark.createDataFrame(rows, AUDIT_SCHEMA)


def append_log(log: DataFrame, path: str) -> None:
    """Append entries to the persistent, append-only audit table."""
    log.write.mode("append").parquet(path)


def next_log_id(spark: SparkSession, path: str) -> int:
    """The id the next entry of the audit table at ``path`` should take."""
    try:
        top = spark.read.parquet(path).agg(F.max("id").alias("m")).first()["m"]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return 1
        raise
    return 1 if top is None else int(top) + 1


def logged_result(run: CleaningRun, name: str) -> DataFrame:
    """Write the run's table, append its step counts to an audit table beside it,
    and continue from the written table."""
    spark = run.df.sparkSession
    out = run_dir(spark, name)
    run.finish().write.mode("errorifexists").parquet(f"{out}/data")
    append_log(run.log(spark), f"{out}/audit_log")
    return spark.read.parquet(f"{out}/data")
