"""Running totals per key in checkpointed streaming state."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from flightstats.sources.versions import latest_version_path, next_version_path, numbered_children

DAYS_PER_YEAR = 366
PARTS = 64  # states that the totals of one key are spread over
SHARES = 16  # states that the keys of one source are dealt to


def _update_totals(keys: Sequence[str], sums: Sequence[str], maxes: Sequence[str]):
    """The per-key state function: add the batch's sums, keep the maxima, count updates."""

    def update(key, batches, state):
        if state.exists:
            saved = list(state.get)
            totals, highs, seq = saved[:len(sums)], saved[len(sums):-1], saved[-1]
        else:
            totals, highs, seq = [0] * len(sums), [None] * len(maxes), 0
        for pdf in batches:
            for i, c in enumerate(sums):
                totals[i] += int(pdf[c].sum())
            for j, c in enumerate(maxes):
                high = pdf[c].max()
                if pd.notna(high) and (highs[j] is None or high > highs[j]):
                    highs[j] = int(high)
        seq += 1
        state.update((*totals, *highs, seq))
        row = {**dict(zip(keys, key)), **dict(zip(sums, totals)), **dict(zip(maxes, highs)), "seq": seq}
        yield pd.DataFrame([row])

    return update


def running_totals(stream: DataFrame, keys: Sequence[str], sums: Sequence[str] = (),
                   maxes: Sequence[str] = ()) -> DataFrame:
    """Per key, running sums of integer columns and maxima of long columns.

    A key's rows go to one of ``PARTS`` states by the input task they come
    from (column ``part``), so a busy key does not meet in one task.  Every
    micro-batch emits one row per key and part it touched, with the new
    totals and an update number ``seq``; ``latest_totals`` adds the parts up.
    The state survives restarts in the query checkpoint.  The output is
    append-only, so it goes to a file sink.
    """
    keys, sums, maxes = [*keys, "part"], list(sums), list(maxes)
    stream = stream.withColumn("part", F.spark_partition_id() % PARTS)
    fields = {f.name: f for f in stream.schema.fields}
    out = StructType([fields[k] for k in keys])
    for c in sums:
        out = out.add(c, "long")
    for c in maxes:
        out = out.add(c, "long")
    out = out.add("seq", "long")
    state = StructType()
    for i, _ in enumerate(sums):
        state = state.add(f"s{i}", "long")
    for j, _ in enumerate(maxes):
        state = state.add(f"m{j}", "long")
    state = state.add("seq", "long")
    narrow = stream.select(*keys, *[F.col(c).cast("long") for c in sums], *[F.col(c).cast("long") for c in maxes])
    return stamped(narrow.groupBy(*keys).applyInPandasWithState(
        _update_totals(keys, sums, maxes), out, state, "append", GroupStateTimeout.NoTimeout
    ))


def latest_totals(changes: DataFrame, keys: Sequence[str], maxes: Sequence[str] = ()) -> DataFrame:
    """Current totals from a change table.

    Of each key's parts the row with the highest update number counts; the
    parts are added up, or for the columns in ``maxes`` the highest is taken.
    """
    keys = list(keys)
    parts = [c for c in changes.columns if c == "part"]
    values = [c for c in changes.columns if c not in (*keys, *parts, "seq", "batch_time", "written_on")]
    best = changes.groupBy(*keys, *parts).agg(F.max(F.struct("seq", *values)).alias("_v"))
    return best.groupBy(*keys).agg(*[(F.max if c in maxes else F.sum)(f"_v.{c}").alias(c) for c in values])


def stamped(changes: DataFrame) -> DataFrame:
    """Add when the micro-batch of each change ran (``batch_time``) and its UTC day (``written_on``).

    The change table is stored by day, so that a reader of a snapshot skips
    the days before it.
    """
    now = F.current_timestamp()
    return changes.withColumn("batch_time", now).withColumn("written_on", F.to_date(now))


def write_snapshot(changes: DataFrame, keys: Sequence[str], path: str) -> str | None:
    """Store the totals of all days but the last of a change table, as the next version at ``path``.

    Only the newest change of each key's parts is kept.  Returns the folder
    written, or None if there is no earlier day.
    """
    last = changes.agg(F.max("written_on")).first()[0]
    earlier = changes.where(F.col("written_on") < F.lit(last))
    if last is None or earlier.isEmpty():
        return None
    keys = [*keys, *(c for c in changes.columns if c == "part")]
    rest = [c for c in changes.columns if c not in (*keys, "seq")]
    newest = earlier.groupBy(*keys).agg(F.max(F.struct("seq", *rest)).alias("v")).select(*keys, "v.*")
    target = next_version_path(changes.sparkSession, path)
    newest.withColumn("valid_from", F.lit(last)).select(*changes.columns, "valid_from").write.parquet(target)
    return target


def since_snapshot(changes: DataFrame, path: str) -> DataFrame:
    """The newest snapshot at ``path`` with the changes of the days since; reads no earlier ones."""
    spark = changes.sparkSession
    if not numbered_children(spark, path):
        return changes
    snapshot = spark.read.parquet(latest_version_path(spark, path))
    start = snapshot.agg(F.max("valid_from")).first()[0]
    return changes.where(F.col("written_on") >= F.lit(start)).unionByName(snapshot.drop("valid_from"))


def _update_daily_totals(keys: Sequence[str], date_col: str, sums: Sequence[str]):
    """The per (key, year) state function: day-of-year arrays of running sums."""

    def update(key, batches, state):
        if state.exists:
            saved = state.get
            totals = [np.asarray(saved[i], dtype=np.int64) for i in range(len(sums))]
            seq = saved[len(sums)]
        else:
            totals, seq = [np.zeros(DAYS_PER_YEAR, dtype=np.int64) for _ in sums], 0
        touched = np.zeros(DAYS_PER_YEAR, dtype=bool)
        for pdf in batches:
            days = pdf["_day"].to_numpy(dtype=np.int64) - 1
            touched[days] = True
            for i, c in enumerate(sums):
                totals[i] += np.bincount(days, weights=pdf[c].to_numpy(dtype=np.int64),
                                         minlength=DAYS_PER_YEAR).astype(np.int64)
        seq += 1
        state.update((*[t.tolist() for t in totals], seq))
        year_start = key[len(keys)]
        days = np.flatnonzero(touched)
        out = {k: [v] * len(days) for k, v in zip(keys, key[:len(keys)])}
        out[date_col] = [year_start + dt.timedelta(days=int(d)) for d in days]
        for i, c in enumerate(sums):
            out[c] = totals[i][days]
        out["seq"] = np.full(len(days), seq, dtype=np.int64)
        yield pd.DataFrame(out)

    return update


def running_daily_totals(stream: DataFrame, keys: Sequence[str], date_col: str,
                         sums: Sequence[str]) -> DataFrame:
    """Per key and day, running sums of integer columns.

    State is kept per (key, year) as day-of-year arrays, so one state
    update covers a whole year of days: far fewer Python group calls than
    one per day, and each state is a fixed size.  A micro-batch's rows of a
    group are summed with vectorised counting, however many there are.
    Every micro-batch emits one row per (key, day) it touched, with the new
    totals and an update number ``seq``.
    """
    keys, sums = list(keys), list(sums)
    fields = {f.name: f for f in stream.schema.fields}
    out = StructType([fields[k] for k in keys]).add(date_col, "date")
    for c in sums:
        out = out.add(c, "long")
    out = out.add("seq", "long")
    state = StructType()
    for i, _ in enumerate(sums):
        state = state.add(f"s{i}", ArrayType(LongType()))
    state = state.add("seq", "long")
    narrow = stream.select(
        *keys, F.trunc(date_col, "year").alias("_year"), F.dayofyear(date_col).alias("_day"),
        *[F.col(c).cast("long") for c in sums],
    )
    return stamped(narrow.groupBy(*keys, "_year").applyInPandasWithState(
        _update_daily_totals(keys, date_col, sums), out, state, "append", GroupStateTimeout.NoTimeout
    ))


def join_runs(runs: Iterable[tuple], gap: int) -> list[tuple]:
    """Join ``key, day, started, ended, count, max`` runs of one key and day that are at most ``gap`` apart."""
    joined: list[tuple] = []
    for key, day, started, ended, count, high in sorted(runs):
        if joined and joined[-1][:2] == (key, day) and started - joined[-1][3] <= gap:
            _, _, first, last, before, top = joined.pop()
            started, ended, count, high = first, max(last, ended), before + count, max(top, high)
        joined.append((key, day, started, ended, count, high))
    return joined


def running_runs(stream: DataFrame, key: str, source: str, day: str, at: str, value: str, gap: int) -> DataFrame:
    """Per key, source and day, the runs of events that are at most ``gap`` apart, whatever order they arrive in.

    State holds one entry per run.  The keys of a source share ``SHARES``
    states, because a call of the state function costs as much as hundreds of
    events.  Every micro-batch emits all current runs of the keys it touched
    (``started, ended, departures, max_delay``) with an update number ``seq``;
    only the highest of a key and source counts.
    """
    fields = {f.name: f for f in stream.schema.fields}
    out = StructType([fields[key], fields[source]])
    state = StructType().add("keys", ArrayType(StringType())).add("runs_of_key", ArrayType(LongType()))
    for name in (day, "started", "ended", "departures"):
        out = out.add(name, "long")
        state = state.add(name, ArrayType(LongType()))
    out = out.add("max_delay", "double").add("seq", "long")
    state = state.add("max_delay", ArrayType(DoubleType())).add("seq", "long")

    def update(share, batches, held):
        names, sizes, *columns, seq = held.get if held.exists else ([[]] * 7 + [0])
        runs = list(zip([name for name, size in zip(names, sizes) for _ in range(size)], *columns))
        touched = set()
        for pdf in batches:
            names, times = pdf[key].tolist(), pdf[at].tolist()
            touched.update(names)
            runs = join_runs([*runs, *zip(names, pdf[day].tolist(), times, times, [1] * len(times), pdf[value].tolist())], gap)
        owners, *columns = (list(c) for c in zip(*runs))
        sizes = Counter(owners)
        held.update((list(sizes), list(sizes.values()), *columns, seq + 1))
        yield pd.DataFrame([(run[0], share[0], *run[1:], seq + 1) for run in runs if run[0] in touched], columns=out.names)

    shared = stream.select(key, source, day, at, value, F.pmod(F.xxhash64(key), F.lit(SHARES)).alias("share"))
    return stamped(shared.groupBy(source, "share").applyInPandasWithState(
        update, out, state, "append", GroupStateTimeout.NoTimeout))
