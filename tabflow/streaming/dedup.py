"""De-duplication of the scoring-request stream, inside ``foreachBatch``.

``new_spaced_copies`` keeps a copy unless a kept copy of the same request_id was
received at the same time or up to ``spacing`` earlier, so a copy arriving later
than that after the kept one is kept again. It remembers earlier batches in its
own output, partitioned by batch id: a replayed batch replaces its partition and
never sees itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.session import share_package


def spaced(ids: np.ndarray, times: np.ndarray, kept: np.ndarray, spacing: int, last: tuple[int, int] | None) -> np.ndarray:
    """Which rows to keep, given rows in order of (id, time).

    ``kept`` marks rows that are kept already; ``last`` is the id and time of the
    last kept row before these. Only copies that follow another within ``spacing``
    are looked at one kept row at a time; all others are kept at once.
    """
    keep = np.ones(len(ids), dtype=bool)
    close = (ids[1:] == ids[:-1]) & (times[1:] - times[:-1] <= spacing)
    starts = np.flatnonzero(np.concatenate([[True], ~close]))
    ends = np.append(starts[1:], len(ids))
    follows_last = last is not None and ids[0] == last[0]
    for run in np.flatnonzero((ends - starts > 1) | ((starts == 0) & follows_last)).tolist():
        start, end = int(starts[run]), int(ends[run])
        keep[start:end] = False
        fixed = start + np.flatnonzero(kept[start:end])
        at = start
        if start == 0 and follows_last:
            at = int(np.searchsorted(times[:end], last[1] + spacing, side="right"))
            at = min(at, int(fixed[0])) if len(fixed) else at
        while at < end:
            keep[at] = True
            after = int(np.searchsorted(fixed, at, side="right"))
            jump = start + int(np.searchsorted(times[start:end], times[at] + spacing, side="right"))
            at = min(jump, int(fixed[after])) if after < len(fixed) else jump
    return keep


def _spaced_rows(spacing: int):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, times, kept = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("request_id", "micros", "kept"))
            keep = spaced(ids, times, kept, spacing, last)
            if keep.any():
                final = int(np.flatnonzero(keep)[-1])
                last = (int(ids[final]), int(times[final]))
            yield batch.filter(pa.array(keep & ~kept)).select(["request_id", "micros"])

    return choose


def new_spaced_copies(
    batch: DataFrame, batch_id: int, kept_before: DataFrame, spacing: timedelta = timedelta(hours=1)
) -> DataFrame:
    """The rows of a micro-batch to keep, all columns unchanged.

    Rows are taken in order of (received_at, body). ``kept_before`` holds the rows
    kept so far with their ``batch_id``. Each id's copies are first reduced to their
    distinct times; only ids and times are sorted and walked, in constant memory, so
    an id that holds much of the table never gathers its bodies in one place.
    """
    share_package(batch.sparkSession)
    micros = F.unix_micros("received_at").alias("micros")
    first = F.min(F.struct("body", "client", "sent_at")).alias("first")
    copies = batch.groupBy("request_id", "received_at").agg(first).select("request_id", "received_at", micros, "first")
    times = copies.select("request_id", "micros", F.lit(False).alias("kept"))
    before = kept_before.where(F.col("batch_id") < batch_id).select("request_id", micros, F.lit(True).alias("kept"))
    lined_up = times.unionByName(before).repartition("request_id").sortWithinPartitions("request_id", "micros", "kept")
    chosen = lined_up.mapInArrow(_spaced_rows(spacing // timedelta(microseconds=1)), "request_id long, micros long")
    return copies.join(chosen, ["request_id", "micros"]).select(
        "request_id", "first.client", "first.sent_at", "received_at", "first.body"
    )
