"""Point-in-time behaviour histories.

A user's history is stored once, as an ordered array, and each sample takes
the prefix before it (``seq_len`` items), sliced before anything is exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickframe.functions.arrays import fit_post, fit_pre, tail
from clickframe.operators.ordering import running_total


def build_history(events: DataFrame, user: str, item: str, order: list[str], is_event) -> tuple[DataFrame, DataFrame]:
    """Per-user event arrays and, per row, how many events came strictly before it.

    ``is_event`` marks rows that enter the history. ``seq_len`` is the running
    number of events without the row itself; a heavy user is split over ranges.
    """
    ev = F.col(is_event) if isinstance(is_event, str) else is_event
    rows = events.withColumn("_ev", F.coalesce(ev.cast("long"), F.lit(0)))
    order_cols = [F.col(c).asc() for c in order]
    per_row = running_total(rows, [user], order_cols, "_ev", "seq_len").withColumn(
        "seq_len", F.col("seq_len") - F.col("_ev")).drop("_ev")
    hist = (rows.where(F.col("_ev") == 1)
            .groupBy(user).agg(F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(item).alias("_it"))))
                               .alias("_h"))
            .select(user, F.transform("_h", lambda x: x["_it"]).alias("full_item_seq")))
    return per_row, hist


def attach_prefix(samples: DataFrame, users: DataFrame, user: str = "user_index", seq_len: str = "seq_len",
                  history: str = "full_item_seq", name: str = "_p") -> DataFrame:
    """Add ``name`` = the first min(seq_len, n) items of the user's history ([] for an unknown user)."""
    u = users.select(F.col(user).alias("_u"), F.col(history).alias("_full"))
    joined = samples.join(u, samples[user] == u["_u"], "left").drop("_u")
    full = F.coalesce(F.col("_full"), F.array().cast("array<bigint>"))
    n = F.greatest(F.least(F.col(seq_len), F.size(full)), F.lit(0)).cast("int")
    return joined.withColumn(name, F.slice(full, 1, n)).drop("_full")


def asof_window(prefix: Column, max_len: int = 50) -> tuple[Column, Column, Column]:
    """(hist_pre, mask_pre, hist_post) from a prefix: tail left-padded, mask id > 0, head right-padded."""
    zero = F.lit(0).cast("long")
    pre = fit_pre(prefix, max_len, zero)
    mask = F.transform(pre, lambda x: F.when(x > 0, 1).otherwise(0))
    post = fit_post(prefix, max_len, zero)
    return pre, mask, post


def drop_padding(prefix: Column) -> Column:
    return F.filter(prefix, lambda x: x != 0)


def recent_window(items: Column, n: int = 16) -> tuple[Column, Column]:
    """The last min(n, len) items in order and each one's distance from the end.

    ``items`` is read several times, so it should be a column that is already computed.
    """
    kept = F.least(F.size(items), F.lit(n))
    return tail(items, n), F.when(kept > 0, F.sequence(kept - 1, F.lit(0))).otherwise(F.array().cast("array<int>"))


def time_mask(ids: Column, ages: Column, window: Column) -> Column:
    """Hide actions younger than ``window`` (ages in ms): their ids become 0.

    A history that would be all padding keeps its last slot.
    """
    masked = F.zip_with(ids, ages, lambda i, a: F.when(a.isNotNull() & (a < window), F.lit(0).cast("long")).otherwise(i))
    all_pad = F.size(F.filter(masked, lambda x: x != 0)) == 0
    keep_last = F.when(F.size(ids) > 0, F.concat(F.slice(masked, 1, F.greatest(F.size(ids) - 1, F.lit(0))),
                                                 F.array(F.element_at(ids, -1))))
    return F.when(all_pad & (F.size(ids) > 0), keep_last).otherwise(masked)
