"""Ranking and calibration metrics over prediction tables.

Every metric takes a table with key columns (for example model and task), a
label column ``y`` (positive when above 0.5) and a score column ``p``, and
returns one row per key. All are exact.

AUC collapses rows to one row per distinct score and takes the running number of
negatives over these. Ranges of scores follow the data, so neither a heavy group
nor scores that all lie close together end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickframe.operators.joins import join_on
from clickframe.operators.ordering import rank_within, running_total

EPS_CLIP = 1e-7
KNOWN_METRICS = ("logloss", "binary_crossentropy", "AUC", "gAUC", "avgAUC", "MRR", "NDCG")
GROUP_METRICS = ("gAUC", "avgAUC", "MRR", "NDCG")


def usable(df: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Rows with a label and a real score (null labels, null or NaN scores left out)."""
    return df.where(F.col(y).isNotNull() & F.col(p).isNotNull() & ~F.isnan(F.col(p)))


def clipped(p) -> Column:
    p = F.col(p) if isinstance(p, str) else p
    return F.least(F.greatest(p, F.lit(EPS_CLIP)), F.lit(1.0 - EPS_CLIP))


def row_logloss(y, p) -> Column:
    y = F.col(y) if isinstance(y, str) else y
    q = clipped(p)
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def logloss(df: DataFrame, keys: Sequence[str], y: str = "y", p: str = "p") -> DataFrame:
    """Mean binary cross-entropy with scores clipped to [1e-7, 1 - 1e-7]; also n."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(row_logloss(y, p)).alias("logloss"))


def auc_parts(df: DataFrame, keys: Sequence[str], y: str = "y", p: str = "p") -> DataFrame:
    """Per key: P, N and the pair count numerator (ties counted one half)."""
    keys = list(keys)
    pos = (F.col(y) > F.lit(0.5)).cast("long")
    d = (df.select(*keys, F.col(p).alias("_s"), pos.alias("_y"))
         .groupBy(*keys, "_s")
         .agg(F.sum("_y").alias("_pc"), F.sum(F.lit(1) - F.col("_y")).alias("_nc")))
    d = running_total(d, keys, [F.col("_s").asc()], "_nc", "_upto").withColumn("_below", F.col("_upto") - F.col("_nc"))
    return d.groupBy(*keys).agg(
        F.sum(F.col("_pc").cast("double") * (F.col("_below").cast("double") + F.lit(0.5) * F.col("_nc"))).alias("_num"),
        F.sum("_pc").alias("P"), F.sum("_nc").alias("N"))


def _auc_expr() -> Column:
    return F.when((F.col("P") > 0) & (F.col("N") > 0),
                  F.col("_num") / (F.col("P").cast("double") * F.col("N").cast("double")))


def auc(df: DataFrame, keys: Sequence[str], y: str = "y", p: str = "p") -> DataFrame:
    """Exact ROC AUC per key; null when a class is absent."""
    return auc_parts(df, keys, y, p).select(*keys, _auc_expr().alias("auc"))


def binned_auc(df: DataFrame, keys: Sequence[str], y: str = "y", p: str = "p", side: int = 32) -> DataFrame:
    """AUC per key from class counts in ``side`` ** 2 bins of about equally many rows: bounded work per key at any size.

    Bins follow the scores, however close together these lie. A row finds its bin by the coarse edges, then the fine ones.
    """
    keys = list(keys)
    shares = [i / side**2 for i in range(1, side**2)]
    edges = df.groupBy(*keys).agg(F.percentile_approx(p, shares, 20 * side**2).alias("_edges"))
    rows = join_on(df.select(*keys, (F.col(y) > 0.5).cast("long").alias("_y"), F.col(p).alias("_s")), F.broadcast(edges), keys)
    coarse = F.filter("_edges", lambda e, i: ((i + 1) % side == 0) & (e <= F.col("_s")))
    fine = F.filter(F.slice("_edges", F.col("_c") * side + 1, side), lambda e: e <= F.col("_s"))
    rows = rows.withColumn("_c", F.size(coarse)).withColumn("_bin", F.col("_c") * side + F.size(fine))
    bins = rows.groupBy(*keys, "_bin").agg(F.sum("_y").alias("_pc"), F.sum(1 - F.col("_y")).alias("_nc"))
    below = F.coalesce(F.sum("_nc").over(Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (bins.withColumn("_below", below).groupBy(*keys)
            .agg(F.sum(F.col("_pc") * (F.col("_below") + 0.5 * F.col("_nc"))).alias("_num"), F.sum("_pc").alias("P"), F.sum("_nc").alias("N"))
            .select(*keys, _auc_expr().alias("auc")))


def group_auc(df: DataFrame, keys: Sequence[str], group: str, y: str = "y", p: str = "p") -> DataFrame:
    """Per key: gauc (size-weighted), avg_auc (plain mean) and n_groups over two-class groups."""
    g = auc_parts(df, list(keys) + [group], y, p).withColumn("_auc", _auc_expr())
    q = (F.col("P") > 0) & (F.col("N") > 0)
    n_g = (F.col("P") + F.col("N")).cast("double")
    return g.groupBy(*keys).agg(
        F.count(F.when(q, F.lit(1))).alias("n_groups"),
        (F.sum(F.when(q, F.col("_auc") * n_g)) / F.sum(F.when(q, n_g))).alias("gauc"),
        F.avg(F.when(q, F.col("_auc"))).alias("avg_auc"))


def mrr(df: DataFrame, keys: Sequence[str], group: str, tie: str, y: str = "y", p: str = "p") -> DataFrame:
    """Mean over groups of sum(y / rank) / (sum(y) + 1e-12); rank by score desc, tie asc."""
    keys = list(keys)
    ranked = rank_within(df.select(*keys, group, tie, y, p), keys + [group],
                         [F.col(p).desc(), F.col(tie).asc()], "_rank")
    per = ranked.groupBy(*keys, group).agg(
        (F.sum(F.col(y) / F.col("_rank")) / (F.sum(y) + F.lit(1e-12))).alias("_m"))
    return per.groupBy(*keys).agg(F.avg("_m").alias("mrr"))


def ndcg(df: DataFrame, keys: Sequence[str], group: str, tie: str, ks: Sequence[int],
         y: str = "y", p: str = "p") -> DataFrame:
    """NDCG@k per key and k: gain 2^y - 1, discount log2(rank + 1), mean over groups.

    Only the top max(k) rows per group are ranked; Spark plans the
    ``row_number() <= k`` filters as window group limits, which trim each group
    before and after the shuffle.
    """
    keys = list(keys)
    kmax = max(ks)
    part = keys + [group]
    gain = F.pow(F.lit(2.0), F.col(y)) - F.lit(1.0)
    w_p = Window.partitionBy(*part).orderBy(F.col(p).desc(), F.col(tie).asc())
    w_y = Window.partitionBy(*part).orderBy(F.col(y).desc(), F.col(tie).asc())
    base = df.select(*part, tie, y, p)
    top_p = base.withColumn("_r", F.row_number().over(w_p)).where(F.col("_r") <= kmax)
    top_y = base.withColumn("_r", F.row_number().over(w_y)).where(F.col("_r") <= kmax)
    disc = F.lit(1.0) / F.log2(F.col("_r") + F.lit(1.0))
    dcg = top_p.groupBy(*part).agg(*[F.sum(F.when(F.col("_r") <= k, gain * disc).otherwise(0.0)).alias(f"_d{k}") for k in ks])
    idcg = top_y.groupBy(*part).agg(*[F.sum(F.when(F.col("_r") <= k, gain * disc).otherwise(0.0)).alias(f"_i{k}") for k in ks])
    g = join_on(dcg, idcg, part)
    per = g.groupBy(*keys).agg(*[F.avg(F.col(f"_d{k}") / (F.col(f"_i{k}") + F.lit(1e-12))).alias(f"_n{k}") for k in ks])
    outs = [per.select(*keys, F.lit(k).alias("k"), F.col(f"_n{k}").alias("ndcg")) for k in ks]
    res = outs[0]
    for o in outs[1:]:
        res = res.unionByName(o)
    return res


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine single-row results with disjoint columns into one row, without a join."""
    cols = [(c, f.schema[c].dataType) for f in frames for c in f.columns]
    parts = []
    for f in frames:
        mine = set(f.columns)
        parts.append(f.select(*[F.col(c) if c in mine else F.lit(None).cast(t).alias(c) for c, t in cols]))
    u = parts[0]
    for q in parts[1:]:
        u = u.unionByName(q)
    return u.agg(*[F.first(c, ignorenulls=True).alias(c) for c, _ in cols])
