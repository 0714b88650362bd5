"""Exact, seeded, partition-independent splits, subsamples and batches.

Every sample gets a uniform draw from a seeded hash of its key (see
:mod:`inkstone.functions.hashing`), so the same seed gives the same split on any
cluster and after any retry. Sizes are exact: quotas are computed from counts,
and rows are chosen by their position in the seeded order within a group.

Positions are computed without putting a whole group in one task. A group of
``n`` rows is cut into ``ceil(n / rows_per_bucket)`` buckets by ranges of the
draw; bucket sizes are counted, their running offsets computed over the small
bucket table, and rows are ranked inside their bucket. Because buckets are
ranges of the same draw, offset + rank is the exact position in the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkstone.functions.hashing import seeded_uniform

SEED = 42
# Target rows per bucket when ranking inside a group.
ROWS_PER_BUCKET = 1_000_000
# Largest group or bucket table that is broadcast back to the rows.
MAX_BROADCAST_ROWS = 2_000_000


def _maybe_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a small derived table when its counted size allows.

    The table is cached first, so counting it and joining it compute it once.
    """
    df = df.persist()
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def positions(
    df: DataFrame,
    groups: list[str],
    draw: Column,
    tiebreak: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``pos`` (1-based place in ``(draw, tiebreak)`` order within ``groups``) and ``group_rows``.

    ``draw`` must be a double in [0, 1). With no groups the position is global.
    """
    keyed = df.withColumn("_u", draw)
    gcols = list(groups) or ["_all"]
    if not groups:
        keyed = keyed.withColumn("_all", F.lit(0))
    sizes = keyed.groupBy(*gcols).agg(F.count("*").alias("group_rows"))
    sizes = sizes.withColumn(
        "_nb", F.greatest(F.ceil(F.col("group_rows") / F.lit(float(rows_per_bucket))), F.lit(1)).cast("long")
    )
    sizes = _maybe_broadcast(sizes)
    if sizes.agg(F.max("_nb")).first()[0] in (None, 1):
        # Every group fits one bucket: a window per group is already bounded.
        inner = Window.partitionBy(*gcols).orderBy("_u", tiebreak)
        out = keyed.join(sizes.drop("_nb"), gcols).withColumn("pos", F.row_number().over(inner).cast("long"))
        return out.drop("_u", *([] if groups else ["_all"]))
    with_nb = keyed.join(sizes, gcols)
    with_nb = with_nb.withColumn("_b", F.least(F.floor(F.col("_u") * F.col("_nb")), F.col("_nb") - 1).cast("long"))
    bucket_rows = with_nb.groupBy(*gcols, "_b").agg(F.count("*").alias("_bn"))
    running = Window.partitionBy(*gcols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_rows.withColumn("_off", F.coalesce(F.sum("_bn").over(running), F.lit(0))).drop("_bn")
    ranked = with_nb.join(_maybe_broadcast(offsets), [*gcols, "_b"])
    inner = Window.partitionBy(*gcols, "_b").orderBy("_u", tiebreak)
    out = ranked.withColumn("pos", F.col("_off") + F.row_number().over(inner))
    drop = ["_u", "_nb", "_b", "_off"] + ([] if groups else ["_all"])
    return out.drop(*drop)


def class_counts(samples: DataFrame, label: str = "label") -> DataFrame:
    return samples.groupBy(label).agg(F.count("*").alias("n"))


def proportional_quotas(counts: DataFrame, wanted: Column) -> DataFrame:
    """Add ``quota``: how many of a class's ``n`` rows are taken when ``wanted`` of all rows are.

    ``wanted`` is an expression of ``total_rows`` (N). With k rows wanted, a
    class gets ``floor(n k / N)``; the rows then missing to k go one each to the
    classes with the largest remainders ``n k mod N``, on ties first to classes
    that keep a row back, then by label. Totals are one aggregation; the order
    of the leftovers is a distributed rank over the class table, so a very large
    label vocabulary is not ranked in one task.
    """
    totals = counts.agg(F.sum("n").alias("total_rows")).select(
        "total_rows", wanted.cast("long").alias("_wanted"), F.lit(1).alias("_one")
    )
    shared = counts.withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one")
    product = F.col("n").cast("decimal(38,0)") * F.col("_wanted").cast("decimal(38,0)")
    with_base = shared.withColumn(
        "base", F.expr("CAST((CAST(n AS DECIMAL(38,0)) * _wanted) div total_rows AS BIGINT)")
    ).withColumn("rem", F.pmod(product, F.col("total_rows").cast("decimal(38,0)"))).withColumn(
        "_full", F.when(F.col("base") + 1 < F.col("n"), 0).otherwise(1)
    ).persist()
    extra = with_base.agg((F.first("_wanted") - F.sum("base")).alias("_extra")).withColumn("_one", F.lit(1))
    ranked = global_rank(with_base, [F.col("rem").desc(), F.col("_full"), F.col("label")])
    quota = F.col("base") + F.when(F.col("row_rank") <= F.col("_extra"), 1).otherwise(0)
    return ranked.join(F.broadcast(extra), "_one").select(
        "label", "n", quota.cast("long").alias("quota"), "total_rows", F.col("_wanted").alias("wanted_rows")
    )


def _share(rate: float) -> Column:
    """``rate`` of all rows, exact for rates of up to four decimal places."""
    return F.col("total_rows").cast("decimal(38,0)") * F.lit(rate).cast("decimal(10,4)")


def train_quotas(counts: DataFrame, val_share: float = 0.2) -> DataFrame:
    """Training rows of each class in an exact stratified split: validation gets ``ceil(val_share N)`` rows."""
    quotas = proportional_quotas(counts, F.col("total_rows") - F.ceil(_share(val_share)))
    return quotas.withColumnsRenamed({"quota": "train_quota", "wanted_rows": "train_rows"})


def check_class_sizes(counts: DataFrame, small_classes: str) -> DataFrame:
    """Handle classes of fewer than 2 rows as ``small_classes`` says.

    'keep' splits them by the same quota rule (a single row goes to whichever
    side its quota gives), 'drop' removes them, 'error' raises.
    """
    if small_classes == "keep":
        return counts
    if small_classes == "drop":
        return counts.filter(F.col("n") >= 2)
    small = counts.filter(F.col("n") < 2)
    found = small.count()
    if found:
        raise ValueError(f"{found} classes have fewer than 2 samples; a stratified split needs at least 2 per class")
    return counts


def check_sides(sides: DataFrame, where: str) -> None:
    """Raise when a side holds fewer rows than there are classes."""
    bad = sides.filter(F.col("rows") < F.col("classes")).collect()
    if bad:
        detail = ", ".join(f"{r['split']}: {r['rows']} rows for {r['classes']} classes" for r in bad)
        raise ValueError(f"{where}: a side has fewer rows than classes ({detail})")


def stratified_split(
    samples: DataFrame,
    key: str = "file_name",
    seed: int = SEED,
    val_share: float = 0.2,
    small_classes: str = "error",
) -> DataFrame:
    """Add ``split`` ('train' or 'val') with exact per-class quotas.

    ``small_classes`` says what happens to classes under 2 rows: 'error'
    (fail), 'drop' (remove them) or 'keep' (split them by the same rule).
    """
    counts = check_class_sizes(class_counts(samples), small_classes)
    if small_classes == "drop":
        samples = samples.join(_maybe_broadcast(counts.select("label")), "label", "left_semi")
        counts = class_counts(samples)
    quotas = train_quotas(counts, val_share).select("label", "train_quota")
    ranked = positions(samples, ["label"], seeded_uniform(seed, "split", F.col(key)), key)
    out = ranked.join(_maybe_broadcast(quotas), "label")
    split = F.when(F.col("pos") <= F.col("train_quota"), F.lit("train")).otherwise(F.lit("val"))
    # Cached: the size check below and the caller both use the split rows.
    result = out.withColumn("split", split).drop("pos", "group_rows", "train_quota").persist()
    sides = result.groupBy("split").agg(F.count("*").alias("rows"), F.countDistinct("label").alias("classes"))
    if small_classes != "keep":
        check_sides(sides.withColumn("classes", F.lit(counts.count())), "stratified split")
    return result


def stratified_subsample(
    split: DataFrame,
    rate: float,
    subsample_val: bool = True,
    key: str = "file_name",
    seed: int = SEED,
) -> DataFrame:
    """Keep ``floor(rate * n)`` rows of each (label, split); validation only if ``subsample_val``."""
    if not 0 < rate <= 1:
        raise ValueError("rate must be in (0, 1]")
    if rate == 1:
        return split
    ranked = positions(split, ["label", "split"], seeded_uniform(seed, "subsample", F.col(key)), key)
    quota = F.floor(F.col("group_rows") * F.lit(rate))
    keep = F.col("pos") <= quota
    if not subsample_val:
        keep = keep | (F.col("split") == "val")
    kept = ranked.filter(keep).drop("pos", "group_rows").persist()
    classes = split.select("label").distinct().count()
    sides = kept.groupBy("split").agg(F.count("*").alias("rows")).withColumn("classes", F.lit(classes))
    present = {r["split"] for r in sides.select("split").collect()}
    check_sides(sides, "stratified subsample")
    for side in ("train", "val"):
        if side not in present and classes:
            raise ValueError(f"stratified subsample: side {side} is empty")
    return kept


def proportional_subsample(
    split: DataFrame, rate: float, subsample_val: bool = True, key: str = "file_name", seed: int = SEED
) -> DataFrame:
    """Keep exactly ``floor(rate * n)`` of the ``n`` rows of each side, in proportion to the classes.

    Validation stays whole unless ``subsample_val``. A class may lose all its rows.
    """
    if not 0 < rate <= 1:
        raise ValueError("rate must be in (0, 1]")
    if rate == 1:
        return split
    split = split.persist()
    parts = []
    for side in ("train", "val"):
        rows = split.filter(F.col("split") == side)
        if side == "train" or subsample_val:
            quotas = proportional_quotas(class_counts(rows), F.floor(_share(rate))).select("label", "quota")
            ranked = positions(rows, ["label"], seeded_uniform(seed, "subsample", F.col(key)), key)
            kept = ranked.join(_maybe_broadcast(quotas), "label").filter(F.col("pos") <= F.col("quota"))
            rows = kept.select(*split.columns)
        parts.append(rows)
    return parts[0].unionByName(parts[1])


def subsample_sets(rows: DataFrame, rates: tuple[float, ...], key: str = "file_name", seed: int = SEED) -> DataFrame:
    """``rows`` with ``sets``: bit k says whether ``proportional_subsample`` keeps the row of its side at ``rates[k]``."""
    if not all(0 < rate <= 1 for rate in rates):
        raise ValueError("rates must be in (0, 1]")
    counts = class_counts(rows).persist()
    ranked = positions(rows, ["label"], seeded_uniform(seed, "subsample", F.col(key)), key)
    kept = F.lit(0).cast("long")
    for k, rate in enumerate(rates):
        quotas = proportional_quotas(counts, F.floor(_share(rate))).select("label", F.col("quota").alias(f"quota_{k}"))
        ranked = ranked.join(_maybe_broadcast(quotas), "label")
        kept = kept + F.when(F.col("pos") <= F.col(f"quota_{k}"), F.lit(1 << k)).otherwise(F.lit(0))
    return ranked.select(*rows.columns, kept.alias("sets"))


def random_split_exact(samples: DataFrame, key: str = "file_name", seed: int = SEED, train_share: float = 0.8) -> DataFrame:
    """Exactly ``floor(train_share N)`` 'train' rows by a seeded global order."""
    ranked = positions(samples, [], seeded_uniform(seed, "random_split", F.col(key)), key)
    quota = F.floor(F.col("group_rows").cast("decimal(38,0)") * F.lit(train_share).cast("decimal(10,4)"))
    split = F.when(F.col("pos") <= quota, F.lit("train")).otherwise(F.lit("val"))
    return ranked.withColumn("split", split).drop("pos", "group_rows")


def subsample_then_split(
    samples: DataFrame, rate: float = 0.01, key: str = "file_name", seed: int = SEED, train_share: float = 0.8
) -> DataFrame:
    """Keep ``M = floor(rate N)`` rows by a seeded order, then ``floor(0.8 M)`` of them train."""
    if not 0 < rate <= 1:
        raise ValueError("rate must be in (0, 1]")
    ranked = positions(samples, [], seeded_uniform(seed, "draw", F.col(key)), key)
    m = F.floor(F.col("group_rows").cast("decimal(38,0)") * F.lit(rate).cast("decimal(20,10)"))
    kept = ranked.filter(F.col("pos") <= m).withColumn("_m", m)
    train = F.floor(F.col("_m") * F.lit(train_share).cast("decimal(10,4)"))
    split = F.when(F.col("pos") <= train, F.lit("train")).otherwise(F.lit("val"))
    return kept.withColumn("split", split).drop("pos", "group_rows", "_m")


def epoch_batches(split: DataFrame, epochs: int = 10, batch_size: int = 32, key: str = "file_name", seed: int = SEED) -> DataFrame:
    """Per epoch, a fresh seeded order of training rows and a fixed order of validation rows, cut into batches."""
    per_epoch = split.select(key, "split", F.explode(F.sequence(F.lit(0), F.lit(int(epochs) - 1))).alias("epoch"))
    train_draw = seeded_uniform(seed, "shuffle", F.col("epoch"), F.col(key))
    val_draw = seeded_uniform(seed, "val_order", F.col(key))
    draw = F.when(F.col("split") == "train", train_draw).otherwise(val_draw)
    ranked = positions(per_epoch, ["epoch", "split"], draw, key)
    zero = F.col("pos") - 1
    return ranked.select(
        F.col("epoch").cast("int").alias("epoch"),
        key,
        "split",
        F.floor(zero / F.lit(batch_size)).cast("long").alias("batch_id"),
        F.pmod(zero, F.lit(batch_size)).cast("int").alias("position"),
    )


def split_sizes(counts: DataFrame, val_share: float = 0.2) -> DataFrame:
    """Per-label and overall train, val and class counts of the stratified split."""
    quotas = train_quotas(counts, val_share)
    per_label = quotas.select(
        "label",
        F.col("train_quota").alias("train"),
        (F.col("n") - F.col("train_quota")).alias("val"),
        F.lit(1).cast("long").alias("classes"),
    )
    overall = per_label.agg(
        F.lit(None).cast("string").alias("label"),
        F.sum("train").cast("long").alias("train"),
        F.sum("val").cast("long").alias("val"),
        F.count("*").cast("long").alias("classes"),
    )
    return per_label.unionByName(overall)


def global_rank(df: DataFrame, order: list, partitions: int | None = None) -> DataFrame:
    """Add ``row_rank`` (1-based, ties broken by the full ``order``) without a single-task window.

    Rows are range-partitioned on ``order`` (a distributed sort), the partition
    sizes are counted over the materialised partitioning, their running offsets
    computed over the small per-partition table, and rows are numbered inside
    their partition. The partitioned rows are checkpointed so the counts and the
    numbering see the same partitioning.
    """
    from inkstone.session import cut_lineage

    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("_p", F.spark_partition_id()))
    sizes = ranged.groupBy("_p").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy("_p").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_p")
        .withColumn("row_rank", F.col("_off") + F.row_number().over(inner))
        .drop("_p", "_off")
    )
