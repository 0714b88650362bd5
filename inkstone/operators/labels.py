"""Operators that turn archive members into labelled, class-indexed samples.

Members come as ``(file_id, archive, member, length, content)`` rows, as a zip
listing yields them. A member is a *candidate* when it sits at the top level or
directly under the archive's wrapper folder and its file name is longer than one
character and contains a dot. Its label is the file-name text before the first
``_`` (the whole name without one), compared by exact code points.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstone.operators.images import STATUS_OK, decode_images
from inkstone.operators.scoring import in_chunks
from inkstone.session import ship_package

# Folder that wraps the images inside each archive of the dataset.
WRAPPER = "cleaned_data(50_50)/"
# File extensions an image-folder reader accepts (compared case-insensitively).
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "ppm", "bmp", "pgm", "tif", "tiff", "webp")
# Code points with the Unicode White_Space property: U+0009-U+000D, U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def file_name(member: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(member, "/", -1)


def is_candidate(member: Column, wrapper: str = WRAPPER) -> Column:
    """Top-level or directly-under-wrapper regular file with a dotted name of 2+ characters."""
    name = file_name(member)
    rest = F.when(member.startswith(F.lit(wrapper)), F.substring(member, len(wrapper) + 1, 1 << 30))
    flat = ~member.contains("/") | (rest.isNotNull() & ~rest.contains("/"))
    return flat & (F.length(name) > 1) & name.contains(".")


def label_of(name: Column) -> Column:
    """File-name text before the first '_', or the whole name."""
    return F.substring_index(name, "_", 1)


def has_image_extension(name: Column) -> Column:
    ext = F.lower(F.substring_index(name, ".", -1))
    return name.contains(".") & ext.isin(*IMAGE_EXTENSIONS)


def derive_sample_labels(members: DataFrame, wrapper: str = WRAPPER) -> DataFrame:
    """Candidate members with file name, label and 'ok' / 'empty_label' status."""
    cand = members.filter(is_candidate(F.col("member"), wrapper))
    name = file_name(F.col("member"))
    return cand.select(
        "file_id",
        name.alias("file_name"),
        label_of(name).alias("label"),
        F.when(label_of(name) == "", F.lit("empty_label")).otherwise(F.lit("ok")).alias("status"),
    )


def archive_inventory(members: DataFrame, wrapper: str = WRAPPER) -> DataFrame:
    """Members, bytes, candidates and image candidates per '.zip' archive."""
    cand = is_candidate(F.col("member"), wrapper)
    image = cand & has_image_extension(file_name(F.col("member")))
    return members.filter(F.col("archive").endswith(".zip")).groupBy("archive").agg(
        F.count("*").alias("members"),
        F.sum("length").alias("bytes"),
        F.count_if(cand).alias("candidates"),
        F.count_if(image).alias("images"),
    )


def classify_members(members: DataFrame, wrapper: str = WRAPPER, pixels: bool = False) -> DataFrame:
    """Every member with file name, label, decode result and a rejection reason.

    Only candidates with a label and an image extension are decoded, so junk
    never reaches the Python stage. ``reason`` is NULL for accepted members.
    """
    name = file_name(F.col("member"))
    base = members.select(
        "file_id",
        "member",
        "content",
        name.alias("file_name"),
        label_of(name).alias("label"),
        is_candidate(F.col("member"), wrapper).alias("candidate"),
        has_image_extension(name).alias("image_ext"),
    )
    to_decode = base.filter(F.col("candidate") & (F.col("label") != "") & F.col("image_ext"))
    keep = ["file_id", "member", "file_name", "label"] + (["content"] if pixels else [])
    decoded = decode_images(to_decode, keep, pixels=pixels)
    decoded = decoded.withColumn(
        "reason", F.when(F.col("status") == STATUS_OK, F.lit(None).cast("string")).otherwise(F.col("status"))
    )
    skipped = base.filter(~(F.col("candidate") & (F.col("label") != "") & F.col("image_ext"))).select(
        "file_id",
        "member",
        "file_name",
        "label",
        *([F.col("content")] if pixels else []),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("int").alias("width"),
        F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("int").alias("channels"),
        *([F.lit(None).cast("binary").alias("pixels")] if pixels else []),
        F.when(~F.col("candidate"), F.lit("not_candidate"))
        .when(F.col("label") == "", F.lit("empty_label"))
        .otherwise(F.lit("not_image")).alias("reason"),
    )
    return decoded.unionByName(skipped)


def accepted_members(members: DataFrame, wrapper: str = WRAPPER) -> DataFrame:
    """Accepted members before merging equal file names (no pixel data)."""
    return classify_members(members, wrapper).filter(F.col("reason").isNull()).drop("reason", "status")


def accepted_samples(members: DataFrame, wrapper: str = WRAPPER) -> DataFrame:
    """One row per accepted file name; the smallest accepted file_id stands for it."""
    acc = accepted_members(members, wrapper)
    rep = F.min_by(F.struct("file_id", "label", "width", "height", "channels"), F.col("file_id"))
    return acc.groupBy("file_name").agg(rep.alias("r")).select("file_name", "r.*")


def class_index(samples: DataFrame) -> DataFrame:
    """Number the distinct labels from 0 in code-point (binary) order.

    The label table can grow with the data (a file name without '_' is its own
    label), so labels are ranked by a distributed sort rather than a
    single-task window.
    """
    from inkstone.operators.sampling import global_rank

    counts = samples.groupBy("label").agg(F.count("*").alias("samples"))
    ranked = global_rank(counts, [F.col("label")])
    return ranked.select("label", (F.col("row_rank") - 1).cast("int").alias("class_idx"), "samples")


def with_class_index(samples: DataFrame, classes: DataFrame) -> DataFrame:
    """Attach class_idx by label. The class table is vocabulary-sized; Spark
    broadcasts it when its runtime size is under the broadcast threshold."""
    return samples.join(classes.select("label", "class_idx"), "label")


def dataset_census(samples: DataFrame) -> DataFrame:
    per_class = samples.groupBy("label").agg(F.count("*").alias("n"))
    return per_class.agg(
        F.count("*").alias("classes"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("samples"),
        F.try_divide(F.sum("n").cast("double"), F.count("*").cast("double")).alias("mean_per_class"),
        F.min("n").alias("min_per_class"),
        F.max("n").alias("max_per_class"),
    )


def class_distribution(samples: DataFrame) -> DataFrame:
    """Samples, share and rank (ties share the lowest rank) per label.

    The rank of a label is 1 + the number of labels with more samples. It is
    computed over the table of distinct sample counts, which is far smaller
    than the label table, and joined back.
    """
    per_class = samples.groupBy("label").agg(F.count("*").alias("samples")).withColumn("_one", F.lit(1)).persist()
    totals = per_class.agg(F.sum("samples").alias("_total")).withColumn("_one", F.lit(1))
    sizes = per_class.groupBy("samples").agg(F.count("*").alias("_labels"))
    above = Window.orderBy(F.col("samples").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select("samples", (F.coalesce(F.sum("_labels").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return (
        per_class.join(F.broadcast(ranks), "samples")
        .join(F.broadcast(totals), "_one")
        .select("label", "samples", (F.col("samples") / F.col("_total")).alias("share"), "rank")
    )


def directory_rollup(members: DataFrame) -> DataFrame:
    """Directory and file counts at every depth of archive/member paths.

    Each distinct path expands into its proper prefixes (paths are a handful of
    levels deep), and every count is a distinct-count aggregation.
    """
    paths = members.select("archive", "member").distinct()
    is_dir = F.col("member").endswith("/")
    full = F.concat_ws("/", F.col("archive"), F.col("member"))
    clean = F.when(is_dir, F.regexp_replace(full, "/$", "")).otherwise(full)
    parts = paths.select(F.split(clean, "/").alias("parts"), is_dir.alias("is_dir"), clean.alias("path"))
    parts = parts.withColumn("n", F.size("parts"))

    def prefix(k: Column) -> Column:
        return F.array_join(F.slice(F.col("parts"), 1, k), "/")

    # Directories: proper prefixes, plus the path itself for a directory member.
    dirs = parts.select(
        F.explode(F.sequence(F.lit(1), F.when(F.col("is_dir"), F.col("n")).otherwise(F.col("n") - 1))).alias("k"),
        "parts",
    ).filter(F.col("k") >= 1).select(prefix(F.col("k")).alias("dir"), (F.col("k") - 1).cast("int").alias("depth"),
                                     F.when(F.col("k") > 1, prefix(F.col("k") - 1)).alias("parent")).distinct()
    files = parts.filter(~F.col("is_dir") & (F.col("n") >= 2))
    direct = files.groupBy(prefix(F.col("n") - 1).alias("dir")).agg(F.countDistinct("path").alias("files"))
    below = files.select("path", F.explode(F.sequence(F.lit(1), F.col("n") - 1)).alias("k"), "parts").select(
        prefix(F.col("k")).alias("dir"), "path"
    ).groupBy("dir").agg(F.countDistinct("path").alias("total_files"))
    subdirs = dirs.filter(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("dir")).agg(
        F.countDistinct("dir").alias("subdirs")
    )
    return (
        dirs.select("dir", "depth")
        .join(subdirs, "dir", "left")
        .join(direct, "dir", "left")
        .join(below, "dir", "left")
        .select(
            "dir",
            "depth",
            F.coalesce("subdirs", F.lit(0)).cast("long").alias("subdirs"),
            F.coalesce("files", F.lit(0)).cast("long").alias("files"),
            F.coalesce("total_files", F.lit(0)).cast("long").alias("total_files"),
        )
    )


def canonical_label(label: str | None) -> str | None:
    """NFKC form with Unicode white space trimmed from both ends."""
    if label is None:
        return None
    return unicodedata.normalize("NFKC", label).strip(WHITE_SPACE)


@F.pandas_udf(T.StringType())
def _canonical(labels: pd.Series) -> pd.Series:
    return labels.map(canonical_label)


def label_unicode_audit(labels: DataFrame) -> DataFrame:
    """Labels whose canonical form differs, and whether it merges with a seen label.

    ``labels`` has one row per candidate member. Normalisation runs on the
    distinct labels only (the class vocabulary), in an Arrow-batched UDF.
    """
    ship_package(labels.sparkSession)
    counts = labels.groupBy("label").agg(F.count("*").alias("samples"))
    normal = counts.withColumn("normal", _canonical(F.col("label"))).filter(F.col("normal") != F.col("label"))
    seen = counts.select(F.col("label").alias("normal"), F.lit(True).alias("seen"))
    return normal.join(seen, "normal", "left").select(
        "label", "normal", "samples", F.coalesce(F.col("seen"), F.lit(False)).alias("merges_with_existing")
    )


#: Labels of one automaton, and file names that are searched together.
LABELS_AT_ONCE, NAMES_AT_ONCE = 500_000, 4096


def first_label(found: Iterable[tuple[int, str]]) -> tuple[int, int, str] | None:
    """Of an automaton's matches (place of the last character, label): the earliest, then the longest, as (start, -length, label)."""
    return min(((end - len(label) + 1, -len(label), label) for end, label in found), default=None)


def assign_files_to_classes(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each file to the label found earliest in its name, then longest, then smallest.

    An automaton over the labels finds all of them in one pass over a name. Very many labels are
    dealt out to several automata, and the best match of any of them counts.
    """
    known = labels.select("label").where("label <> ''").distinct().persist()
    group = F.pmod(F.xxhash64("label"), F.lit(known.count() // LABELS_AT_ONCE + 1))
    sets = known.groupBy(group.alias("nth")).agg(F.collect_list("label").alias("labels")).drop("nth")
    names = in_chunks(files.select("file_id", "file_name", F.col("label").alias("prefix_label")), NAMES_AT_ONCE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        searched, automaton = None, None
        for batch in batches:
            for k in range(batch.num_rows):
                ids, names, prefixes, wanted = (c[k].values for c in batch.columns)
                if searched is None or not searched.equals(wanted):
                    searched, automaton = wanted, ahocorasick.Automaton()
                    for label in wanted.to_pylist():
                        automaton.add_word(label, label)
                    automaton.make_automaton()
                best = [first_label(automaton.iter(name)) for name in names.to_pylist()]
                place = pa.array([b and b[0] for b in best], pa.int32())
                label = pa.array([b and b[2] for b in best], pa.string())
                yield pa.RecordBatch.from_arrays([ids, names, prefixes, place, label], ["file_id", "file_name", "prefix_label", "place", "label"])

    # The labels are a stated set that every name is searched for.
    hits = names.crossJoin(sets).mapInArrow(run, "file_id long, file_name string, prefix_label string, place int, label string").where("label IS NOT NULL")
    first = F.min_by("label", F.struct("place", -F.length("label"), "label")).alias("label")
    best = hits.groupBy("file_id", "file_name", "prefix_label").agg(first)
    return best.select("file_id", "file_name", "label", "prefix_label", (F.col("label") == F.col("prefix_label")).alias("agrees"))


def duplicate_files(members: DataFrame) -> DataFrame:
    """Members whose non-empty bytes equal another member's.

    Contents are grouped by SHA-256 digest and length, so only 40 bytes per row
    cross the shuffle. The per-digest statistics of repeated contents are
    broadcast back when their counted size allows; otherwise they are
    shuffle-joined and adaptive skew-join handling splits a digest shared by
    very many members (such as identical blank images).
    """
    keyed = members.filter(F.length("content") > 0).select(
        "file_id", "member", F.sha2(F.col("content"), 256).alias("digest"), F.length("content").alias("size")
    )
    groups = keyed.groupBy("digest", "size").agg(
        F.min("file_id").alias("group_id"),
        F.count("*").alias("copies"),
        (F.min("member") == F.max("member")).alias("same_name"),
    ).filter(F.col("copies") >= 2).persist()
    back = F.broadcast(groups) if groups.count() <= 2_000_000 else groups
    return keyed.join(back, ["digest", "size"]).select("file_id", "group_id", "copies", "same_name")
