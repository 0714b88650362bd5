"""Ingest jobs: from archive members to a validated, labelled, indexed dataset.

The expensive step is decoding, which runs once per member in an Arrow-batched
stage with no shuffle; everything after it moves only ids, names and sizes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.operators import images, labels
from inkstone.session import claim_dir, cut_lineage, job_dir
from inkstone.sources.json_io import write_class_dictionary
from inkstone.sources.tables import read_table

_CANDIDATE_SQL = """cand AS (
  SELECT *, regexp_extract(member, '[^/]*$') AS file_name FROM glyph_files
  WHERE (strpos(member, '/') = 0
         OR (starts_with(member, 'cleaned_data(50_50)/') AND strpos(substr(member, 21), '/') = 0))),
cand2 AS (SELECT *, split_part(file_name, '_', 1) AS label FROM cand
          WHERE length(file_name) > 1 AND strpos(file_name, '.') > 0)"""


def _members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "glyph_files")


def derive_sample_labels(spark: SparkSession, root: str) -> DataFrame:
    """Candidate files with their file-name labels."""
    return labels.derive_sample_labels(_members(spark, root))


DERIVE_SAMPLE_LABELS_SQL = f"""WITH {_CANDIDATE_SQL}
SELECT file_id, file_name, label, CASE WHEN label = '' THEN 'empty_label' ELSE 'ok' END AS status FROM cand2"""


def archive_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Members, bytes, candidates and image files per archive."""
    return labels.archive_inventory(_members(spark, root))


ARCHIVE_INVENTORY_SQL = f"""WITH {_CANDIDATE_SQL},
c AS (SELECT file_id, lower(regexp_extract(file_name, '[^.]*$')) AS ext FROM cand2)
SELECT archive, count(*) AS members, sum(length) AS bytes, count(c.file_id) AS candidates,
       count_if(c.ext IN ('jpg', 'jpeg', 'png', 'ppm', 'bmp', 'pgm', 'tif', 'tiff', 'webp')) AS images
FROM glyph_files g LEFT JOIN c USING (file_id) WHERE ends_with(archive, '.zip') GROUP BY archive"""


def decode_glyph_images(spark: SparkSession, root: str) -> DataFrame:
    """Every member decoded to RGB bytes, or flagged 'empty' / 'corrupt'."""
    return images.decode_images(_members(spark, root), ["file_id"])


def blank_images(spark: SparkSession, root: str) -> DataFrame:
    """Decodable members whose every R, G and B value is 255."""
    decoded = images.decode_images(_members(spark, root), ["file_id", "member"], pixels=False, blank=True)
    return decoded.filter((F.col("status") == images.STATUS_OK) & F.col("blank")).select(
        "file_id", "member", "width", "height"
    )


def duplicate_glyph_files(spark: SparkSession, root: str) -> DataFrame:
    """Members whose bytes equal another member's, with their group."""
    return labels.duplicate_files(_members(spark, root))


DUPLICATE_GLYPH_FILES_SQL = """WITH g AS (SELECT file_id, member, content FROM glyph_files WHERE octet_length(content) > 0),
s AS (SELECT content, min(file_id) AS group_id, count(*) AS copies, min(member) = max(member) AS same_name
      FROM g GROUP BY content HAVING count(*) >= 2)
SELECT file_id, group_id, copies, same_name FROM g JOIN s USING (content)"""


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return labels.accepted_samples(_members(spark, root))


def class_index(spark: SparkSession, root: str) -> DataFrame:
    """Accepted labels numbered from 0 in code-point order, with sample counts."""
    return labels.class_index(_samples(spark, root))


def dataset_census(spark: SparkSession, root: str) -> DataFrame:
    """Classes, samples and per-class mean, min and max of the accepted dataset."""
    return labels.dataset_census(_samples(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Samples, share and rank per label."""
    return labels.class_distribution(_samples(spark, root))


def directory_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Directory and file counts at every depth under each archive."""
    return labels.directory_rollup(_members(spark, root))


def label_unicode_audit(spark: SparkSession, root: str) -> DataFrame:
    """Labels not in canonical Unicode form and what they normalise to."""
    return labels.label_unicode_audit(labels.derive_sample_labels(_members(spark, root)))


def assign_files_to_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each candidate file assigned to a label found in its name."""
    files = labels.derive_sample_labels(_members(spark, root))
    known = files.filter(F.col("label") != "").select("label").distinct()
    return labels.assign_files_to_classes(files, known)


ASSIGN_FILES_TO_CLASSES_SQL = f"""WITH {_CANDIDATE_SQL},
lab AS (SELECT DISTINCT label FROM cand2 WHERE label <> ''),
m AS (SELECT c.file_id, c.file_name, c.label AS prefix_label, l.label, strpos(c.file_name, l.label) AS pos
      FROM cand2 c JOIN lab l ON strpos(c.file_name, l.label) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY pos, length(label) DESC, label) AS rn FROM m)
SELECT file_id, file_name, label, prefix_label, label = prefix_label AS agrees FROM r WHERE rn = 1"""


def subset_by_ids(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Accepted members whose file ids are a run's validation files.

    Without ``run_id`` the smallest run with validation rows is used.
    """
    from inkstone.plans.evaluation import first_val_run

    log = read_table(spark, root, "batch_predictions")
    if run_id is None:
        run_id = first_val_run(log)
    ids = log.filter((F.col("run_id") == F.lit(run_id)) & (F.col("phase") == "val")).select("file_id").distinct()
    members = _members(spark, root).join(ids, "file_id", "left_semi")
    return labels.accepted_members(members).select("file_id", "file_name", "label")


def ingest_glyph_dataset(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole ingest: validated samples, class dictionary and quarantine.

    Writes under ``out_dir`` (by default a folder for this input under the
    shared checkpoint dir), replacing earlier outputs:

    * ``samples/`` -- accepted samples with their bytes, partitioned by label;
    * ``quarantine/`` -- rejected members with the reason;
    * ``class_to_idx.json/`` -- one JSON object ``{label: index}``.

    Returns one row per accepted file name.
    """
    members = _members(spark, root)
    if members.isEmpty():
        raise ValueError(f"no archive members in {root}")
    out = claim_dir(spark, out_dir or job_dir(spark, "ingest", key=root))
    classified = cut_lineage(labels.classify_members(members))
    accepted = classified.filter(F.col("reason").isNull())
    rep = F.min_by(F.struct("file_id", "label", "width", "height", "channels"), F.col("file_id"))
    samples = accepted.groupBy("file_name").agg(rep.alias("r")).select("file_name", "r.*")
    classes = labels.class_index(samples)
    indexed = labels.with_class_index(samples, classes).select(
        "file_name", "file_id", "label", "class_idx", "width", "height", "channels"
    )
    indexed = cut_lineage(indexed)
    write_samples(indexed.join(members.select("file_id", "content"), "file_id"), classes, os.path.join(out, "samples"))
    duplicates = accepted.join(indexed.select("file_id"), "file_id", "left_anti").select(
        "file_id", "member", F.lit("duplicate_name").alias("reason")
    )
    quarantine = classified.filter(F.col("reason").isNotNull()).select("file_id", "member", "reason")
    quarantine.unionByName(duplicates).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    write_class_dictionary(classes, os.path.join(out, "class_to_idx.json"))
    return indexed


def write_samples(samples: DataFrame, classes: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write samples partitioned by label, replacing earlier output.

    A label gets ``ceil(samples / rows_per_file)`` files: rows are spread over
    (label, salt) before the write, so a label holding a large share of the
    data is written by many tasks while each small label yields one file.
    ``classes`` is the per-label count table (one row per label).
    """
    files = classes.select(
        "label", F.greatest(F.ceil(F.col("samples") / F.lit(float(rows_per_file))), F.lit(1)).alias("_files")
    )
    files = F.broadcast(files) if files.count() <= 2_000_000 else files
    keyed = samples.join(files, "label")
    salt = F.pmod(F.xxhash64("file_name"), F.col("_files"))
    (
        keyed.repartition("label", salt)
        .drop("_files")
        .write.mode("overwrite")
        .partitionBy("label")
        .parquet(path)
    )
