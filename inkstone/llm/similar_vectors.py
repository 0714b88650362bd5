"""Near-duplicate vectors: sign hashing by random hyperplanes, exact cosines and connected components.

Each table names a vector's bucket by the sides of some random planes it lies on.
Vectors that share a bucket and a label are compared by their exact cosine in double
precision. The number of planes grows with the logarithm of the number of vectors, so
that buckets stay small, and the number of tables follows from it: a pair at just the
wanted similarity shares a bucket with a probability of ``RECALL``, closer pairs with more.

Equal vectors with one label count as one with a number of copies. A crowded bucket is
cut into chunks, and each pair of chunks is compared by itself: every pair of
the bucket is looked at, but no task holds more than two chunks. A task returns one row
for each vector, with its links and the smallest vector that these lead to, never pairs. A pair is
counted where it meets first, so several common buckets don't count it twice.

A vector that is null, empty, all zero or holds a null or a number that isn't finite links
with nothing, and so does one without a label. Vectors of different lengths never link. Repeated rows are copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.components import components
from inkstone.llm.corpus import map_batches, stored
from inkstone.llm.minhash import mixed
from inkstone.llm.vectors import as_lists, finite_vectors
from inkstone.sources.tables import read_table

SIMILARITY = 0.98
#: Chance that a pair at exactly the wanted similarity is found.
RECALL = 0.99
#: Vectors of a bucket that are compared with each other, or with as many others, at once.
CHUNK = 2048
#: Groups up to this size are compared together, row by shifted row.
SMALL = 12
#: Rows of a larger group that are multiplied with it at once.
PART = 256
#: Rows a task gathers before it compares.
GATHERED = 8192


def planes_and_tables(vectors: int, similarity: float, recall: float = RECALL) -> tuple[int, int]:
    """Planes for each table (at most 31), and tables, for so many vectors."""
    planes = min(31, max(8, math.ceil(math.log2(max(vectors, 1))) + 1))
    meet = (1 - math.acos(similarity) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - recall) / math.log(1 - meet)) if meet < 1 else 1


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; scaled first, so that no square overflows. None may be zero."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def signatures(vectors: DataFrame, planes: int, tables: int) -> DataFrame:
    """``vec_id``, ``content`` (a 128-bit name of label and vector), ``buckets`` (one name for each table) and ``embedding``.

    A vector that can't link has nulls in all but its id.
    """
    kind = vectors.schema["embedding"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides: dict[int, np.ndarray] = {}
        names = ["vec_id", "content", "buckets", "embedding"]
        for batch in batches:
            ids, given = batch.column(0), batch.column(2)
            labels = [None if x is None else str(x).encode() for x in batch.column(1).to_pylist()]
            rest = np.ones(batch.num_rows, bool)
            for rows, found in finite_vectors(given):
                able = found.any(1) & np.array([labels[r] is not None for r in rows])
                rows, found = rows[able], found[able] + 0.0  # turns -0.0 into 0.0
                if not len(rows):
                    continue
                length = found.shape[1]
                if length not in sides:
                    sides[length] = np.random.default_rng(length).standard_normal((length, tables * planes))
                bits = (unit(found) @ sides[length] > 0).reshape(len(rows), tables, planes)
                codes = (bits @ (1 << np.arange(planes)) << 8 | np.arange(tables)).astype(np.uint64)
                group = np.array([xxhash.xxh3_64_intdigest(labels[r], length) for r in rows], np.uint64)
                buckets = mixed(mixed(codes) + group[:, None]).view(np.int64)
                content = [xxhash.xxh3_128_digest(v.tobytes() + labels[r]) for r, v in zip(rows, found, strict=True)]
                rest[rows] = False
                rows = pa.array(rows)
                yield pa.RecordBatch.from_arrays([ids.take(rows), pa.array(content, pa.binary()), as_lists(buckets), given.take(rows)], names)
            left = ids.filter(pa.array(rest))
            yield pa.RecordBatch.from_arrays([left, *[pa.nulls(len(left), t) for t in (pa.binary(), pa.list_(pa.int64()), given.type)]], names)

    return map_batches(vectors.select(F.col("vec_id").cast("long"), "label", "embedding"), run, f"vec_id long, content binary, buckets array<long>, embedding {kind}")


def near_pairs(units: np.ndarray, starts: np.ndarray, second: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of similar vectors within each group; in a group of two chunks, ``second`` marks one, and only pairs between them count."""
    sizes = np.diff(starts)
    group = np.repeat(np.arange(len(sizes)), sizes)
    two = np.logical_or.reduceat(second, starts[:-1])
    little = np.flatnonzero(sizes[group] <= SMALL)
    for shift in range(1, SMALL):
        a = little[little + shift < len(group)]
        a = a[group[a] == group[a + shift]]
        a = a[~two[group[a]] | (second[a] != second[a + shift])]
        for part in np.array_split(a, len(a) // GATHERED + 1):
            near = np.einsum("ij,ij->i", units[part], units[part + shift]) >= similarity
            yield part[near], part[near] + shift
    for g in np.flatnonzero(sizes > SMALL):
        rows = np.arange(starts[g], starts[g + 1])
        ours, others = (rows[~second[rows]], rows[second[rows]]) if two[g] else (rows, rows)
        for at in range(0, len(ours), PART):
            part = ours[at : at + PART]
            a, b = np.nonzero(units[part] @ units[others].T >= similarity)
            a, b = part[a], others[b]
            yield (a, b) if two[g] else (a[a < b], b[a < b])


def first_reached(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each place, the first place that the links (a, b) lead to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def group_links(rows: pa.Table, similarity: float) -> Iterator[pa.RecordBatch]:
    """``content``, ``links`` and ``root`` of the rows that link within their group; rows of a group stand together."""
    names = rows.column("content").combine_chunks()
    keys = [rows.column(c).to_numpy() for c in ("bucket", "i", "j")]
    change = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    nth, copies, second = (rows.column(c).to_numpy() for c in ("nth", "copies", "second"))
    buckets = np.stack(rows.column("buckets").to_numpy())
    before = np.arange(buckets.shape[1]) < nth[:, None]
    for own, vectors in finite_vectors(rows.column("embedding").combine_chunks()):
        # All vectors of a group have one length, so groups stay whole here.
        starts = np.concatenate([[0], np.flatnonzero(np.add.reduceat(np.append(change, False), own)[:-1] > 0) + 1, [len(own)]])
        links, linked = np.zeros(len(own), np.int64), []
        for a, b in near_pairs(unit(vectors), starts, second[own], similarity):
            x, y = own[a], own[b]
            new = ~((buckets[x] == buckets[y]) & before[x]).any(1)
            a, b, x, y = a[new], b[new], x[new], y[new]
            np.add.at(links, a, copies[y])
            np.add.at(links, b, copies[x])
            linked.append((a, b))
        found = np.flatnonzero(links)
        if len(found):
            root = first_reached(len(own), *(np.concatenate(side) for side in zip(*linked, strict=True)))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(own[found])), pa.array(links[found]), names.take(pa.array(own[root[found]]))], ["content", "links", "root"])


def compared(members: DataFrame, similarity: float) -> DataFrame:
    """``group_links`` of all ``members``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < GATHERED:
                continue
            rows = pa.Table.from_batches(held)
            keys = [rows.column(c).to_numpy() for c in ("bucket", "i", "j")]
            cut = int(np.all([k == k[-1] for k in keys], axis=0).argmax())  # the last group may go on in the next batch
            if cut:
                yield from group_links(rows.slice(0, cut), similarity)
            held = rows.slice(cut).to_batches()
        if held:
            yield from group_links(pa.Table.from_batches(held), similarity)

    whole = members.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
    return map_batches(whole, run, "content binary, links long, root binary")


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, chunk: int = CHUNK, recall: float = RECALL) -> DataFrame:
    """Each row's ``vec_id``, ``n_links`` (other rows linked directly) and ``component_id``, the smallest id that links lead to.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; only vectors of one label are compared.
    """
    planes, tables = planes_and_tables(vectors.count(), similarity, recall)
    signed = stored(signatures(vectors, planes, tables))
    named = signed.where("content IS NOT NULL")
    contents = stored(named.groupBy("content").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("buckets").alias("buckets")))
    places = contents.select("content", F.posexplode("buckets").alias("nth", "bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    n, own = F.ceil(F.col("size") / chunk), F.pmod(F.xxhash64("content"), F.col("chunks"))
    cut = places.join(shared, "bucket").withColumn("chunks", n).withColumn("own", own)
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    cut = stored(cut.select("content", "bucket", "nth", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).alias("second")))
    whole = named.join(cut.select("content").distinct(), "content", "left_semi").groupBy("content").agg(F.first("embedding").alias("embedding"))
    members = cut.join(whole.join(contents.drop("least"), "content"), "content")
    found = stored(compared(members, similarity))
    groups = components(found.select(F.col("content").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("content").agg(F.sum("links").alias("links"))
    nodes = contents.join(linked, "content", "left").join(groups, F.col("content") == F.col("node"), "left")
    nodes = nodes.select("content", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "content").alias("component"))
    smallest = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    nodes = nodes.join(smallest, "component").select("content", "n_links", "component_id")
    return signed.select("vec_id", "content").join(nodes, "content", "left").select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def similar_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates, their group, and whether it is the one that stays."""
    found = near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
