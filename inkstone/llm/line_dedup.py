"""Lines that repeat across a corpus, up to a few edits: only the first of each class stays.

An edit join over distinct lines. Two lines are similar if one edit leads from one to
the other, or one for every ``CHARS_PER_EDIT`` characters of the shorter line.

With one edit allowed, a line is split into two segments, and one of them must occur
whole in any similar line, at its start or its end. Segments are looked up by the length
of the line they belong to. Where very many lines share a segment, comparing all pairs
would grow with their square; there, the other segment is halved again and again until
few lines agree on all that lies outside a part of it. Lines that agree on all but one
character are similar without further comparison.

With more edits allowed, similar lines still share a run of ``SHARED_RUN`` characters or
more, anywhere in them. Each line is looked up by the smallest hash of every window of that
length (Schleimer et al., 2003, "Winnowing"), so two lines with such a run always meet, and
keys grow with the length of a line alone. Similar lines share many runs, so about half of the keys suffice (see ``run_keys``). Only lines of about the same length that have the run at about the
same place are brought together, so a passage that many lines quote makes few pairs. Where many still meet, a task
compares them and leaves out pairs that are linked already, or that also meet by a smaller key.

Similar lines form classes, also by way of others. The first line of a class by
``doc_id`` and place stays; the others go, in the same document or another.
White space at the ends of a line doesn't count. Lines of fewer than ``LEAST_CHARS``
characters are similar only when equal, and empty lines always stay. A null text stays null. Rows without an id keep their lines; rows with an
equal id are one document for the order of lines, and lose the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstone.llm.components import components
from inkstone.llm.corpus import documents, map_batches, slices, stored, stored_alone
from inkstone.session import ship_package

#: Shorter lines are not compared for edits, as one character can be all that tells them apart.
LEAST_CHARS = 20
#: Lines sharing a segment that are compared in pairs; larger groups are told apart by longer segments.
COMPARED = 16
#: Similar lines may differ by one edit for this many characters.
CHARS_PER_EDIT = 50
#: Lines from this length on may differ by more than one edit.
LONG = 2 * CHARS_PER_EDIT
#: Characters in a row that similar long lines share at least: 2 edits leave 98 of 100 in 3 runs, and longer lines keep longer runs.
SHARED_RUN = 33
#: Characters that are hashed together within a run.
GRAM = 16
#: Long lines sharing a key that are paired by a join; more are compared inside tasks, which hold up to two chunks of them.
PAIRED = 256
CHUNK = 4096
#: Characters whose keys are computed at once.
CHARS_AT_ONCE = 1 << 18
#: Pairs of lines that are compared at once.
PAIRS_AT_ONCE = 1 << 13

_KEYS = ("own_start", "own_end", "shorter_start", "shorter_end")


def _hash(*parts) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(map(str, parts)).encode("utf-8")) - (1 << 63)


def allowed_edits(length: int) -> int:
    """Edits by which a line may differ from a similar one that isn't shorter."""
    return max(1, length // CHARS_PER_EDIT)


def segment_keys(line: str) -> tuple[int | None, ...]:
    """Keys of a line's own two segments, and of those that a line one character shorter would have in it.

    Null for lengths that are compared otherwise.
    """
    n = len(line)
    half, less = n // 2, (n - 1) // 2
    own = (_hash(n, "start", line[:half]), _hash(n, "end", line[half:])) if LEAST_CHARS <= n < LONG else (None, None)
    shorter = (_hash(n - 1, "start", line[:less]), _hash(n - 1, "end", line[n - (n - 1 - less) :])) if LEAST_CHARS < n <= LONG else (None, None)
    return *own, *shorter


def run_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of long lines, and for each key the number of its line, and its first and last place there.

    A run of ``SHARED_RUN`` characters has the same key wherever it occurs. An edit changes that many runs
    of a line at most, so similar lines share all others. Of a line's runs, those with the largest keys
    are left out, one fewer than it shares with any similar line: the smallest key that two similar lines share stays in both.
    Where a line repeats a phrase over and over, places that follow each other closely are one stretch.
    """
    lengths = np.array([len(x) for x in lines])
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").astype(np.uint64)
    hashes = np.zeros(len(codes) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(hashes)]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    window, span, place = SHARED_RUN - GRAM + 1, 1, np.arange(len(hashes), dtype=np.int32)
    while span < window:
        step = min(span, window - span)
        first = hashes[:-step] <= hashes[step:]  # the first of equal ones
        hashes, place, span = np.where(first, hashes[:-step], hashes[step:]), np.where(first, place[:-step], place[step:]), span + step
    number = np.repeat(np.arange(len(lines)), lengths)[: len(hashes)]
    inside = np.arange(len(hashes)) + SHARED_RUN <= np.cumsum(lengths)[number]
    keys, number, place = hashes[inside].view(np.int64), number[inside], place[inside]
    new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    runs, keys, number, place = np.diff(new, append=len(keys)), keys[new], number[new], place[new]
    order = np.lexsort((keys, number))
    whole = lengths - SHARED_RUN + 1
    shared = whole - SHARED_RUN * (lengths // CHARS_PER_EDIT)
    from_here = np.cumsum(whole)[number] - np.cumsum(runs[order]) + runs[order]
    stays = np.where(from_here >= shared[number], keys[order], np.iinfo(np.int64).min)
    largest = np.maximum.reduceat(stays, np.searchsorted(number, np.arange(len(lines))))
    order = order[keys[order] <= largest[number]]
    keys, number, place = keys[order], number[order], place[order]
    apart = (np.diff(keys) != 0) | (np.diff(number) != 0) | (np.diff(place) > lengths[number[1:]] // CHARS_PER_EDIT)
    first, last = np.flatnonzero(np.r_[True, apart]), np.flatnonzero(np.r_[apart, True])
    return keys[first], number[first], np.stack([place[first], place[last]]) - (np.cumsum(lengths) - lengths)[number[first]]


def _agree(a: str, i: int, b: str, j: int) -> int:
    """How many characters are the same in ``a`` from ``i`` on and in ``b`` from ``j`` on."""
    most = min(len(a) - i, len(b) - j)
    if most <= 0 or a[i] != b[j]:
        return 0
    n, step = 1, 8
    while n + step <= most and a[i + n : i + n + step] == b[j + n : j + n + step]:
        n, step = n + step, step * 2
    while step := step // 2:
        if n + step <= most and a[i + n : i + n + step] == b[j + n : j + n + step]:
            n += step
    return n


def within_edits(a: str, b: str, edits: int = 1) -> bool:
    """Whether the edit distance is at most ``edits``.

    For each number of edits, ``reach`` has how far into ``a`` they lead at most, by how
    much farther that is in ``b`` (Landau and Vishkin, 1989).
    """
    gap = len(b) - len(a)
    reach: dict[int, int] = {}
    for spent in range(edits + 1):
        last, reach = reach, {}
        for ahead in range(max(-spent, gap - edits + spent), min(spent, gap + edits - spent) + 1):
            i = max(last.get(ahead, -1) + 1, last.get(ahead - 1, 0), last.get(ahead + 1, -1) + 1)
            i = min(i, len(a), len(b) - ahead)
            reach[ahead] = i = i + _agree(a, i, b, i + ahead)
            if ahead == gap and i == len(a):
                return True
    return False


class Comparison:
    """``within_edits`` for many pairs of ``lines`` at once."""

    def __init__(self, lines: list[str]) -> None:
        self.lengths = np.array([len(x) for x in lines], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        codes = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
        letters = np.repeat(np.arange(len(lines)) * 32, self.lengths) + (codes & 31)
        self.counts = np.bincount(letters, minlength=len(lines) * 32).reshape(-1, 32).astype(np.int32)
        # Characters from each place on: one, and the hashes of 8 and of 64.
        self.ahead = {1: np.r_[codes, np.zeros(2 * 64, np.uint32)]}
        for width in (8, 64):
            parts = self.ahead[width // 8]
            hashes = np.zeros(len(parts), np.uint64)
            for i in range(0, width, width // 8):
                hashes[: len(parts) - i] = hashes[: len(parts) - i] * np.uint64(0x9E3779B97F4A7C15) + parts[i:]
            self.ahead[width] = hashes ^ hashes >> np.uint64(32)

    def _agree(self, x: np.ndarray, y: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many characters are the same from places ``x`` and ``y`` on, up to ``most``."""
        same = np.zeros(len(x), np.int64)
        begun = np.flatnonzero((self.ahead[1][x] == self.ahead[1][y]) & (most > 0))
        for width in (64, 8, 1):
            going = begun
            while len(going):
                at = same[going]
                going = going[(self.ahead[width][x[going] + at] == self.ahead[width][y[going] + at]) & (at < most[going])]
                same[going] += width
        return np.minimum(same, most)

    def within(self, a: np.ndarray, b: np.ndarray, edits: np.ndarray) -> np.ndarray:
        """Whether at most ``edits`` lead from line ``a`` to line ``b``, both given by number."""
        found = np.zeros(len(a), bool)
        # An edit changes the length by one at most, and the counts of characters by two.
        may = np.flatnonzero(np.abs(self.lengths[a] - self.lengths[b]) <= edits)
        for part in np.array_split(may, len(may) // PAIRS_AT_ONCE + 1):
            part = part[np.abs(self.counts[a[part]] - self.counts[b[part]]).sum(axis=1) <= 2 * edits[part]]
            part = part[np.argsort(edits[part], kind="stable")]
            while len(part):
                now = part[-max(1, CHARS_AT_ONCE // (2 * int(edits[part[-1]]) + 3)) :]
                found[now] = self._reached(a[now], b[now], edits[now])
                part = part[: -len(now)]
        return found

    def _reached(self, a: np.ndarray, b: np.ndarray, edits: np.ndarray) -> np.ndarray:
        """``within`` for pairs that are worked on together; ``reach`` has a row for each pair."""
        gap, most = self.lengths[b] - self.lengths[a], int(edits.max())
        found, reach = np.zeros(len(a), bool), np.full((len(a), 2 * most + 3), -1)
        for spent in range(most + 1):
            left = np.flatnonzero(~found & (edits >= spent))
            shifts = np.arange(-spent, spent + 1)
            spare = (edits - spent)[left, None]
            pair, shift = np.nonzero(np.abs(shifts - gap[left, None]) <= spare)
            pair, shift = left[pair], shifts[shift]
            column, ends = shift + most + 1, self.lengths[a[pair]]
            i = np.maximum(np.maximum(reach[pair, column], reach[pair, column + 1]) + 1, reach[pair, column - 1])
            end = np.minimum(ends, self.lengths[b[pair]] - shift)
            i = np.minimum(i, end)
            i += self._agree(self.starts[a[pair]] + i, self.starts[b[pair]] + i + shift, end - i)
            reach[pair, column] = i
            found[pair[(shift == gap[pair]) & (i == ends)]] = True
        return found

    def similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the lines of each pair differ by no more edits than their length allows."""
        return self.within(a, b, np.maximum(1, np.minimum(self.lengths[a], self.lengths[b]) // CHARS_PER_EDIT))


def run_keys_in_parts(lines: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``run_keys`` of some lines after the other, so that memory stays small."""
    piece = np.cumsum([len(x) for x in lines]) // CHARS_AT_ONCE
    for at in np.unique(piece):
        some = np.flatnonzero(piece == at)
        keys, number, places = run_keys([lines[i] for i in some])
        yield keys, some[number], places.astype(np.int32)


def line_places(texts: DataFrame) -> DataFrame:
    """Each line that can go: ``line`` (hash), its segments' keys, ``doc_id`` and ``place``."""
    names = ["line", *_KEYS, "doc_id", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [
                (_hash(line), *segment_keys(line), doc, place)
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for place, line in enumerate(map(str.strip, (text or "").split("\n")))
                if line
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return map_batches(texts.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text"), run, ", ".join(f"{n} long" for n in names))


def long_line_keys(texts: DataFrame) -> DataFrame:
    """``key``, its places from ``at`` to ``until``, ``line`` and its length ``n`` for all long lines that share a key with another line at about the same place.

    Edits shift what follows them, so a run that similar lines share is no farther apart in them than the edits allowed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = list({x for text in batch.column(0).to_pylist() for x in map(str.strip, (text or "").split("\n")) if len(x) >= LONG})
            hashes, lengths = np.array([_hash(x) for x in lines]), np.array([len(x) for x in lines], np.int32)
            for keys, number, places in run_keys_in_parts(lines):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, hashes[number], lengths[number], *places)], ["key", "line", "n", "at", "until"])

    every = map_batches(texts.where("doc_id IS NOT NULL").select("text"), run, "key long, line long, n int, at int, until int")
    beside = Window.partitionBy("key").orderBy("at")
    same = beside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shift = F.floor(F.col("n") / CHARS_PER_EDIT)
    earlier = beside.rowsBetween(Window.unboundedPreceding, -1)
    near = [F.col("at") - F.max("until").over(earlier) <= shift, F.lead("at").over(beside) - F.col("until") <= shift]
    met = every.select("*", F.min("line").over(same).alias("least"), F.max("line").over(same).alias("most"), F.coalesce(near[0], F.lit(False)).alias("after"), F.coalesce(near[1], F.lit(False)).alias("before"))
    return met.where("least <> most AND (before OR after)").select("key", "line", "n", "at", "until").distinct()


def line_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line`` and its ``said`` for the wanted hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = list({x for text in batch.column(0).to_pylist() for x in map(str.strip, (text or "").split("\n")) if len(x) >= LEAST_CHARS})
            yield pa.RecordBatch.from_arrays([pa.array([_hash(x) for x in lines], pa.int64()), pa.array(lines, pa.string())], ["line", "said"])

    every = map_batches(texts.where("doc_id IS NOT NULL").select("text"), run, "line long, said string")
    return every.join(wanted.select("line").distinct(), "line", "left_semi").groupBy("line").agg(F.min("said").alias("said"))


def compared(pairs: DataFrame, said: DataFrame) -> DataFrame:
    """The pairs (a, b) of similar lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, PAIRS_AT_ONCE // 8):
            said = pa.chunked_array([batch.column("said_a"), batch.column("said_b")]).combine_chunks().dictionary_encode()
            number = said.indices.to_numpy()
            near = Comparison(said.dictionary.to_pylist()).similar(number[: batch.num_rows], number[batch.num_rows :])
            yield batch.select(["a", "b"]).filter(pa.array(near))

    side = lambda c: said.select(F.col("line").alias(c), F.col("said").alias(f"said_{c}"))
    return map_batches(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "said_a", "said_b"), run, "a long, b long")


def _meet_before(said: list[str], key: int) -> np.ndarray:
    """For every two lines, whether they also have a smaller key than ``key`` in common, at about the same place."""
    lengths = np.array([len(x) for x in said])
    parts = [(k[k < key], n[k < key], p[:, k < key]) for k, n, p in run_keys_in_parts(said)]
    keys, number, (first, last) = (np.concatenate(c, axis=-1) for c in zip(*parts))
    order = np.argsort(keys, kind="stable")
    met = np.zeros((len(said), len(said)), bool)
    for rows in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        if len(rows) > 1:
            n, starts, ends = number[rows], first[rows], last[rows]
            shift = lengths[n] // CHARS_PER_EDIT
            near = True
            if starts.max() - ends.min() > shift.min():
                near = np.maximum(starts[:, None] - ends, starts - ends[:, None]) <= np.minimum(shift[:, None], shift)
            met[np.ix_(n, n)] |= near
    return met


def _links_within(lines: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) between similar lines among ``line`` and ``said``, which have their key about the same place, from ``at`` to ``until``.

    Lines that are linked already, by way of others, aren't compared. Nor are those that also meet by a smaller key, as they are compared there.
    """
    lines = lines.drop_duplicates(["line", "at"]).sort_values("at", kind="stable")
    at = lines["at"].to_numpy()
    names, number = np.unique(lines["line"].to_numpy(), return_inverse=True)
    said = lines.drop_duplicates("line").set_index("line")["said"].loc[names].tolist()
    keys, _, places = run_keys([said[number[0]]])
    met = _meet_before(said, keys[places[0] == at[0]][0])
    compare = Comparison(said)
    stops = np.searchsorted(at, lines["until"].to_numpy() + compare.lengths[number] // CHARS_PER_EDIT, "right")
    group, found, waiting, pairs = np.arange(len(said)), [], [], 0
    for k, i in enumerate(number):
        others = number[k + 1 : stops[k]]
        others = others[(group[others] != group[i]) & ~met[i, others]]
        waiting.append((np.full(len(others), i), others))
        pairs += len(others)
        if pairs >= PAIRS_AT_ONCE or k == len(number) - 1:
            a, b = (np.concatenate(c) for c in zip(*waiting))
            near = compare.similar(a, b)
            for i, j in zip(a[near], b[near]):
                if group[i] != group[j]:
                    group[group == group[j]] = group[i]
                    found.append((names[i], names[j]))
            waiting, pairs = [], 0
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def links_among_many(members: DataFrame, said: DataFrame) -> DataFrame:
    """Links (a, b) between similar lines with an equal ``key``, which ``size`` lines have: every two chunks of them meet in a task."""
    chunks = F.ceil(F.col("size") / CHUNK)
    chunked = members.select("key", "line", "at", "until", chunks.alias("chunks"), F.pmod(F.xxhash64("line"), chunks).alias("chunk"))
    others = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
    met = chunked.select("*", F.explode(others).alias("other")).where("chunk <> other OR chunks = 1")
    met = met.select("key", "line", "at", "until", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))
    return met.join(said, "line").groupBy("key", "low", "high").applyInPandas(_links_within, "a long, b long")


def crowded_links(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) to compare, and links that need no comparison, among lines that share a segment with many.

    ``windows`` has each line's ``line``, ``said``, ``own`` and the part from ``start`` to
    ``stop`` that may differ. An ``own`` part counts characters of the line itself, another one
    those of a similar line that is one character shorter. Halves of a part are tried in
    turn: a pair that differs in the part differs in one half of it alone.
    """
    pairs = links = windows.select(F.col("line").alias("a"), F.col("line").alias("b")).limit(0)
    while not windows.isEmpty():
        middle = F.floor((F.col("start") + F.col("stop")) / 2).cast("int")
        halves = F.array(F.struct("start", middle.alias("stop")), F.struct(middle.alias("start"), "stop"))
        parts = windows.select("line", "said", "own", F.inline(halves))
        longer = F.when(F.col("own"), 0).otherwise(1)
        outside = F.concat(F.substring("said", F.lit(1), F.col("start")), F.substring("said", F.col("stop") + longer + 1, F.length("said")))
        parts = parts.withColumn("key", F.xxhash64("start", "stop", outside))
        groups = parts.groupBy("key").agg(F.count("*").alias("size"), F.min(F.when(F.col("own"), F.col("line"))).alias("first")).where("size > 1 AND first IS NOT NULL")
        parts = stored(parts.join(groups, "key"))
        pairs = pairs.union(pairs_of(parts.where(F.col("size") <= COMPARED)))
        many = parts.where(F.col("size") > COMPARED)
        single = many.where("stop - start <= 1")
        links = links.union(single.where("own AND line <> first").select("line", "first"))
        # A longer line links with the one that is left when it loses a character of its part.
        lost = F.explode(F.array("start", "stop"))
        less = single.where("NOT own").select("line", "said", lost.alias("lost"))
        less = less.select("line", F.concat(F.substring("said", F.lit(1), F.col("lost")), F.substring("said", F.col("lost") + 2, F.length("said"))).alias("said"))
        links = links.union(less.join(single.where("own").select("said", F.col("line").alias("b")).distinct(), "said").select("line", "b"))
        windows = many.where("stop - start > 1").select(windows.columns)
    return pairs, links


def pairs_of(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of lines with an equal ``key``, which at least one of the two has as its ``own``."""
    few = members.select("key", "own", "line")
    other = few.select("key", F.col("own").alias("other_own"), F.col("line").alias("b"))
    return few.join(other, "key").where("line < b AND (own OR other_own)").select(F.col("line").alias("a"), "b")


def by_length(members: DataFrame) -> DataFrame:
    """``members`` with keys that hold for a range of lengths only, and the ``size`` of each key.

    Lines that are similar by length are in one range or in two that follow each other, so
    each line has the key of its ``own`` range and of the next one.
    """
    span = F.floor(F.log("n") / F.log(F.lit(1 + 1.5 / CHARS_PER_EDIT)))
    ranges = F.array(F.struct(span.alias("range"), F.lit(True).alias("own")), F.struct((span + 1).alias("range"), F.lit(False).alias("own")))
    ranged = members.select("key", "line", "n", "at", "until", F.inline(ranges)).withColumn("key", F.xxhash64("key", "range"))
    same = Window.partitionBy("key")
    return ranged.select("key", "own", "line", "n", "at", "until", F.count("*").over(same).alias("size"), F.max("own").over(same).alias("any_own")).where("size > 1 AND any_own")


def long_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of long lines with an equal ``key`` whose lengths, and whose places of it, differ by no more than the edits allowed."""
    few = members.select("key", "own", "line", "n", "at", "until")
    other = few.select("key", F.col("own").alias("other_own"), F.col("line").alias("b"), F.col("n").alias("other_n"), F.col("at").alias("other_at"), F.col("until").alias("other_until"))
    apart = F.greatest(F.abs(F.col("n") - F.col("other_n")), F.col("at") - F.col("other_until"), F.col("other_at") - F.col("until"))
    near = apart <= F.floor(F.least("n", "other_n") / CHARS_PER_EDIT)
    return few.join(other, "key").where("line < b AND (own OR other_own)").where(near).select(F.col("line").alias("a"), "b")


def repeated_places(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``places``, the numbers of its lines that aren't the first of their class."""
    return stored_alone(texts.sparkSession, lambda: _repeated_places(texts))


def _repeated_places(texts: DataFrame) -> DataFrame:
    every = stored(line_places(texts))
    lines = stored(every.groupBy("line", *_KEYS).agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")))
    keys = F.array(*(F.struct(F.col(k).alias("key"), F.lit(k.startswith("own")).alias("own"), F.lit(k.endswith("start")).alias("at_start")) for k in _KEYS))
    keyed = lines.select("line", F.inline(keys)).where("key IS NOT NULL")
    groups = keyed.groupBy("key").agg(F.count("*").alias("size"), F.max("own").alias("any_own")).where("size > 1 AND any_own").drop("any_own")
    members = stored(keyed.join(groups, "key"))
    long = stored(by_length(long_line_keys(texts)))
    crowd = long.where(F.col("size") > PAIRED)
    pairs = stored(pairs_of(members.where(F.col("size") <= COMPARED)).union(long_pairs(long.where(F.col("size") <= PAIRED))).distinct())
    many = members.where(F.col("size") > COMPARED)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).union(many.select("line")).union(crowd.select("line"))
    said = stored(line_texts(texts, wanted))
    length = F.length("said") - F.when(F.col("own"), 0).otherwise(1)
    half = F.floor(length / 2).cast("int")
    start, stop = F.when(F.col("at_start"), half).otherwise(0), F.when(F.col("at_start"), length).otherwise(half)
    closer, links = crowded_links(stored(many.join(said, "line").select("line", "said", "own", start.alias("start"), stop.alias("stop"))))
    links = compared(pairs.union(closer).distinct(), said).union(links).union(links_among_many(crowd, said))
    classes = components(links)
    named = lines.join(classes, F.col("line") == F.col("node"), "left").select("line", "first", "n", F.coalesce("component", "line").alias("class"))
    firsts = named.groupBy("class").agg(F.min("first").alias("stays"), F.sum("n").alias("total")).where("total > 1")
    repeated = named.join(firsts, "class").select(F.col("line").alias("same"), "stays")
    gone = every.join(repeated, F.col("line") == F.col("same")).where(F.struct("doc_id", "place") != F.col("stays"))
    return gone.groupBy("doc_id").agg(F.collect_set("place").alias("places"))


def _cut_lines(texts: pd.Series, places: pd.Series) -> pd.Series:
    def left(text, gone):
        gone = set(gone.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([text if text is None or gone is None else left(text, gone) for text, gone in zip(texts, places)], dtype=object)


def cut_repeated_lines(docs: DataFrame) -> DataFrame:
    """``row``, a struct of all columns, the ``left`` text without repeated lines, and ``n_removed``."""
    ship_package(docs.sparkSession)
    places = repeated_places(docs.select("doc_id", "text"))
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(places, F.col("row.doc_id") == F.col("doc_id"), "left")
    left = F.pandas_udf(_cut_lines, "string")("row.text", "places")
    return joined.select("row", left.alias("left"), F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_removed"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``.

    A document whose last words go this way is dropped, as all of it stays elsewhere.
    """
    cut = cut_repeated_lines(docs).where(F.col("n_removed").eqNullSafe(0) | F.col("left").rlike(r"\S"))
    return cut.select(*(F.col("left").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that repeat, and how many lines it had and lost."""
    cut = cut_repeated_lines(documents(spark, tables_dir))
    n_lines = F.size(F.split(F.coalesce("row.text", F.lit("")), "\n")).cast("long")
    return cut.select("row.doc_id", F.coalesce("left", F.lit("")).alias("text"), n_lines.alias("n_lines"), "n_removed")
