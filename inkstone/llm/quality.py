"""Quality rules: text statistics in Spark SQL and a decision list learned from labelled documents.

Fixed limits come first (too few words, too much repetition). Then rules learned
by sequential covering: a rule is a conjunction of thresholds that grows on one
part of the labelled documents, one condition at a time, until it covers almost
only bad ones, and is pruned on the other part; covered documents are set aside
and the next rule is grown. The list becomes one ordered ``when`` expression,
so applying it needs neither Python nor a join.

A null text has no words. Without labels of both kinds there are no learned
rules, and the fixed limits decide alone. Repeated rows are judged one by one,
and the columns of a filtered table may have any names.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.corpus import documents
from inkstone.sources.tables import read_table

LEAST_WORDS = 50
#: Percent of words in repeated 3-word windows that a document may have.
MOST_REPEATED = 50
#: Labelled documents used for learning at most: those whose ids have the smallest hashes.
LABELLED_ROWS = 10_000
#: A rule must be right about so many of the bad documents that it covers, and cover as many.
PRECISION, LEAST_COVERED = 0.97, 5
RULES, CONDITIONS, THRESHOLDS = 8, 3, 24


def with_statistics(rows: DataFrame, text: str = "text") -> DataFrame:
    """``row``, a struct of all columns of ``rows``, and the statistics of its text.

    ``n_repeat_words`` counts words inside 3-word windows that occur twice or
    more: windows are sorted by hash, equal neighbours give the repeated places,
    and the places, sorted again, tell how many words they cover together.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = rows.select(F.struct("*").alias("row"), F.array_remove(F.split(whole, r"[ \t-\r]+"), "").alias("words"), whole.alias("whole"))
    lines = F.filter(F.split("whole", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    window = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    places = F.when(F.size("words") > 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    count = lambda pattern: F.regexp_count("whole", F.lit(pattern)).cast("long")
    counted = rows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count(r"[A-Z]").alias("n_capitals"),
        count(r"!").alias("n_exclaimed"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        lines.alias("lines"),
        F.transform(places, lambda i: F.struct(window(i).alias("hash"), i.alias("place"))).alias("windows"),
    )
    some = F.size(F.array_distinct("windows.hash")) < F.size("windows")
    nothing = F.array().cast("array<struct<hash:bigint,place:int>>")
    counted = counted.withColumn("windows", F.when(some, F.sort_array("windows")).otherwise(nothing))
    same = lambda w, i: w["hash"].eqNullSafe(F.get("windows", i)["hash"])
    repeated = F.filter("windows", lambda w, i: same(w, i - 1) | same(w, i + 1))
    counted = counted.withColumn("repeated", F.sort_array(F.transform(repeated, lambda w: w["place"])))
    steps = F.zip_with("repeated", F.slice("repeated", 2, F.greatest(F.size("repeated"), F.lit(1))), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    found = F.struct(
        "n_words", "word_chars", "n_symbols", "n_capitals", "n_exclaimed", "n_distinct_words",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(steps, F.lit(0), lambda total, step: total + step).cast("long").alias("n_repeat_words"),
    )
    # Filters on the counts stay above a generator; pushed below it, they would repeat the counting many times over.
    return counted.select("row", F.inline(F.array(found)))


#: What rules may look at, as expressions over the statistics.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclaimed_per_word": "n_exclaimed / greatest(n_words, 1)",
    "capitals_share": "n_capitals / greatest(word_chars, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines": "n_dup_lines",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def base_failed() -> Column:
    return F.expr(f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {MOST_REPEATED} * n_words")


def labelled_statistics(texts: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> DataFrame:
    """Features and ``bad`` of at most ``most`` labelled documents, in an order that depends on their ids alone."""
    chosen = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", (F.col("quality") == 0).alias("bad"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(most)
    # The limit bounds the side that is sent to all tasks.
    rows = with_statistics(texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    features = [F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]
    return rows.where(~base_failed()).select("row.doc_id", "row.bad", *features)


def learn_rules(rows: list) -> list[Rule]:
    """An ordered list of rules that find bad documents among labelled feature rows.

    Sets of rows are the bits of integers: a condition's rows are found once, and
    a conjunction is an ``&``.
    """
    rows = sorted(rows, key=lambda r: r["doc_id"])
    bits = lambda test: int("".join("1" if test(r) else "0" for r in rows) or "0", 2)
    bad = bits(lambda r: r["bad"])
    pruning = int(("001" * len(rows))[: len(rows)] or "0", 2)
    left = (1 << len(rows)) - 1
    conditions: dict[Condition, int] = {}
    for name in FEATURES:
        values = sorted(r[name] for r in rows)
        for threshold in sorted({values[len(values) * k // THRESHOLDS] for k in range(THRESHOLDS)} if values else ()):
            above = bits(lambda r: r[name] > threshold)
            conditions[Condition(name, True, threshold)] = above
            conditions[Condition(name, False, threshold)] = left & ~above
    precision = lambda covered: (covered & bad).bit_count() / max(1, covered.bit_count())
    rules: list[Rule] = []
    while len(rules) < RULES:
        covered, rule = left & ~pruning, ()
        while len(rule) < CONDITIONS and precision(covered) < 1:
            # The gain of a condition: bad rows kept, times how much purer the rows become.
            gain = lambda c: (covered & conditions[c] & bad).bit_count() * (precision(covered & conditions[c]) - precision(covered))
            best = max(conditions, key=gain, default=None)
            if best is None or gain(best) <= 0:
                break
            rule, covered = (*rule, best), covered & conditions[best]
        whole = lambda some: _all(left, (conditions[c] for c in some))
        while len(rule) > 1 and precision(whole(rule[:-1]) & pruning) >= max(PRECISION, precision(whole(rule) & pruning)):
            rule = rule[:-1]
        found = whole(rule)
        if not rule or (found & bad).bit_count() < LEAST_COVERED or precision(found) < PRECISION or precision(found & pruning) < PRECISION:
            break
        rules.append(tuple(_with_margin(c, [r[c.feature] for i, r in enumerate(reversed(rows)) if (found & bad) >> i & 1]) for c in rule))
        left &= ~found
    return rules


def _with_margin(condition: Condition, bad_values: list[float]) -> Condition:
    """The threshold moved halfway to where it would still cover 95 % of these bad documents."""
    edge = sorted(bad_values, reverse=not condition.above)[len(bad_values) // 20]
    return replace(condition, threshold=(condition.threshold + edge) / 2)


def _all(rows: int, sets) -> int:
    for one in sets:
        rows &= one
    return rows


def verdict(rules: list[Rule]) -> Column:
    """Whether a document with these statistics stays: the first rule that covers it decides."""
    kept = F.when(base_failed(), False)
    for rule in rules:
        kept = kept.when(F.expr(" AND ".join(c.sql() for c in rule)), False)
    return kept.otherwise(True)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document, whether it fails the fixed limits, and whether it stays."""
    texts = documents(spark, tables_dir)
    rules = learn_rules(labelled_statistics(texts, read_table(spark, tables_dir, "labels")).collect())
    return with_statistics(texts).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), verdict(rules).alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules let stay, with all their columns."""
    rules = learn_rules(labelled_statistics(docs, labels).collect())
    return with_statistics(docs).where(verdict(rules)).select("row.*")
