"""Personal data in whole texts: fixed patterns, and a trained tagger for the forms that patterns miss.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
with their checks. A character tagger, trained when first needed on made-up
sentences with labelled spans, adds spans in other notations, such as phone
numbers without a plus sign. Every kind holds a digit or an ``@``, so it reads the
surroundings of those characters, which leaves nothing out. Long surroundings are
cut into overlapping windows; where windows overlap, their tag probabilities
are averaged, and one best path is found through the whole stretch.

A null text counts as empty. Rows keep their number and may repeat.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.corpus import documents, map_batches, slices
from inkstone.llm.tagger import Tagger, codes

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP = 64, 32
#: Characters on each side of a digit or @ that the tagger reads.
AROUND = 20
#: The least mean probability of an added span.
SURE = 0.9
TRAINING_WINDOWS, TRAINING_STEPS = 3000, 260

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match may not start inside a run of digits: it would have started with the run.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]+")

Span = tuple[int, int, str]


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def valid_card(text: str) -> bool:
    """14 to 19 digits whose check sum holds."""
    own = [int(d) for d in digits(text)]
    doubled = (sum(divmod(2 * d, 10)) for d in own[-2::-2])
    return 14 <= len(own) <= 19 and (sum(own[-1::-2]) + sum(doubled)) % 10 == 0


def valid_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in re.findall("[0-9]+", text))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost and without overlap within each kind."""
    found: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and (piece := _LOCAL.search(text, max(end, start - 64), start)).start() < start:
            start = piece.start()
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, end, "email"))
        at = text.find("@", max(end, at + 1))
    for kind, pattern, valid in (("ip", _IP, valid_ip), ("card", _CARD, valid_card), ("phone", _PHONE, lambda m: 10 <= len(digits(m)) <= 15)):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _luhn_complete(number: str) -> str:
    return next(number + d for d in "0123456789" if valid_card(number + d))


def labelled_window(chance: np.random.Generator) -> tuple[str, np.ndarray]:
    """A made-up stretch of text and the tag of each character: 0 outside, then first and further ones by kind."""
    pick = lambda *options: options[chance.integers(len(options))]
    number = lambda n: "".join(map(str, chance.integers(0, 10, n)))
    word = lambda: "".join(chance.choice(list("etaoinshrdluéü"), chance.integers(1, 9)))
    phone = lambda: pick("({}) {}-{}", "{}-{}-{}", "+1 ({}) {}-{}", "+49 {} {}{}", "{}.{}.{}", "{} {} {}").format(number(3), number(3), number(4))
    card = _luhn_complete(pick("4", "5", "6") + number(14))
    in_fours = [card[i : i + 4] for i in range(0, 16, 4)]
    parts = [str(chance.integers(0, 256)) for _ in range(4)]
    made = {
        "email": lambda: pick("{}.{}@{}.{}", "{}{}@mail{}.example.{}", "{}_{} @ {}.{}", "{}{}@{}{}").format(word(), number(2), pick("mail", "post", "web"), pick("com", "org", "net")),
        "ip": lambda: pick(".", ".", ". ").join(parts),
        "card": lambda: pick("", " ", "-", ".").join(in_fours),
        "phone": phone,
        "": lambda: pick(number(4), number(16), number(2) + "." + number(2), f"20{number(2)}-0{number(1)}-1{number(1)}", "%x" % chance.integers(1 << 40, 1 << 62), "v" + ".".join(number(3)), number(3) + "," + number(3), word() + number(2), "@" + word(), f"{number(2)}:{number(2)}", number(6)),
    }
    text, tags = "", []
    while len(text) < WINDOW + STEP:
        kind = pick(*KINDS, "", "", "")
        before = " ".join(word() for _ in range(chance.integers(1, 7))) + pick(" ", " ", ", ", ". ", ": ", "\n")
        said = made[kind]()
        own = 1 + 2 * KINDS.index(kind) if kind else 0
        text += before + said + pick(" ", " ", ", ", ". ")
        tags += [0] * len(before) + ([own] + [own + 1] * (len(said) - 1) if kind else [0] * len(said))
        tags += [0] * (len(text) - len(tags))
    start = chance.integers(0, len(text) - WINDOW + 1)
    return text[start : start + WINDOW], np.array(tags[start : start + WINDOW])


@functools.lru_cache(maxsize=1)
def trained_tagger(windows: int = TRAINING_WINDOWS, steps: int = TRAINING_STEPS, seed: int = 11) -> Tagger:
    """The tagger, fitted to a bounded number of labelled windows; equal for equal arguments."""
    chance = np.random.default_rng(seed)
    rows = [labelled_window(chance) for _ in range(windows)]
    tagger = Tagger.untrained(1 + 2 * len(KINDS), 12, 20, seed)
    tagger.train(np.array([codes(t) for t, _ in rows]).T, np.array([tags for _, tags in rows]).T, steps)
    return tagger


def stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text within ``AROUND`` characters of a digit or @."""
    found: list[tuple[int, int]] = []
    for m in _SIGNS.finditer(text):
        start, end = max(0, m.start() - AROUND), min(len(text), m.end() + AROUND)
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def tagged_spans(tagger: Tagger, texts: list[str], at_once: int = 512) -> list[list[Span]]:
    """What the tagger finds in each text, before any check."""
    places = [(i, s, e) for i, text in enumerate(texts) for s, e in stretches(text)]
    chances = [np.full((e - s, 1 + 2 * len(KINDS)), 1e-9) for _, s, e in places]
    windows = [(k, o) for k, (_, s, e) in enumerate(places) for o in range(0, max(1, e - s - (WINDOW - STEP)), STEP)]
    for first in range(0, len(windows), at_once):
        some = windows[first : first + at_once]
        chars = np.zeros((WINDOW, len(some)), np.int64)
        for column, (k, o) in enumerate(some):
            i, s, e = places[k]
            own = codes(texts[i][s + o : min(e, s + o + WINDOW)])
            chars[: len(own), column] = own
        found = tagger.marginals(tagger.scores(chars)[0])[3]
        for column, (k, o) in enumerate(some):
            own = chances[k][o : o + WINDOW]
            own += found[: len(own), column]
    out: list[list[Span]] = [[] for _ in texts]
    for (i, s, _), own in zip(places, chances):
        own /= own.sum(1, keepdims=True)
        path = tagger.best_path(np.log(own))
        starts = [t for t in range(len(path)) if path[t] and (path[t] % 2 or not t or (path[t - 1] + 1) // 2 != path[t] // 2)]
        for start in starts:
            end, inside = start + 1, path[start] + path[start] % 2
            while end < len(path) and path[end] == inside:
                end += 1
            if own[np.arange(start, end), path[start:end]].mean() >= SURE:
                out[i].append((s + start, s + end, KINDS[(path[start] - 1) // 2]))
    return out


def plausible(text: str, kind: str) -> bool:
    """Whether an added span can be of its kind at all."""
    count = len(digits(text))
    if text != text.strip():
        return False
    return {
        "email": lambda: re.fullmatch(r"[^\s@]+ ?@ ?[^\s@]+", text) is not None and text[-1].isalnum(),
        "ip": lambda: re.fullmatch(r"[0-9]+(\. ?[0-9]+){3}", text) is not None and valid_ip(text),
        "card": lambda: valid_card(text) and re.fullmatch(r"[0-9 .-]+", text) is not None,
        "phone": lambda: 10 <= count <= 15 and re.fullmatch(r"[+(]?[0-9][0-9 ().-]+[0-9]", text) is not None and len(text) > count,
    }[kind]()


def all_spans(tagger: Tagger, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the pattern spans and these with the tagger's spans that meet none of them."""
    out = []
    for text, tagged in zip(texts, tagged_spans(tagger, texts)):
        base = pattern_spans(text)
        # A number that a pattern has rejected, or a part of a longer one, isn't added back by another name.
        free = lambda s, e: not any(a < e and s < b for a, b, _ in base) and not text[s - 1 : s].isalnum() and not text[e : e + 1].isalnum()
        more = [(s, e, kind) for s, e, kind in tagged if free(s, e) and plausible(text[s:e], kind)]
        out.append((base, sorted(base + more, key=lambda x: (x[0], KINDS.index(x[2])))))
    return out


def find_personal_data(texts: DataFrame) -> DataFrame:
    """``doc_id``, and as arrays of (kind, start, end) the pattern spans (``base``) and all ``spans``, in code points."""
    tagger = texts.sparkSession.sparkContext.broadcast(trained_tagger().weights)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Tagger(tagger.value)
        for batch in slices(batches):
            found = all_spans(own, [t or "" for t in batch.column(1).to_pylist()])
            columns = [pa.array([[{"kind": k, "start": s, "end": e} for s, e, k in row[i]] for row in found], span) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "base", "spans"])

    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    return map_batches(texts.select(F.col("doc_id").cast("long"), "text"), run, f"doc_id long, base {kind}, spans {kind}")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of personal data by kind in every document, with the places of all spans."""
    found = find_personal_data(documents(spark, tables_dir))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written("base").cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))
