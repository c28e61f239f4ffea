"""Find personal data in texts: exact formats first, then candidates judged by boosted trees.

Email addresses, IP addresses, card and phone numbers have formats that decide
by themselves.  Broader generators then propose number groups and long mixed
tokens wherever they may be; small decision trees, boosted on written examples,
weigh each candidate's format and the words before it.  The score from which a
candidate counts is set on examples that the trees haven't seen.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import saved

#: Kinds decided by format, in the order that breaks ties.  A match starts where a run of its
#: characters does or where the match before it ended, so no text is scanned twice.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generators of candidates, which propose more than is personal.
CANDIDATES = {
    "number": r"(?<![0-9A-Za-z+.(])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}+(?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{16,}+",
}
SPAN = "array<struct<start:int,end:int,value:string>>"
BEFORE = 24


def spans(text: Column, pattern: str) -> Column:
    """Start, end (code points, exclusive) and text of each match, from left to right."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(found.alias("value"), F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(SPAN)
    summed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(F.regexp_like(text, F.lit(pattern)), summed).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits pass the check sum of payment cards."""
    places = F.sequence(F.lit(1), F.length(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(value), i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 0, digit * 2).otherwise(digit)
        return total + doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_like(p, F.lit("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")))
    if kind == "card":
        return luhn(digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def checked(kind: str):
    return lambda span: valid(kind, span["value"])


FEATURES = {
    "length": lambda v, before: F.length(v),
    "digit_share": lambda v, before: F.length(digits(v)) / F.length(v),
    "upper_share": lambda v, before: F.length(F.regexp_replace(v, "[^A-Z]", "")) / F.length(v),
    "changes": lambda v, before: F.regexp_count(v, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]")) / F.length(v),
    "groups": lambda v, before: F.regexp_count(v, F.lit("[0-9]+")),
    "first_digits": lambda v, before: F.length(F.regexp_extract(v, "[0-9]+", 0)),
    "last_digits": lambda v, before: F.length(F.regexp_extract(v, "(?<![0-9])([0-9]++)[^0-9]*+$", 1)),
    "marks": lambda v, before: F.length(F.regexp_replace(v, "[0-9A-Za-z]", "")) / F.length(v),
    "zero": lambda v, before: F.regexp_like(v, F.lit(r"^\(?0")).cast("int"),
    "assigned": lambda v, before: F.regexp_like(before, F.lit(r"""[=:]\s*["']?$""")).cast("int"),
    "secret_word": lambda v, before: F.regexp_like(
        before, F.lit(r"(?i)(token|secret|passw|pwd|bearer|api|key|auth|credential)\w*\W*$")
    ).cast("int"),
    "call_word": lambda v, before: F.regexp_like(
        before, F.lit(r"(?i)(phone|tel|call|fax|mobile|dial|cell)\w*\W*(\w+\W+)?$")
    ).cast("int"),
}


@dataclass
class BoostedTrees:
    """Trees of two levels: (feature, cut, then per side feature, cut, low value, high value)."""

    trees: list[tuple]
    base: float
    least: float

    def score(self, features: list[Column]) -> Column:
        total = F.lit(self.base)
        for feature, cut, *sides in self.trees:
            low, high = (
                F.when(features[f] <= c, float(a)).otherwise(float(b)) for f, c, a, b in sides
            )
            total = total + F.when(features[feature] <= cut, low).otherwise(high)
        return total


def written_examples(n: int = 6000, seed: int = 3) -> list[tuple[str, str, int]]:
    """(text before, candidate, personal or not), made up by rule: no entry is anyone's data.

    Clear formats occur behind any words, and harmless ones also behind words that
    announce personal data, so that neither format nor context decides alone.
    """
    draw = random.Random(seed)

    def chars(alphabet: str, low: int, high: int) -> str:
        return "".join(draw.choice(alphabet) for _ in range(draw.randint(low, high)))

    def groups(*sizes: int, marks: str = " -.") -> str:
        return draw.choice(marks).join(chars(num, k, k) for k in sizes)

    hexa, num, upper, lower = "0123456789abcdef", "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    mixed = lower + upper + num
    word = lambda: chars("aeinorst", 3, 9)
    plain = lambda: f"{word()} {word()}{draw.choice([' ', ' ', ': ', ' = ', ' = ' + chr(34)])}"
    secret = lambda: word() + draw.choice([' token = "', ' api_key = "', ' secret="', " password: ", " key: ", " auth_token: ", " pwd = '", " Bearer "])
    call = lambda: f"{word()} {draw.choice(['call', 'phone', 'tel.', 'fax:', 'mobile'])} "
    any_ = lambda: draw.choice([plain, plain, secret, call])()
    date = lambda: draw.choice(["{0}-{1}-{2}", "{2}.{1}.{0}", "{1}-{2}-{0}", "{0}-{1}-{2} {1}"]).format(
        draw.randint(1900, 2099), f"{draw.randint(1, 12):02}", f"{draw.randint(1, 28):02}"
    )
    personal = [
        lambda: (secret(), chars(draw.choice([hexa, mixed]), 18, 64)),
        lambda: (plain(), chars(mixed, 20, 64)),
        lambda: (plain(), chars(upper + num * 2, 20, 40)),
        lambda: (call(), draw.choice([groups(draw.randint(3, 5), draw.randint(3, 4), draw.randint(3, 4)), groups(3, 4), chars(num, 9, 11)])),
        lambda: (plain(), groups(3, 3, 4)),
        lambda: (plain(), f"({groups(3)}) {groups(3, 4)}"),
        lambda: (plain(), groups(3, 2, 4, marks="- ")),
        lambda: (plain(), f"0{groups(draw.randint(2, 4), draw.randint(6, 8), marks=' -')}"),
    ]
    harmless = [
        lambda: (any_(), chars(draw.choice([lower, upper]), 16, 40)),
        lambda: (any_(), draw.choice("-_/").join(word() for _ in range(draw.randint(4, 7)))),
        lambda: (any_(), "/".join([word(), word(), chars(num, 4, 4), chars(num, 2, 2), word()])),
        lambda: (any_(), "".join(word().title() for _ in range(draw.randint(4, 6)))),
        lambda: (any_(), draw.choice("=-_") * draw.randint(16, 60)),
        lambda: (any_(), date()),
        lambda: (plain(), draw.choice("123456789") + chars(num, 6, 14)),
        lambda: (plain(), draw.choice("123456789") + chars(num, 0, 2) + "".join(f" {groups(3)}" for _ in range(draw.randint(2, 4)))),
        lambda: (plain(), draw.choice(" -").join(str(draw.randint(1000, 9999)) for _ in range(draw.randint(2, 3)))),
        lambda: (plain(), f"97{groups(1, 1, 2, 6, 1, marks='-')}"),
        lambda: (draw.choice([plain(), f"{word()} commit "]), chars(hexa, *draw.choice([(32, 32), (40, 40), (64, 64)]))),
        lambda: (plain(), "-".join(chars(hexa, k, k) for k in (8, 4, 4, 4, 12))),
        lambda: (plain(), chars(mixed, 150, 400)),
    ]
    labels = [draw.randrange(2) for _ in range(n)]
    return [(*draw.choice(personal if label else harmless)(), label) for label in labels]


def best_split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[float, int, float, float, float]:
    """Gain, feature, cut and the two leaf values of the best single split."""
    best = (-1.0, 0, 0.0, 0.0, 0.0)
    for f in range(x.shape[1]):
        for cut in np.unique(np.quantile(x[:, f], np.linspace(0.05, 0.95, 19))) if len(x) else []:
            low = x[:, f] <= cut
            g, h = np.array([slope[low].sum(), slope[~low].sum()]), np.array([curve[low].sum(), curve[~low].sum()]) + 1
            if (gain := float((g**2 / h).sum())) > best[0]:
                best = (gain, f, float(cut), *(-0.3 * g / h))
    return best


def train_trees(spark: SparkSession, rounds: int = 40, precision: float = 0.99) -> BoostedTrees:
    """Boost on two thirds of the examples; the rest set the score that gives ``precision``."""
    rows = saved(spark.createDataFrame(written_examples(), "before string, value string, label int"))
    columns = [f(F.col("value"), F.col("before")).cast("double").alias(n) for n, f in FEATURES.items()]
    table = np.array([list(r) for r in rows.select("label", *columns).orderBy("value").collect()], dtype=float)
    held = np.arange(len(table)) % 3 == 0
    x, y, trees = table[:, 1:], table[:, 0], []
    base = float(np.log(y[~held].mean() / (1 - y[~held].mean())))
    scores = np.full(len(y), base)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-scores))
        slope, curve = p - y, p * (1 - p)
        _, feature, cut, *_ = best_split(x[~held], slope[~held], curve[~held])
        low, sides = x[:, feature] <= cut, []
        for side in (low, ~low):
            own = side & ~held
            _, f, c, a, b = best_split(x[own], slope[own], curve[own])
            scores[side] += np.where(x[side, f] <= c, a, b)
            sides.append((f, c, a, b))
        trees.append((feature, cut, *sides))
    order = np.argsort(-scores[held])
    right = np.cumsum(y[held][order]) / np.arange(1, held.sum() + 1)
    last = int(np.flatnonzero(right >= precision).max(initial=0))
    return BoostedTrees(trees, base, max(float(scores[held][order][last]), 0.0))


def judged(text: Column, kind: str, model: BoostedTrees) -> Column:
    """Candidates of a kind that the trees take for personal data."""

    def weighed(span: Column) -> Column:
        before = F.substring(text, F.greatest(span["start"] - BEFORE, F.lit(0)) + 1, F.least(span["start"], F.lit(BEFORE)))
        features = F.array(*[f(span["value"], before).cast("double") for f in FEATURES.values()])
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), features.alias("features"))

    def personal(span: Column) -> Column:
        return model.score([span["features"][i] for i in range(len(FEATURES))]) >= model.least

    return F.filter(F.transform(spans(text, CANDIDATES[kind]), weighed), personal)


def labelled(kind: str, order: int, found: Column) -> Column:
    return F.transform(
        found, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def written(found: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """One row per document: doc_id, a count per format kind, ``base`` and ``found``.

    ``base`` lists the spans that their format decides, ``found`` also those the
    trees add, which never overlap a base span; both are sorted arrays of
    (start, order, end, kind).  Null and empty texts have none.  Every step is a
    column expression over one document, so nothing is shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    for kind, pattern in FORMATS.items():
        rows = rows.withColumn(kind, F.filter(spans(F.col("text"), pattern), checked(kind)))
    for kind in CANDIDATES:
        rows = rows.withColumn(kind, judged(F.col("text"), kind, model))
    base = F.array_sort(F.concat(*[labelled(kind, i, F.col(kind)) for i, kind in enumerate(FORMATS)]))
    rows = rows.withColumn("base", base)
    more = F.concat(*[labelled(kind, len(FORMATS) + i, F.col(kind)) for i, kind in enumerate(CANDIDATES)])
    apart = F.filter(
        more, lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    )
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in FORMATS]
    return rows.select("doc_id", *counts, "base", F.array_sort(F.concat("base", apart)).alias("found"))
