"""Personal data and secrets in text, found by weakly supervised labelers; DataFrame functions only."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# The patterns of the four base kinds.  They take the same spans as their plain
# forms, but repeat possessively and begin only where a longer match cannot
# have failed already, so that time stays in proportion to the text.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_HINT = {"email": "@", "phone": "+"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Strings that mix letters and digits: keys, tokens and passwords among them.
CANDIDATE = r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{10,}+"

#: Words that announce a secret.
GAZETTEER = ("api_key", "apikey", "auth", "bearer", "credential", "key", "passphrase", "passwd", "password", "pwd",
             "secret", "token")
#: First letters by which issuers mark their keys.
ISSUERS = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "glpat", "sk_live_", "sk_test_", "xox")

#: What a labeler is taken to say before any data is seen: yes to a secret, yes to another string.
PRIOR_YES, PRIOR_STRENGTH = (0.7, 0.1), 10.0


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    total = F.lit(0)
    for k in range(19):
        digit = F.coalesce(F.substring(digits, k + 1, 1).try_cast("int"), F.lit(0))
        total = total + (digit if k % 2 == 0 else 2 * digit - F.when(digit > 4, 9).otherwise(0))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {"ip": lambda: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
            "card": lambda: F.when(digits.between(14, 19), _luhn(value)).otherwise(False),
            "phone": lambda: digits.between(10, 15)}.get(kind, lambda: F.lit(True))()


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches that pass the kind's test: structs (start, order, kind, end, value).

    Positions are code points, the end exclusive.  They follow from the lengths
    of the matches and of what stands between them.
    """
    order = KINDS.index(kind) if kind in KINDS else len(KINDS)
    element = "struct<start:int,order:int,kind:string,end:int,value:string>"
    none = F.array().cast(f"array<{element}>")
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), end.alias("end"),
                        x["hit"].alias("value")).cast(element)
        good = x["hit"].isNotNull() & _valid(kind, x["hit"])
        return F.struct(end.alias("at"), F.when(good, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    found = F.aggregate(zipped, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda done: done["found"])
    may = F.contains(text, F.lit(_HINT[kind])) if kind in _HINT else text.rlike("[0-9]")
    return F.when(may, found).otherwise(none)


def with_candidates(docs: DataFrame, text: Column) -> DataFrame:
    """Add ``base`` (spans of the four kinds) and ``candidates`` (strings outside them that may be secrets)."""
    found = docs.withColumn("base", F.concat(*(matches(text, k, PATTERNS[k]) for k in KINDS)))
    apart = lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    return found.withColumn("candidates", F.filter(matches(text, "secret", CANDIDATE), apart))


def votes(text: Column, span: Column) -> list[Column]:
    """Each labeler's vote on a candidate: 1 for a secret, else 0."""
    before = F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
    value = span["value"]
    pattern = value.rlike("^(?:[0-9a-f]{16,}|[0-9A-F]{16,}|[A-Z0-9]{16,})$") | value.rlike(f"^(?:{'|'.join(ISSUERS)})")
    listed = F.lower(before).rlike(rf"(?:{'|'.join(GAZETTEER)})[^A-Za-z]*$") | value.rlike(f"^(?:{'|'.join(ISSUERS)})")
    context = before.rlike(r"[=:]\s*[\"']?$")
    return [v.cast("int") for v in (pattern, listed, context)]


def traits(span: Column) -> list[Column]:
    """What the final classifier sees of a candidate: length, share of digits and letter case, as small numbers."""
    value = span["value"]
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return [F.least(F.floor(F.length(value) / 4), F.lit(12)).cast("int"), F.floor(10 * digits / F.length(value)).cast("int"),
            value.rlike("[A-Z]").cast("int") * 2 + value.rlike("[a-z]").cast("int")]


TRAIT_SIZES = (13, 11, 4)


def reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each pattern of votes marks a secret, by expectation-maximisation.

    ``counts`` has the number of candidates per pattern.  The labelers' rates of
    yes for secrets and for other strings are estimated together with the share
    of secrets, from the prior that they are better than chance.
    """
    labelers = range(len(next(iter(counts))))
    share, yes = 0.5, [[PRIOR_YES[0]] * len(labelers), [PRIOR_YES[1]] * len(labelers)]
    chance = {}
    for _ in range(rounds):
        for pattern in counts:
            odds = [p * math.prod(y[k] if pattern[k] else 1 - y[k] for k in labelers) for p, y in ((share, yes[0]), (1 - share, yes[1]))]
            chance[pattern] = odds[0] / (odds[0] + odds[1])
        mass = [sum(n * chance[p] for p, n in counts.items()), sum(n * (1 - chance[p]) for p, n in counts.items())]
        share = (mass[0] + 1) / (sum(mass) + 2)
        for side, prior in enumerate(PRIOR_YES):
            for k in labelers:
                said = sum(n * (chance[p] if side == 0 else 1 - chance[p]) for p, n in counts.items() if p[k])
                yes[side][k] = (said + PRIOR_STRENGTH * prior) / (mass[side] + PRIOR_STRENGTH)
    return chance


def train(docs: DataFrame) -> list[list[float]]:
    """The final classifier: log odds of a secret for each value of each trait and vote pattern.

    All candidates of ``docs`` are counted by votes and traits in one pass; only
    those counts reach the driver, at most one row per combination.
    """
    text = F.coalesce("text", F.lit(""))
    spans = with_candidates(docs.select(text.alias("text")), F.col("text")).select("text", F.explode("candidates").alias("c"))
    v, t = votes(F.col("text"), F.col("c")), traits(F.col("c"))
    rows = spans.select(F.array(*v).alias("votes"), F.array(*t).alias("traits")).groupBy("votes", "traits").count().collect()
    counts = dict.fromkeys(product((0, 1), repeat=3), 0)
    for r in rows:
        counts[tuple(r["votes"])] += r["count"]
    chance = reliabilities(counts)
    tables = [[[1.0, 1.0] for _ in range(n)] for n in TRAIT_SIZES]
    for r in rows:
        p = chance[tuple(r["votes"])]
        for table, value in zip(tables, r["traits"]):
            table[value][0] += p * r["count"]
            table[value][1] += (1 - p) * r["count"]
    odds = []
    for table in tables:
        yes, no = (sum(cell[k] for cell in table) for k in (0, 1))
        odds.append([math.log(a / yes) - math.log(b / no) for a, b in table])
    log_odds = lambda p: math.log(max(p, 1e-9) / max(1 - p, 1e-9))
    return [*odds, [log_odds(chance[p]) for p in product((0, 1), repeat=3)]]


def is_secret(text: Column, span: Column, model: list[list[float]]) -> Column:
    """Whether the trained classifier takes a candidate for a secret."""
    v = votes(text, span)
    index = [*traits(span), v[0] * 4 + v[1] * 2 + v[2]]
    total = F.lit(0.0)
    for table, k in zip(model, index):
        total = total + F.get(F.lit(table), k)
    return total > 0


def find(docs: DataFrame, model: list[list[float]] | None = None) -> DataFrame:
    """Add ``found`` to each row of ``docs``: the spans of personal data in its whole text, in order.

    Spans are structs (start, order, kind, end, value) of the four base kinds,
    all of which stay, and ``secret``, on which the classifier decides (trained
    on ``docs`` if ``model`` is not given).  Null and empty texts have none;
    repeated rows have the same; all columns of ``docs`` are kept, except that
    one named ``found`` is replaced.
    """
    model = model or train(docs)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    spans = with_candidates(rows, F.col("text"))
    secrets = F.filter("candidates", lambda c: is_secret(F.col("text"), c, model))
    spans = spans.select("row", F.array_sort(F.concat("base", secrets)).alias("found"))
    return spans.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "found"), "found")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, model: list[list[float]] | None = None) -> DataFrame:
    """Replace personal data in every text by its kind in brackets; spans that overlap become one."""
    found = find(docs, model)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"])
        fresh = s["start"] >= done["at"]
        mark = F.concat(done["text"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(fresh, mark).otherwise(done["text"]).alias("text"))

    clean = F.aggregate("found", start, step, lambda done: F.concat(
        done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("found") > 0, clean).otherwise(F.col("text"))).select(*docs.columns)
