"""SimHash fingerprints of documents and the search for close ones; DataFrame functions only."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import store

#: A fingerprint is this many 64-bit numbers.
NUMBERS = 4
BITS = 64 * NUMBERS
#: Where the blocks that a fingerprint is compared by begin in each number, and their bits.
_CUTS = ((0, 22), (22, 21), (43, 21))
BLOCKS = len(_CUTS) * NUMBERS
#: Documents count as close up to this many differing bits: texts that share 80 % of their 5-word shingles
#: differ in at most about so many, unrelated ones in over 100.
RADIUS = 31
#: Terms of up to this many letters have no weight.
SHORT = 3
#: The lower half of a sum; each sum counts two bits' votes, one in either half.
_LOW = 0xFFFFFFFF


def _terms(text: Column) -> Column:
    return F.split(F.lower(text), r"[\x20\x09-\x0D]+")


def _votes() -> list[Column]:
    """Sums of the terms' weights, per pair of bits of a half fingerprint and in all.

    A term weighs more the longer it is: short words stand in every text.
    """
    letters = F.greatest(F.least(F.length("term"), F.lit(16)), F.lit(SHORT)) - SHORT
    weight = (letters * letters).cast("bigint")
    both = weight.bitwiseOR(F.shiftleft(weight, 32))
    sums = [F.sum(weight).alias("weight")]
    for n in range(NUMBERS // 2):
        bits = F.xxhash64("term", F.col("half"), F.lit(n))
        # all ones where the bit is set; plain bit operations, as checked arithmetic takes far longer
        spread = lambda k: F.shiftright(F.shiftleft(bits, 63 - k), 63)
        for k in range(32):
            mask = spread(k).bitwiseAND(F.lit(_LOW)).bitwiseOR(F.shiftleft(spread(k + 32), 32))
            sums.append(F.sum(both.bitwiseAND(mask)).alias(f"v{n}_{k}"))
    return sums


def _numbers() -> Column:
    """Half a fingerprint: each bit is set if more than half of the weight voted for it."""
    out = []
    for n in range(NUMBERS // 2):
        number = F.lit(0).cast("bigint")
        for k in range(32):
            both = F.col(f"v{n}_{k}")
            for half, place in ((both.bitwiseAND(F.lit(_LOW)), k), (F.shiftrightunsigned(both, 32), k + 32)):
                number = number.bitwiseOR(F.shiftleft((half * 2 > F.col("weight")).cast("bigint"), place))
        out.append(number)
    return F.array(*out)


def distance(a: Column, b: Column) -> Column:
    """Hamming distance of two fingerprints."""
    total = F.lit(0)
    for n in range(NUMBERS):
        total = total + F.bit_count(F.get(a, F.lit(n)).bitwiseXOR(F.get(b, F.lit(n))))
    return total


def written(fingerprint: Column) -> Column:
    """A fingerprint in hexadecimal."""
    return F.concat(*(F.lpad(F.hex(F.get(fingerprint, F.lit(n))), 16, "0") for n in range(NUMBERS)))


def half_fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """Add up the votes of each text's terms; ``keys`` name a row.

    Returns ``keys``, ``half`` (0 and 1) and ``numbers``, that half of the
    fingerprint: Spark compiles an aggregate of up to 100 columns only.  Terms
    without weight are left out, but for the first, which keeps its row.
    """
    terms = texts.select(*keys, F.posexplode(_terms(F.col(text))).alias("at", "term")).where((F.col("at") == 0) | (F.length("term") > SHORT))
    halves = terms.select(*keys, "term", F.explode(F.array(F.lit(0), F.lit(1))).alias("half"))
    return halves.groupBy(*keys, "half").agg(*_votes()).select(*keys, "half", _numbers().alias("numbers"))


def in_order(docs: DataFrame) -> DataFrame:
    """Documents in bins of neighbouring doc_ids, each bin followed by a copy of the next one's first row.

    Adds ``bin`` and ``copy``.  Bins are cut at quantiles of doc_id, four for each
    shuffle partition, so that neighbours can be joined without one sorted
    partition of everything; the last bin ends with the first document.
    """
    spark = docs.sparkSession
    bins = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = docs.agg(F.percentile_approx("doc_id", [k / bins for k in range(1, bins)], 100 * bins).alias("cuts"),
                     F.min("doc_id").alias("first"), F.count_if(F.col("doc_id").isNull()).alias("nameless")).first()
    first = None if known["nameless"] else known["first"]
    cuts = sorted(set(known["cuts"] or []) - {first})
    place = F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda c: c <= F.col("doc_id"))) if cuts else F.lit(0)
    opens = F.col("doc_id").eqNullSafe(F.lit(first))
    before = F.when(opens, F.lit(len(cuts))).when(F.col("doc_id").isin(cuts), F.col("bin") - 1)
    placed = docs.withColumn("bin", place).withColumn("before", before)
    return placed.select(*docs.columns, F.explode(F.filter(F.array(
        F.struct("bin", F.lit(0).alias("copy")), F.struct(F.col("before").alias("bin"), F.lit(1).alias("copy"))),
        lambda x: x["bin"].isNotNull())).alias("at")).select(*docs.columns, "at.bin", "at.copy")


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its second half taken from the next document.

    The edited text replaces the last floor(n/2) code points by the first as
    many (or all) of the next document's, by ascending doc_id, the first
    following the last.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``numbers``, ``edited_numbers`` and ``next_numbers``.

    Null texts count as empty, whose fingerprint is all zeros.  Rows without a
    doc_id come first, and rows of one doc_id follow each other by text; each
    has its own result.  Other columns are ignored.
    """
    rows = in_order(docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")))
    order = Window.partitionBy("bin").orderBy("copy", "doc_id", "text")
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    following = F.coalesce(F.lead("text").over(order), F.lit(""))
    edited = rows.select("bin", "copy", "doc_id", F.row_number().over(order).alias("place"), "text", following.alias("next")).select(
        "bin", "copy", "doc_id", "place", n.cast("bigint").alias("n_chars"), "text",
        F.concat(F.substring("text", F.lit(1), n - half), F.substring("next", F.lit(1), half)).alias("edited"))
    keys = ["bin", "place", "copy", "doc_id", "n_chars", "edited_sha256", "version"]
    versions = edited.select("bin", "place", "copy", "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                             F.explode(F.array(F.struct(F.lit(0).alias("version"), F.col("text")),
                                               F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")))).alias("v"))
    halves = half_fingerprints(versions.select(*keys[:-1], "v.version", "v.text"), keys, "text")
    along = Window.partitionBy("bin").orderBy("place", "version", "half")
    whole = lambda k: F.concat(F.lead("numbers", k).over(along), F.lead("numbers", k + 1).over(along))
    return halves.select("doc_id", "n_chars", "edited_sha256", "version", "half", "copy", whole(0).alias("numbers"),
                         whole(2).alias("edited_numbers"), whole(4).alias("next_numbers")).where(
        "version = 0 and half = 0 and copy = 0").drop("version", "half", "copy")


def _block(x: Column, k: int) -> Column:
    start, bits = _CUTS[k % len(_CUTS)]
    return F.shiftrightunsigned(F.get(x, F.lit(k // len(_CUTS))), start).bitwiseAND(F.lit((1 << bits) - 1))


def _flips(most: int) -> Column:
    """For the block ``table``, all numbers of its size in which at most ``most`` bits are set."""
    masks = lambda bits: [sum(1 << k for k in places) for n in range(most + 1) for places in combinations(range(bits), n)]
    return F.get(F.array(*(F.lit(masks(bits)).cast("array<bigint>") for _, bits in _CUTS)), F.col("table") % len(_CUTS))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """How many documents' fingerprints lie within a Hamming ``radius`` of each query's.

    Both tables have ``numbers``.  Of two fingerprints within the radius, some
    block differs in at most radius / BLOCKS bits.  So one table per block, with
    that block moved to the front, finds every pair when it is asked for each
    query's block with up to so many bits flipped; more than two flips would be
    too many to ask for.  Equal fingerprints are counted once and weighed.
    Returns the distinct ``numbers`` of the queries and ``n_near``, the documents
    of the same fingerprint included.
    """
    if not 0 <= radius < 3 * BLOCKS:
        raise ValueError(f"the radius must be below {3 * BLOCKS}")
    flips = radius // BLOCKS
    tables = lambda x: F.posexplode(F.array(*(_block(x, k) for k in range(BLOCKS)))).alias("table", "front")
    every = prints.groupBy("numbers").agg(F.count(F.lit(1)).alias("n"))
    asked = queries.select("numbers").distinct().select(F.col("numbers").alias("query"), tables(F.col("numbers")))
    flip = F.explode(_flips(flips)).alias("flip")
    probes = asked.select("query", "table", "front", flip).select("query", "table", F.col("front").bitwiseXOR(F.col("flip")).alias("front"))
    # Spark takes the flipped blocks for few rows and would send them all to every executor
    pairs = every.select("numbers", "n", tables(F.col("numbers"))).join(probes.hint("merge"), ["table", "front"])
    # a pair that is found by several blocks counts in the first of them
    apart = lambda k: F.bit_count(_block(F.col("numbers"), k).bitwiseXOR(_block(F.col("query"), k)))
    first = F.coalesce(*(F.when(apart(k) <= flips, k) for k in range(BLOCKS)))
    near = pairs.where((first == F.col("table")) & (distance(F.col("numbers"), F.col("query")) <= radius))
    return near.groupBy(F.col("query").alias("numbers")).agg(F.sum("n").alias("n_near"))


def document_fingerprints(docs: DataFrame, query_every: int = 100) -> DataFrame:
    """The fingerprints of :func:`compare_with_edited` as text, their likeness, and close documents.

    Likeness is the share of equal bits.  ``n_near`` counts, for documents whose
    doc_id is a multiple of ``query_every``, the other documents within the
    search radius; it is null for the rest.
    """
    rows = store(compare_with_edited(docs))
    asked = (F.col("doc_id") % query_every == 0)
    near = within_radius(rows.where(asked), rows).withColumnRenamed("numbers", "query")
    found = rows.where(asked).join(near, F.col("numbers") == F.col("query")).select("*").drop("query")
    columns = [*rows.columns, "n_near"]
    everything = found.select(*columns).unionByName(rows.where(~F.coalesce(asked, F.lit(False))).withColumn(
        "n_near", F.lit(None).cast("bigint")).select(*columns))
    like = lambda other: 1 - distance(F.col("numbers"), F.col(other)) / BITS
    return everything.select("doc_id", "n_chars", "edited_sha256", written(F.col("numbers")).alias("fingerprint"),
                             written(F.col("edited_numbers")).alias("edited_fingerprint"), like("edited_numbers").alias("near_edited"),
                             like("next_numbers").alias("near_next"), (F.col("n_near") - 1).alias("n_near"))
