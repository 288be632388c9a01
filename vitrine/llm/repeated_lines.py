"""Removal of repeated passages; those of whole lines are found with a distributed suffix array."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm import passages
from vitrine.llm.storage import release, store


def _lines(docs: DataFrame) -> DataFrame:
    """Each document's lines that are not blank: ``place`` among them, ``name`` and ``words``."""
    lines = F.array_remove(F.transform(F.split("text", "\n"), lambda x: F.trim(x)), "")
    words = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    # the outer form, since Spark works out the array of the other once more to leave out empty ones
    return docs.select("doc_id", "version", F.posexplode_outer(lines).alias("place", "line")).where("line is not null").select(
        "doc_id", "version", "place", F.xxhash64("line").alias("name"), words.alias("words"))


def _ranks(pairs: DataFrame) -> DataFrame:
    """Order-preserving numbers for distinct pairs (``rank``, ``beyond``).

    Sorting cuts the pairs into ranges, one per partition, so the numbers grow
    with the pairs from one partition to the next and none sees them all.
    """
    return store(pairs.distinct().sort("rank", "beyond").withColumn("longer", F.monotonically_increasing_id()))


def repeated(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines in later copies of repeated passages: ``doc_id``, ``version`` and ``gone``, an array of places among the lines that are not blank.

    A suffix is a document from one line on, as far as its lines occur elsewhere
    too.  Prefix doubling ranks all suffixes by their first line, then by two,
    four and more.  Suffixes that share their first n lines form one interval of
    the suffix array with a common prefix of n or more: they agree in the rank
    of their first 2^k lines and in that of the last 2^k of the n.  For each
    suffix, n is the least that makes ``min_words`` words; all but the interval's
    first suffix are later copies, and overlapping copies join to the whole run.
    """
    lines = store(_lines(docs))
    names = lines.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name")
    along = Window.partitionBy("doc_id", "version").orderBy("place")
    again = lines.join(names, "name", "left_semi").repartition("doc_id", "version").dropDuplicates(["doc_id", "version", "place"])
    in_run = Window.partitionBy("doc_id", "version", "run")
    run = in_run.orderBy("place")
    runs = again.withColumn("run", F.col("place") - F.row_number().over(along)).withColumns(
        {"before": F.sum("words").over(run) - F.col("words"), "total": F.sum("words").over(in_run)}).where(F.col("total") >= min_words)
    # a suffix's first min_words words lie in the lines that begin within them
    needed = F.count(F.lit(1)).over(in_run.orderBy("before").rangeBetween(0, min_words - 1))
    suffixes = store(runs.withColumn("needed", needed).select(
        "doc_id", "version", "run", "place", F.col("name").alias("rank"),
        F.when(F.col("total") - F.col("before") >= min_words, F.col("needed")).alias("n")))
    release(lines)
    longest = suffixes.agg(F.max("n")).first()[0] or 0

    copies, length, every = None, 1, suffixes
    while length <= longest:
        last = F.get(F.collect_list("rank").over(run.rowsBetween(0, length - 1)), (F.col("n") - length).cast("int"))
        here = suffixes.withColumn("last", last).where(F.col("n").between(length, 2 * length - 1))
        first = here.groupBy("n", "rank", "last").agg(F.min(F.struct("doc_id", "version", "place")).alias("first"), F.count(F.lit(1)).alias("c"))
        later = store(here.join(first.where("c > 1"), ["n", "rank", "last"]).where(
            F.struct("doc_id", "version", "place") > F.col("first")).select("doc_id", "version", "run", "place", "n"))
        copies = later if copies is None else copies.unionByName(later)
        length *= 2
        if length <= longest:
            # runs in which no suffix needs that many lines are done
            going = suffixes.withColumn("most", F.max("n").over(Window.partitionBy("doc_id", "version", "run"))).where(F.col("most") >= length).drop("most")
            pairs = going.withColumn("beyond", F.coalesce(F.lead("rank", length // 2).over(run), F.lit(-2**63)))
            ranks = _ranks(pairs.select("rank", "beyond"))
            shorter, suffixes = suffixes, store(pairs.join(ranks, ["rank", "beyond"]).drop("rank", "beyond").withColumnRenamed("longer", "rank"))
            release(*([ranks] if shorter is every else [ranks, shorter]))
    if copies is None:
        return suffixes.select("doc_id", "version", F.array("place").alias("gone")).where("false")
    marked = every.select("doc_id", "version", "run", "place").join(
        copies, ["doc_id", "version", "run", "place"], "left")
    reach = F.max(F.col("place") + F.col("n")).over(run.rowsBetween(Window.unboundedPreceding, 0))
    gone = store(marked.withColumn("reach", reach).where("reach > place").groupBy("doc_id", "version").agg(F.collect_list("place").alias("gone")))
    release(*{id(t): t for t in (every, suffixes)}.values())
    return gone


def remove_repeated(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete later copies of passages with at least ``min_words`` words, wherever in a line they begin and end.

    Returns the rows of ``docs`` with ``text`` changed where passages went, and
    ``lines_removed``, the lines that went whole.  The first copy, by doc_id,
    stays.  Passages are compared in two ways: by whole lines without spaces
    around them, where blank lines don't interrupt a passage and words are
    counted by the spaces between them; and by words, whatever white space is
    between them.

    Null and empty texts are unchanged.  Rows equal in doc_id and text are one
    document and get the same text; rows without a doc_id are neither changed nor
    compared.  A column named ``lines_removed`` is replaced.
    """
    rows = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_version"), F.struct("*").alias("row"))
    distinct = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")
    marks = repeated(distinct, min_words).join(passages.repeated(distinct, min_words), ["doc_id", "version"], "full")
    joined = rows.join(marks, (F.col("_id") == F.col("doc_id")) & (F.col("_version") == F.col("version")), "left")
    marked = F.col("gone").isNotNull() | F.col("spans").isNotNull()
    cut = F.udf(lambda text, gone, starts, ends: passages.cut(text, gone, starts, ends, min_words), "text string, lines int", useArrow=True)
    left = joined.withColumn("left", cut(F.when(marked, F.col("row.text")), "gone", "spans.start", "spans.end"))
    text = F.when(marked, F.col("left.text")).otherwise(F.col("row.text"))
    return left.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns if c != "lines_removed"),
                       F.coalesce("left.lines", F.lit(0)).alias("lines_removed"))
