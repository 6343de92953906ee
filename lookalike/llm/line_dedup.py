"""Removal of lines that repeat earlier ones, word for word or nearly so.

A line goes when an earlier line of the corpus has almost the same words: the
Jaccard similarity of their word sets reaches the threshold.  Earlier means a
smaller document id or, within a document, a smaller line number; every line is
judged against the lines as they came in.

The join is exact.  Lines with equal word sets are one set with a first place.
Words are ordered by rarity over all lines, and two similar sets share a word
within a short prefix of that order, so only prefixes are indexed.  What shares a
prefix word is first compared with the earliest few sets there, which settles most of
a large group of near-copies in few comparisons each.  Sets still standing are then
compared with all earlier ones they share a prefix word with, if lengths, the
word's position and a 256-bit summary of both sets allow a match.  The index is many
times larger than its input's sets, so it is made and joined for one part of the words
after the other, and only one part is on disk at a time.

Everything is DataFrame functions.  Words end at white space and are named by
their hashes; lines without words are left alone.  A null text stays null.  Rows
with the same id and text count as one document and keep the same lines; a null
id comes before all others.  Other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .scratch import Scratch

PERCENT = 80
OTHER_SPACE = "\t\n\v\f\r"
HEADS = 4  # sets that all others with the same word are compared with first
SUMMARIES = ("bits0", "bits1", "bits2", "bits3")  # the parts of a set's summary, of 64 bits each
PARTS = 4  # of the index, by word
CLASSES = 1 << 18  # of words, by hash; rarity is counted by class so that its table has a fixed size


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _words(text: Column | str) -> Column:
    """What stands between white space; splitting at one character is much faster than at a pattern."""
    text = F.col(text) if isinstance(text, str) else text
    plain = F.when(text.rlike(f"[{OTHER_SPACE}]"), F.translate(text, OTHER_SPACE, " " * len(OTHER_SPACE))).otherwise(text)
    return F.array_remove(F.split(plain, " "), "")


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, line_no, line`` of every line with a word."""
    parts = docs.where(F.length("text") > 0).select(
        "doc_id", _row_key().alias("row_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return parts.where(F.col("line").rlike(r"\S"))


def rarity_levels(docs: DataFrame) -> Column:
    """A binary constant with one byte for each class of words: how frequent it is, in steps of a factor of 1.4."""
    words = docs.select(F.explode(_words("text")).alias("word"))
    counts = words.groupBy(_word_class(F.xxhash64("word")).alias("class")).agg(F.count(F.lit(1)).alias("n"))
    levels = bytearray(CLASSES)
    for row in counts.select("class", F.floor(2 * F.log2("n")).alias("level")).where("level > 0").collect():  # one row for each class at most
        levels[row["class"]] = row["level"]
    return F.lit(levels)


def _word_class(code: Column) -> Column:
    return F.pmod(code, F.lit(CLASSES))


def word_sets(docs: DataFrame, percent: int) -> DataFrame:
    """For each line its set of words: id, size, a 256-bit summary and the rarest words.

    Words are numbers that sort by rarity.  No filter follows the sorting, as it
    would be pushed below and the words worked out twice.
    """
    levels = rarity_levels(docs)

    def number(word: Column) -> Column:
        code = F.xxhash64(word)
        level = F.ascii(F.substring(levels, (_word_class(code) + 1).cast("int"), F.lit(1)).cast("string"))
        return F.shiftleft(level.cast("long"), 56).bitwiseOR(F.shiftrightunsigned(code, 8))

    words = F.sort_array(F.array_distinct(F.transform(_words("line"), number)))
    size = F.size("words")
    prefix = F.floor((100 - percent) * size / 100).cast("int") + 1
    return _lines(docs).select("doc_id", "row_key", "line_no", words.alias("words")).select(
        "doc_id",
        "row_key",
        "line_no",
        F.xxhash64("words").alias("set_id"),
        size.alias("n"),
        *[_summary("words", part).alias(name) for part, name in enumerate(SUMMARIES)],
        F.slice("words", F.lit(1), prefix).alias("prefix"),
    )


def _summary(words: Column | str, part: int) -> Column:
    """One bit for each word whose number falls into this part of 256; the words of one set that another lacks show in part."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    def add(bits: Column, word: Column) -> Column:
        own = F.shiftright(word, 6).bitwiseAND(len(SUMMARIES) - 1) == part
        return F.when(own, bits.bitwiseOR(F.call_function("shiftleft", one, word.bitwiseAND(63).cast("int")))).otherwise(bits)

    return F.aggregate(words, none, add)


def _may_match(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar, by the words that each must lack of the other."""
    n_a, n_b = F.col(f"{a}n"), F.col(f"{b}n")

    def lacking(x: str, y: str) -> Column:
        return sum(F.bit_count(F.col(f"{x}{c}").bitwiseAND(F.bitwise_not(f"{y}{c}"))) for c in SUMMARIES)

    shared = F.least(n_a - lacking(a, b), n_b - lacking(b, a))
    return (100 + percent) * shared >= percent * (n_a + n_b)


def _set_words(docs: DataFrame, firsts: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_id, words`` of the wanted sets, read again from their first lines."""
    wanted = firsts.select("set_id", "row_key", "line_no").join(sets.distinct(), "set_id", "left_semi")
    lines = _lines(docs).join(wanted, ["row_key", "line_no"])
    return lines.select("set_id", F.array_distinct(_words("line")).alias("words"))


def _similar(a: str, b: str, percent: int) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def _matching(docs: DataFrame, pairs: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """The later sets (``set_id``) of the pairs ``later, earlier`` that are similar indeed."""
    words = _set_words(docs, firsts, pairs.select(F.explode(F.array("later", "earlier")).alias("set_id")))
    for side in ("later", "earlier"):
        pairs = pairs.join(words.select(F.col("set_id").alias(side), F.col("words").alias(f"words_{side}")), side)
    return pairs.where(_similar("words_later", "words_earlier", percent)).select(F.col("later").alias("set_id")).distinct()


def _may_meet(percent: int) -> Column:
    """Whether entries ``x`` and ``y`` of one word can belong to a line and a similar one before it."""
    rest = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    return (
        (F.col("x.word") == F.col("y.word"))
        & (F.struct("y.doc", "y.line") < F.struct("x.doc", "x.line"))
        & ((100 + percent) * (rest + F.least("x.at", "y.at")) >= percent * (F.col("x.n") + F.col("y.n")))
        & _may_match("x.", "y.", percent)
    )


def _matching_any(docs: DataFrame, known: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """The sets not yet ``settled`` that are similar to any earlier one.

    Those that may have a partner, and the partners, are found first.  These few get their
    words, so that pairs which are not similar never leave the join.  What the parts of the
    index are made from is stored, as each part would work it out again.
    """
    standing = scratch.again(known).where(F.col("settled").isNull())

    def later_ones(part: int) -> DataFrame:
        x, y = _entries(standing, part).alias("x"), _entries(known, part).alias("y")
        return x.join(y, _may_meet(percent), "left_semi").select("set_id")

    later = _by_parts(later_ones, scratch)
    asking = scratch.write(standing.join(later, "set_id", "left_semi"))

    def earlier_ones(part: int) -> DataFrame:
        x, y = _entries(asking, part).alias("x"), _entries(known, part).alias("y")
        return y.join(x, _may_meet(percent), "left_semi").select("set_id")

    earlier = _by_parts(earlier_ones, scratch)
    words = scratch.write(_set_words(docs, known, later.unionByName(earlier)))
    asked = scratch.write(known.join(earlier, "set_id", "left_semi").join(words, "set_id"))
    askers = scratch.write(asking.join(scratch.again(words), "set_id"))

    def similar_ones(part: int) -> DataFrame:
        x, y = _entries(askers, part, "words").alias("x"), _entries(asked, part, "words").alias("y")
        pairs = x.join(y, _may_meet(percent) & _similar("x.words", "y.words", percent))
        return pairs.select(F.col("x.set_id").alias("set_id"))

    found = _by_parts(similar_ones, scratch)
    scratch.remove(later, asking, earlier, words, asked, askers)
    return found


def _by_parts(find: Callable[[int], DataFrame], scratch: Scratch) -> DataFrame:
    """The distinct rows found in all parts of the index, searched one after the other."""
    parts = [scratch.write(find(part).distinct()) for part in range(PARTS)]
    found = scratch.write(reduce(DataFrame.unionByName, parts).distinct())
    scratch.remove(*parts)
    return found


def _entries(sets: DataFrame, part: int, *others: str) -> DataFrame:
    """One row for each set and word of its prefix that belongs to this part of the index."""
    return sets.select(
        "set_id", F.col("doc_id").alias("doc"), F.col("line_no").alias("line"), "n", *SUMMARIES, *others,
        F.posexplode("prefix").alias("at", "word"),
    ).where(F.pmod("word", F.lit(PARTS)) == part)


def first_comparisons(entries: DataFrame, percent: int) -> DataFrame:
    """The pairs ``later, earlier`` of sets with the earliest ones that share a prefix word, if they can match."""
    in_order = Window.partitionBy("word").orderBy("doc", "line", "set_id")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = F.struct("doc", "line", "set_id", "n", *SUMMARIES)
    heads = F.array(*[F.nth_value(found, i + 1).over(whole) for i in range(HEADS)])
    pairs = entries.withColumn("heads", heads).select("doc", "line", "set_id", "n", *SUMMARIES, F.explode("heads").alias("head"))
    earlier = F.struct("head.doc", "head.line") < F.struct("doc", "line")
    return (
        pairs.where(earlier & _may_match("", "head.", percent))
        .select(F.col("set_id").alias("later"), F.col("head.set_id").alias("earlier"))
    )


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``row_key, line_no`` of every line that goes."""
    scratch = Scratch()
    lines = scratch.write(word_sets(docs, percent))
    place = F.struct("doc_id", "line_no", "row_key")
    earliest = lines.groupBy("set_id").agg(F.min(place).alias("first"), *[F.any_value(c).alias(c) for c in ("n", *SUMMARIES, "prefix")])
    firsts = scratch.write(earliest.select("set_id", "first.*", "n", *SUMMARIES, "prefix"))
    places = scratch.write(lines.select("doc_id", "row_key", "line_no", "set_id"))
    scratch.remove(lines)
    heads = _by_parts(lambda part: first_comparisons(_entries(firsts, part), percent), scratch)
    settled = scratch.write(_matching(docs, heads, firsts, percent))
    known = scratch.write(firsts.join(settled.withColumn("settled", F.lit(True)), "set_id", "left"))
    scratch.remove(heads, firsts)
    others = _matching_any(docs, known, percent, scratch)
    similar = settled.unionByName(others)
    verdicts = known.select("set_id", F.struct("doc_id", "line_no").alias("first")).join(
        similar.select("set_id", F.lit(True).alias("similar")), "set_id", "left"
    )
    judged = places.join(verdicts, "set_id")
    later = F.col("first") < F.struct("doc_id", "line_no")
    gone = materialize(judged.where(later | F.col("similar")).select("row_key", "line_no"))
    scratch.remove(places, known, settled, others)
    return gone


def drop_repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without the lines that go, and ``n_dropped_lines``, their number."""
    gone = repeated_lines(docs, percent).groupBy("row_key").agg(F.collect_set("line_no").alias("gone"))
    rows = docs.select(F.struct("*").alias("row"), _row_key().alias("row_key")).join(gone, "row_key", "left")
    kept = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return rows.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped_lines"))


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and how many went."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_dropped_lines", "text")
