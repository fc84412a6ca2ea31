"""Repeated passages removed, line by line.

A passage is a run of whole lines of at least ``MIN_CHARS`` characters, line
breaks between them included. At every line starts a window: the fewest lines
from there on that are long enough to be a passage. Another one ends at every
line. Any repeated passage, however its lines are cut, is covered to its first
and last line by windows that repeat with it, so looking for repeated windows
finds all of them. Windows that occur more than once in the corpus are found by
hash, compared byte by byte, and removed but for their first occurrence.

Everything is built from Spark functions; only hashes, positions and the texts
of repeated windows are grouped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaza.session import RoundTables

MIN_CHARS = 60
# Words of the bitmap of repeated hashes: one megabyte, whatever the corpus.
BITMAP_WORDS = 1 << 17
# From the start of a line to the first line end that makes a passage.
_WINDOW = f"(?dms)^(?=(.{{{MIN_CHARS}}}.*?)$)"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of an array that is computed once, not once for each element."""
    return F.element_at(F.transform(F.array(value), body), 1)


def line_windows(text: Column) -> Column:
    """Windows of a text as ``array<struct<at: int, text: string>>``.

    Those that start at a line have its number, from 0. Those that end at a line
    have its number from the end, from -1 down, and their text is reversed; they
    are left out if they are one line, which is a window of the first kind too.
    """
    found = F.lit(_WINDOW)
    starting = F.transform(F.regexp_extract_all(text, found, F.lit(1)), lambda w, i: F.struct(i.alias("at"), w.alias("text")))
    ending = F.transform(F.regexp_extract_all(F.reverse(text), found, F.lit(1)),
                         lambda w, i: F.struct((-1 - i).alias("at"), w.alias("text")))
    return F.concat(starting, F.filter(ending, lambda w: F.contains(w["text"], F.lit("\n"))))


def _bit(hashed: Column) -> tuple[Column, Column]:
    """Word of the bitmap and the mask of the hash's bit in it."""
    bit = F.pmod(hashed, F.lit(64 * BITMAP_WORDS))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    return F.floor(bit / 64).cast("int"), mask


def _bitmap(hashes: DataFrame) -> Column:
    """Bitmap of a column ``hash`` as one array value."""
    word, mask = _bit(F.col("hash"))
    filled = hashes.groupBy(word.cast("long").alias("id")).agg(F.bit_or(mask).alias("bits"))
    every = hashes.sparkSession.range(BITMAP_WORDS).join(filled, "id", "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return every.agg(ordered.alias("words")).select(F.transform("words", lambda w: w["bits"]).alias("words")).scalar()


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text column.

    The first occurrence is that of the smallest id, then the earliest line; an
    occurrence that overlaps it stays. Column ``removed_lines`` (replaced if
    present) counts what was cut. Rows that are equal in id and text are treated
    alike. Null texts stay null; a text of which nothing is left becomes empty.
    """
    tables = RoundTables(docs.sparkSession, "line-dedup")
    row = F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"))
    windows = (docs.select(row.alias("doc"), F.explode(line_windows(F.col(text))).alias("w"))
               .select("doc", "w.at", "w.text", F.xxhash64("w.text", F.col("w.at") < 0).alias("hash")))
    repeated = tables.keep(windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"))
    # The texts of repeated windows, grouped by their bytes. The bitmap drops most
    # other texts before they are shuffled to the join that drops the rest.
    word, mask = _bit(F.col("hash"))
    same = tables.keep(windows.where(F.get(_bitmap(repeated), word).bitwiseAND(mask) != 0)
                       .join(repeated, "hash", "left_semi").withColumn("ending", F.col("at") < 0))
    alike = ["hash", "ending", "text"]
    first = tables.keep(same.groupBy(*alike).agg(F.min(F.struct("doc", "at")).alias("first")))
    lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    later = (same.join(first, alike).withColumn("lines", lines)
             .where((F.col("doc") != F.col("first.doc")) | (F.col("at") - F.col("first.at") >= F.col("lines")))
             .groupBy("doc").agg(F.collect_set(F.struct("at", "lines")).alias("__cut")))

    kept = docs.withColumn("__doc", row).join(later.withColumnRenamed("doc", "__doc"), "__doc", "left")

    def left_over(ls: Column) -> Column:
        def covered(c: Column) -> Column:
            start = F.when(c["at"] < 0, F.size(ls) + c["at"] - c["lines"] + 1).otherwise(c["at"])
            return F.sequence(start, start + c["lines"] - 1)
        stay = F.array_except(F.sequence(F.lit(0), F.size(ls) - 1), F.flatten(F.transform("__cut", covered)))
        return F.struct(F.array_join(F.transform(stay, lambda i: F.get(ls, i)), "\n").alias("text"),
                        (F.size(ls) - F.size(stay)).cast("long").alias("removed"))

    rest = F.when(F.col("__cut").isNotNull(), _let(F.split(F.col(text), "\n"), left_over))
    return (kept.withColumn("__rest", rest)
            .withColumn(text, F.when(F.col("__cut").isNull(), F.col(text)).otherwise(F.col("__rest.text")))
            .withColumn("removed_lines", F.coalesce("__rest.removed", F.lit(0).cast("long")))
            .drop("__doc", "__cut", "__rest"))
