"""Text and CSV layouts of results: tab-separated lines, header-less CSV and
key/value lines that chained jobs pass between steps.

``single_file=True`` funnels the rows through one task; use it only for
bounded results such as top-k reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def text_field(col: Column) -> Column:
    """Render a column as text; null becomes an empty field, never a shift."""
    return F.coalesce(col.cast("string"), F.lit(""))


def number_text(col: Column) -> Column:
    """A double as the shortest decimal that reads back equal, such as ``5.0``.

    Java before 19 may print one digit too many; 15 decimals are tried first then.
    """
    text, rounded = col.cast("string"), col.cast("decimal(38,15)")
    shorter = F.regexp_replace(rounded.cast("string"), r"(?<=[0-9])0+\z", "")
    return F.when((F.length(text) > 17) & ~text.contains("E") & (rounded.cast("double") == col), shorter).otherwise(text)


def list_text(col: Column) -> Column:
    """Comma-joined list; an empty list gives an empty string."""
    return F.coalesce(F.array_join(col, ","), F.lit(""))


def pair_key(a: Column, b: Column) -> Column:
    """The ``"a,b"`` label of a pair."""
    return F.concat_ws(",", a.cast("string"), b.cast("string"))


def split_pair_key(key: Column) -> tuple[Column, Column]:
    """Inverse of :func:`pair_key`, as two bigint columns."""
    parts = F.split(key, ",", 2)
    return F.get(parts, 0).try_cast("bigint"), F.get(parts, 1).try_cast("bigint")


def tab_lines(*fields: Column) -> Column:
    return F.concat_ws("\t", *[text_field(f) for f in fields])


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists",
                single_file: bool = False) -> None:
    """Write a one-column ``value`` DataFrame as text lines.

    The default mode fails when the folder exists, as chained jobs expect.
    """
    out = lines.select(F.col(lines.columns[0]).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def write_sorted_lines(lines: DataFrame, order: list[Column], path: str,
                       mode: str = "errorifexists") -> None:
    """Write a bounded result as one file of lines in the given order."""
    (lines.repartition(1).sortWithinPartitions(*order)
     .select("value").write.mode(mode).text(path))


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              order: list[Column] | None = None) -> None:
    """Header-less CSV; fields holding commas or quotes are quoted. Fails if the folder exists."""
    out = df
    if single_file:
        out = out.repartition(1)
        if order:
            out = out.sortWithinPartitions(*order)
    (out.write.mode("errorifexists").option("header", "false")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>value`` lines; the split is at the first tab."""
    parts = F.split(F.col("value"), "\t", 2)
    return (spark.read.text(path)
            .select(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value")))
