"""Four reports as lines of text, in one run over inputs that are parsed once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.functions.places import in_place_ignore_case
from plaza.operators import graph
from plaza.operators.ranking import top_k
from plaza.plans.friends import requested_pairs
from plaza.session import RoundTables, scratch_path
from plaza.sources import adjacency
from plaza.sources.reviews import rated_reviews
from plaza.sources.tables import read_table
from plaza.sources.text_files import list_text, number_text, pair_key, text_field, write_csv, write_lines


def friend_reports(lines: DataFrame, pairs, k: int, tables: RoundTables) -> dict[str, list]:
    """Common friends of the chosen pairs, and the k pairs that share most."""
    listed = tables.keep(adjacency.listings(lines))
    two_way = tables.keep(graph.two_way_edges(listed))
    # Both reports read the common friends, so they are found once.
    common = tables.keep(graph.common_member_hits(two_way, listed, all_pairs=True))
    chosen, of_chosen = two_way, common
    if pairs is not None:
        wanted = requested_pairs(lines.sparkSession, pairs)
        chosen, of_chosen = graph.select_pairs(two_way, wanted), graph.select_pairs(common, wanted)
    best = top_k(graph.common_member_counts(two_way, listed, hits=common), [F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")], k)
    pair = pair_key(F.col("user_a"), F.col("user_b"))
    return {"mutual_friends": [graph.common_member_lists(chosen, listed, hits=of_chosen), pair, list_text(F.col("mutual_friends"))],
            "top_pairs": [best, pair, F.col("mutual_count")]}


def review_reports(reviews: DataFrame, businesses: DataFrame, place: str, k: int) -> dict[str, list]:
    """The k best rated businesses, and every rating of a business in ``place``."""
    rated = rated_reviews(reviews)
    best = top_k(rated.groupBy("business_id").agg(F.avg("stars").alias("mean")), [F.desc("mean"), F.asc("business_id")], k)
    address, categories = text_field(F.col("full_address")), text_field(F.col("categories"))
    # The k ids are broadcast; of a business with several rows the smallest one speaks.
    details = (businesses.join(F.broadcast(best.select("business_id")), "business_id", "left_semi")
               .groupBy("business_id").agg(F.min(F.struct(address.alias("a"), categories.alias("c"))).alias("d")))
    described = F.concat(F.coalesce(F.concat("d.a", "d.c"), F.lit("")), F.lit(","), number_text(F.col("mean")))
    here = businesses.where(in_place_ignore_case(F.col("full_address"), place)).select("business_id")
    return {"top_businesses": [best.join(details, "business_id", "left"), F.col("business_id"), described],
            "place_ratings": [rated.join(here, "business_id", "left_semi"), F.col("user_id"), number_text(F.col("stars"))]}


def _write(rows: DataFrame, key: Column, value: Column, path: str, layout: str) -> None:
    fields = rows.select(text_field(key).alias("key"), text_field(value).alias("value"))
    if layout == "csv":
        write_csv(fields, path)
    elif layout == "text":
        write_lines(fields.select(F.concat_ws("\t", "key", "value")), path)
    else:
        raise ValueError("layout must be 'text' or 'csv'")


def text_reports(spark: SparkSession, tables_dir: str, pairs=None, k: int = 10, place: str = "Palo Alto",
                 out: str | None = None, layout: str = "text") -> DataFrame:
    """Write four reports and return every line written as ``(report, line)``.

    - ``mutual_friends``: ``a,b<TAB>f1,f2,...`` for ``pairs``, or for all friends;
    - ``top_pairs``: ``a,b<TAB>count`` of the k pairs with most common friends;
    - ``top_businesses``: ``id<TAB>address+categories,mean`` of the k best rated;
    - ``place_ratings``: ``user<TAB>stars`` of every rating in ``place``, in any case.

    Each goes to a folder of its name in ``out`` (by default a new one under the
    work folder), as tab-separated lines or, with ``layout="csv"``, as CSV without a
    header. A folder that exists already stops the run.
    """
    out = out or scratch_path(spark, "text-reports")
    tables = RoundTables(spark, "report-inputs")
    reports = friend_reports(read_table(spark, tables_dir, "friend_lists"), pairs, k, tables)
    reports |= review_reports(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "businesses"), place, k)
    for name, (rows, key, value) in reports.items():
        _write(rows, key, value, f"{out}/{name}", layout)
    tables.release(keep_last=0)
    written = [spark.read.text(f"{out}/{name}").select(F.lit(name).alias("report"), F.col("value").alias("line"))
               for name in reports]
    result = written[0]
    for lines in written[1:]:
        result = result.unionByName(lines)
    return result
