"""Ridge-regularised effects of two kinds of ids, solved over Spark tables.

Every observation belongs to one ``left`` and one ``right`` id. The effects b
and r minimise ``sum (value - b - r)^2 + penalty * (sum b^2 + sum r^2)``. With the
right effects eliminated, the left ones solve a symmetric positive system

    (n_b + penalty) b - sum over the right ids of its rows (n_br * r(b)) = g

which conjugate gradients solve (Hestenes and Stiefel, 1952), scaled by the
diagonal. A round joins the current direction to the observations and sums it
per right id, then joins those sums back; nothing but a few totals reaches the
driver. Ids are numbered first, and the observations lie in buckets of either id,
so that a round shuffles only numbers and sums.

The solver stops on a proven bound of the error. The scaled system differs from
the identity by at most ``q = max n_b/(n_b + penalty) * max n_r/(n_r + penalty)``
in the maximum norm, so no effect is off by more than the largest scaled
residual divided by ``1 - q``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaza.operators.ordered import global_rank
from plaza.session import RoundTables


def left_effects(observed: DataFrame, left: str, right: str, value: str, penalty: float,
                 tolerance: float = 1e-4) -> DataFrame:
    """``(left, rows, total, effect)`` for every left id.

    ``rows`` counts its observations and ``total`` sums ``value``, which should be
    centred. No effect is off by more than ``tolerance``. ``penalty`` must be above 0.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    tables = RoundTables(observed.sparkSession, "effects")
    named = tables.keep(observed.groupBy(F.col(left).alias("left_id"), F.col(right).alias("right_id"))
                        .agg(F.count("*").alias("n"), F.sum(value).alias("s")))
    lefts, rights = (tables.keep(global_rank(named.select(name).distinct(), [F.asc(name)], number, tables))
                     for name, number in (("left_id", "b"), ("right_id", "r")))
    cells = tables.keep(named.join(lefts, "left_id").join(rights, "right_id").select("b", "r", "n", "s"))
    right_sums = tables.keep(cells.groupBy("r").agg(F.sum("n").alias("n_r"), F.sum("s").alias("s_r")))
    weight = (F.col("n") / (F.col("n_r") + penalty)).alias("w")
    links = tables.keep(cells.join(right_sums, "r").select("b", "r", "n", weight, "s", "s_r"))
    pairs = links.count()
    links_by_left = tables.keep_by(links.select("b", "r", "w"), "b", pairs)
    links_by_right = tables.keep_by(links.select("b", "r", "n"), "r", pairs)
    start = tables.keep(links.groupBy("b").agg(
        F.sum("n").alias("rows"), F.sum("s").alias("total"), F.sum(F.col("s") - F.col("w") * F.col("s_r")).alias("g")))
    size = F.col("rows") + penalty
    largest = start.agg(F.max(F.col("rows") / size)).first()[0]
    if largest is None:
        return start.join(lefts, "b").select(F.col("left_id").alias(left), "rows", "total", F.lit(0.0).alias("effect"))
    contraction = largest * right_sums.agg(F.max(F.col("n_r") / (F.col("n_r") + penalty))).first()[0]

    rounds = RoundTables(observed.sparkSession, "effect-rounds")
    residual = F.col("residual")
    totals = [F.sum(residual * residual / size), F.max(F.abs(residual) / size)]
    state = start.select("b", "rows", "total", F.lit(0.0).alias("effect"), F.col("g").alias("residual"),
                         (F.col("g") / size).alias("direction"))
    energy, worst = state.agg(*totals).first()
    while worst > tolerance * (1 - contraction):
        by_right = rounds.keep(links_by_left.join(state.select("b", "direction").hint("merge"), "b").groupBy("r")
                               .agg(F.sum(F.col("w") * F.col("direction")).alias("d_r")))
        shared = (links_by_right.join(by_right.hint("merge"), "r").groupBy("b")
                  .agg(F.sum(F.col("n") * F.col("d_r")).alias("shared")))
        # The direction under the system's matrix.
        image = rounds.keep(state.join(shared.hint("merge"), "b").withColumn("image", size * F.col("direction") - F.col("shared"))
                            .drop("shared"))
        step = energy / image.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        moved = image.select("b", "rows", "total", (F.col("effect") + step * F.col("direction")).alias("effect"),
                             (residual - step * F.col("image")).alias("residual"), "direction")
        before = energy
        energy, worst = moved.agg(*totals).first()
        state = moved.withColumn("direction", residual / size + (energy / before) * F.col("direction"))
        rounds.release(keep_last=1)
    result = tables.keep(state.join(lefts, "b").select(F.col("left_id").alias(left), "rows", "total", "effect"))
    rounds.release(keep_last=0)
    tables.release(keep_last=1)
    return result
