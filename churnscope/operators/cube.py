"""Churn by several columns with all subtotals, with small groups hidden so that no subtraction reveals them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import DEFAULT_RULE, ChurnRule
from churnscope.functions.encoders import level_code
from churnscope.operators.labeling import churn_flag
from churnscope.session import written_once

COLUMNS = ("tier", "platform", "location")
PLATFORM = r"^[^(]*\(([^;)]*)[;)]"  # of a client string: what stands between the first ( and the next ; or )


def user_groups(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """(user_id, churn, tier, platform, location): one row per user; of several values the greatest counts."""
    platform = F.when(F.col("user_agent").rlike(PLATFORM), F.regexp_extract("user_agent", PLATFORM, 1))
    return clean.groupBy("user_id").agg(
        churn_flag(rule).alias("churn"), F.max(level_code(F.col("level"))).alias("tier"), F.max(platform).alias("platform"), F.max("location").alias("location")
    )


def cube_cells(users: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(by, *columns, users, churned, cell, groups): one row per combination of values of each subset of ``columns``.

    ``groups`` names the totals that a cell takes part in: a cell together with all cells that
    split it by one more column.
    """
    counted = users.cube(*columns).agg(F.count("*").alias("users"), F.sum("churn").alias("churned"), F.grouping_id().alias("without"))
    inside = {c: F.col("without").bitwiseAND(1 << (len(columns) - 1 - k)) == 0 for k, c in enumerate(columns)}

    def name(*left_out: str) -> F.Column:
        """A name for the cell, or for the one above it that lacks a column."""
        return F.to_json(F.array(*[F.when(inside[c] & F.lit(c not in left_out), F.to_json(F.struct(F.col(c).alias("v")))) for c in columns]))

    totals = [F.when(inside[c], F.concat(F.lit(f"{c}:"), name(c))).otherwise(F.concat(F.lit(f"{c}:"), name())) for c in columns]
    by = F.concat_ws(",", *[F.when(inside[c], F.lit(c)) for c in columns])
    return counted.select(by.alias("by"), *columns, "users", "churned", name().alias("cell"), F.array(*totals).alias("groups"))


def hidden_cells(cells: DataFrame, least_users: int) -> DataFrame:
    """The names of the cells to hide: those under ``least_users`` and as few others as keep them from being worked out.

    Where exactly one cell of a total is hidden, the smallest other one is hidden, too, until no
    total has a single hidden cell. Cells that turn out not to be needed for that are shown
    again, the largest first. Each step is a join of the cells with their totals.
    """
    places = written_once(cells.select("cell", "users", F.explode("groups").alias("group")))
    hidden = written_once(cells.where(F.col("users") < least_users).select("cell"))

    def totals() -> DataFrame:
        return places.join(hidden.withColumn("hidden", F.lit(1)), "cell", "left").fillna(0, ["hidden"])

    while True:
        smallest = F.min(F.when(F.col("hidden") == 0, F.struct("users", "cell")))["cell"]
        more = written_once(totals().groupBy("group").agg(F.sum("hidden").alias("n"), smallest.alias("cell")).where("n = 1").select("cell").distinct())
        if more.isEmpty():
            break
        hidden = written_once(hidden.union(more))
    while True:
        state = totals()
        spare = state.join(state.groupBy("group").agg(F.sum("hidden").alias("n")), "group").where("hidden = 1").groupBy("cell", "users").agg(F.min("n").alias("least")).where(
            (F.col("least") > 2) & (F.col("users") >= least_users)
        )
        # One cell per total at a time: showing two together could leave a single hidden one.
        first = places.join(spare.select("cell"), "cell").groupBy("group").agg(F.max(F.struct("users", "cell"))["cell"].alias("best"))
        shown = places.join(spare.select("cell"), "cell").join(first, "group").groupBy("cell").agg(F.min((F.col("cell") == F.col("best")).cast("int")).alias("free")).where("free = 1")
        shown = written_once(shown.select("cell"))
        if shown.isEmpty():
            return hidden
        hidden = written_once(hidden.join(shown, "cell", "left_anti"))


def churn_cube(clean: DataFrame, least_users: int = 5, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """(by, tier, platform, location, users, churned): users and churned users of every group and subtotal.

    ``by`` lists the columns that a row is split by; the others are NULL. Both numbers are NULL in
    hidden cells. Of a cell and the cells that split it by one more column, never exactly one
    is hidden, so no difference gives a hidden number away.
    """
    cells = written_once(cube_cells(user_groups(clean, rule), COLUMNS))
    secret = hidden_cells(cells, least_users).withColumn("secret", F.lit(True))
    shown = F.col("secret").isNull()
    return cells.join(secret, "cell", "left").select("by", *COLUMNS, F.when(shown, F.col("users")).alias("users"), F.when(shown, F.col("churned")).alias("churned"))
