"""Which pages lead users out: common sequences before leaving, and what each page contributes to cancellations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import DEFAULT_RULE, ChurnRule
from churnscope.operators.labeling import churned_users, is_churn_event
from churnscope.operators.lifecycle import CANCELLING_PAGES
from churnscope.session import gathered, written_once

MOST_PAGES = 2_000  # of the service; the solution needs a square table of them


def visits_before_leaving(clean: DataFrame, rule: ChurnRule, hidden: Sequence[str]) -> DataFrame:
    """Cleaned events on a known page but the ``hidden`` ones, of churned users only those before the first cancellation.

    ``churn`` tells the two groups of users apart. All visits of a user are in one task, so what follows
    per user or session needs no further shuffle.
    """
    known = F.col("page").isNotNull() & ~F.col("page").isin(*hidden)
    first_cancel = F.min(F.when(is_churn_event(rule), F.col("ts_ms"))).over(Window.partitionBy("user_id"))
    # A join with the churned users could deal the visits out again, in a fixed number of tasks.
    events = gathered(clean.where(known | is_churn_event(rule)), clean.count(), "user_id").withColumn("first_cancel_ms", first_cancel)
    visits = events.where(known & F.expr("first_cancel_ms is null or ts_ms < first_cancel_ms"))
    return visits.withColumn("churn", F.col("first_cancel_ms").isNotNull().cast("int"))


def followed_sequences(visits: Iterable[tuple[int, str]], longest: int) -> set[tuple[str, ...]]:
    """All sequences of up to ``longest`` pages that stand in ``visits``, sorted (time, page), at strictly rising times."""
    found: list[set[tuple[str, ...]]] = [{()}, *(set() for _ in range(longest))]
    extended: dict[str, list[int]] = {}  # how many shorter sequences each page has been added to
    for _, together in groupby(visits, key=lambda visit: visit[0]):
        new = []
        for page in {page for _, page in together}:
            sizes = [len(shorter) for shorter in found[:-1]]
            if extended.get(page) != sizes:
                extended[page] = sizes
                new += [(*shorter, page) for group in found[:-1] for shorter in group]
        for sequence in new:
            found[len(sequence)].add(sequence)
    return set().union(*found[1:])


def pages_before_leaving(
    clean: DataFrame, least_share: float = 0.1, longest: int = 3, rule: ChurnRule = DEFAULT_RULE, hidden: Sequence[str] = CANCELLING_PAGES
) -> DataFrame:
    """(pages, churned_share, retained_share): sequences of pages that users follow in their last session.

    A sequence has up to ``longest`` pages, visited one after the other, with others in between or
    not. Only those that ``least_share`` of the churned users follow are kept; they are found
    first, and retained users are searched for these alone. The last session is that of the
    latest visit, before the cancellation for churned users. ``retained_share`` is NULL if
    nobody was retained. A last session is searched by one task, as a list of its visits.
    """
    latest = F.max(F.struct("ts_ms", "session_id")).over(Window.partitionBy("user_id"))["session_id"]
    visits = visits_before_leaving(clean, rule, hidden).select("user_id", "churn", "session_id", "ts_ms", "page", latest.alias("latest"))
    paths = visits.where("session_id = latest").groupBy("user_id", "churn")
    paths = written_once(paths.agg(F.array_sort(F.collect_set(F.struct("ts_ms", "page"))).alias("visits")))

    def counted(churn: int, wanted: frozenset | None) -> DataFrame:
        @F.pandas_udf("array<array<string>>")
        def follow(paths: pd.Series) -> pd.Series:
            found = (followed_sequences(((v["ts_ms"], v["page"]) for v in path), longest) for path in paths)
            return pd.Series([[list(s) for s in own if wanted is None or s in wanted] for own in found], dtype=object)

        return paths.where(F.col("churn") == churn).select(F.explode(follow("visits")).alias("pages")).groupBy("pages").agg(F.count("*").alias("users"))

    sizes = {r.churn: r["count"] for r in paths.groupBy("churn").count().collect()}
    common = written_once(counted(1, None).withColumn("churned_share", F.col("users") / sizes.get(1, 1)).where(F.col("churned_share") >= least_share).drop("users"))
    # Each user follows a bounded number of sequences, and each kept one takes a fixed share of the users.
    wanted = frozenset(tuple(r.pages) for r in common.select("pages").collect())
    stayed = F.coalesce("users", F.lit(0)) / sizes[0] if sizes.get(0) else F.lit(None).cast("double")
    return common.join(counted(0, wanted), "pages", "left").select("pages", "churned_share", stayed.alias("retained_share"))


def page_steps(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE, hidden: Sequence[str] = CANCELLING_PAGES) -> DataFrame:
    """(page, next_page, cancelled, steps, sessions): how often each page follows another within sessions.

    ``page`` is NULL at the start of a session and ``next_page`` at its end, where ``cancelled``
    tells the session of the first cancellation from others. ``sessions`` counts first visits of
    ``page`` in their session. Rows delivered twice count once.
    """
    cancel = churned_users(clean, rule).select("user_id", "first_cancel_ms")
    last = clean.where(is_churn_event(rule)).join(cancel, "user_id").where("ts_ms = first_cancel_ms").select("user_id", "session_id").distinct().withColumn("cancelled", F.lit(True))
    row = F.xxhash64(*clean.columns)
    visits = visits_before_leaving(clean.withColumn("row", row), rule, hidden).select("user_id", "session_id", "ts_ms", "item_in_session", "page", "row")
    path = Window.partitionBy("user_id", "session_id").orderBy("ts_ms", "item_in_session", "page", "row")
    # Copies of a row follow each other in its session, so they need no aggregate over all visits.
    visit = F.struct("ts_ms", "item_in_session", "page", "row")
    visits = visits.withColumn("previous", F.lag(visit).over(path)).where(~visit.eqNullSafe(F.col("previous"))).drop("previous")
    again = F.row_number().over(Window.partitionBy("user_id", "session_id", "page").orderBy("ts_ms", "item_in_session", "row")) > 1
    visits = visits.withColumn("again", again).withColumn("before", F.lag("page").over(path)).withColumn("after", F.lead("page").over(path))
    ends = visits.join(last, ["user_id", "session_id"], "left").withColumn("cancelled", F.coalesce("cancelled", F.lit(False)) & F.col("after").isNull())
    steps = ends.groupBy("page", F.col("after").alias("next_page"), "cancelled").agg(F.count("*").alias("steps"), F.count_if(~F.col("again")).alias("sessions"))
    starts = ends.where("before is null").groupBy(F.col("page").alias("next_page")).agg(F.count("*").alias("steps"))
    return steps.unionByName(starts.select(F.lit(None).cast("string").alias("page"), "next_page", F.lit(False).alias("cancelled"), "steps", F.lit(0).cast("long").alias("sessions")))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """(page, sessions, remaining_share) from the table of ``page_steps``: an absorbing Markov chain, solved once.

    Without a page, those cancellations go that pass through it: the chance of ever
    reaching it times the chance of cancelling from there.
    """
    pages = sorted(steps["page"].dropna().unique(), key=lambda page: page.encode())
    if len(pages) > MOST_PAGES:
        raise ValueError(f"{len(pages)} different pages; at most {MOST_PAGES} can be compared")
    place = {page: k + 1 for k, page in enumerate(pages)}  # 0 is the start
    moves, cancels = np.zeros((len(pages) + 1, len(pages) + 1)), np.zeros(len(pages) + 1)
    for page, after, cancelled, n in steps[["page", "next_page", "cancelled", "steps"]].itertuples(index=False):
        at = place.get(page, 0)
        if after in place:
            moves[at, place[after]] += n
        elif cancelled:
            cancels[at] += n
    total = steps.assign(at=steps["page"].map(place).fillna(0).astype(int)).groupby("at")["steps"].sum().reindex(range(len(pages) + 1), fill_value=1).to_numpy()
    visits = np.linalg.inv(np.eye(len(moves)) - moves / total[:, None])  # expected visits to each state from each
    cancelling = visits @ (cancels / total)
    reached = visits[0] / np.diag(visits)
    share = np.clip(1 - reached * cancelling / cancelling[0], 0, 1) if cancelling[0] > 0 else np.full(len(moves), np.nan)
    return pd.DataFrame({"page": pages, "sessions": [int(steps.loc[steps["page"] == page, "sessions"].sum()) for page in pages], "remaining_share": share[1:]})


def page_removal_effect(clean: DataFrame, rule: ChurnRule = DEFAULT_RULE, hidden: Sequence[str] = CANCELLING_PAGES) -> DataFrame:
    """(page, sessions, remaining_share): the share of cancellations that would remain if sessions ended on reaching a page.

    Sessions are taken for walks in which each step depends on the present page only. The share
    is NULL if nobody cancelled. Only the table of steps between pages comes to the driver.
    """
    found = removal_effects(page_steps(clean, rule, hidden).toPandas())
    rows = [(page, n, None if np.isnan(share) else share) for page, n, share in found.itertuples(index=False)]
    return clean.sparkSession.createDataFrame(rows, "page string, sessions long, remaining_share double")
