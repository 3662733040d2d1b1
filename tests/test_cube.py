"""The churn cube agrees with direct counts and gives no hidden number away."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pytest

from churnscope.operators import cube, features
from churnscope.plans import log_reports, tables


def checked(rows: list, users: list, least: int) -> int:
    """Compare all cells with direct counts and the rules for hiding; returns how many cells are hidden."""
    want: dict[tuple, list[int]] = {}
    for user in users:
        for size in range(4):
            for columns in combinations(cube.COLUMNS, size):
                key = (",".join(columns), *(user[c] if c in columns else None for c in cube.COLUMNS))
                want.setdefault(key, []).append(user["churn"])
    got = {(r["by"], r.tier, r.platform, r.location): r for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    hidden = {key for key, r in got.items() if r.users is None}
    assert all((r.users, r.churned) == ((None, None) if key in hidden else (len(want[key]), sum(want[key]))) for key, r in got.items())
    assert {key for key, churn in want.items() if len(churn) < least} <= hidden
    totals: dict[tuple, set] = {}
    for key in got:
        columns = key[0].split(",") if key[0] else []
        for c in cube.COLUMNS:
            above = key if c not in columns else (",".join(x for x in columns if x != c), *(None if x == c else v for x, v in zip(cube.COLUMNS, key[1:], strict=True)))
            totals.setdefault((c, above), set()).add(key)
    assert all(len(cells & hidden) != 1 for cells in totals.values())
    for key in hidden:
        if len(want[key]) >= least:
            assert any(len(cells & hidden) == 2 for cells in totals.values() if key in cells), f"{key} could be shown"
    return len(hidden)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cube_of_the_log(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no tables {folder}")
    clean = tables.cleaned_log(spark, path)
    users = cube.user_groups(clean)
    profile = {r.user_id: (r.churn, r.max_level) for r in features.user_profile(clean).collect()}
    assert {r.user_id: (r.churn, r.tier) for r in users.collect()} == profile
    assert checked(log_reports.churn_cube(spark, path).collect(), users.collect(), 5) > 0


def test_platform_is_the_first_text_in_brackets(spark):
    agents = {"A/5 (X11; Linux) B (Y)": "X11", "A (Mac OS) B": "Mac OS", "A (open": None, "none": None, "()": "", "( b;": " b", None: None}
    log = spark.createDataFrame([(str(k), "Home", "free", a, None) for k, a in enumerate(agents)], "user_id string, page string, level string, user_agent string, location string")
    assert [r.platform for r in cube.user_groups(log).orderBy("user_id").collect()] == list(agents.values())


def test_random_groups(spark):
    draw = np.random.default_rng(9)
    rows = [(str(k), int(draw.random() < 0.3), int(draw.integers(0, 3)), str(draw.choice(["a", "b"])) if draw.random() < 0.9 else None, str(min(draw.zipf(1.6), 9))) for k in range(200)]
    users = spark.createDataFrame(rows, "user_id string, churn int, tier int, platform string, location string")
    for least in (1, 5):
        cells = cube.cube_cells(users, cube.COLUMNS)
        secret = {r.cell for r in cube.hidden_cells(cells, least).collect()}
        shown = [r for r in cells.selectExpr("*", "users as all_users").collect()]
        rows = [type("Row", (dict,), {"__getattr__": dict.__getitem__})(r.asDict() | ({"users": None, "churned": None} if r.cell in secret else {})) for r in shown]
        assert (checked(rows, users.collect(), least) > 0) == (least > 1)
