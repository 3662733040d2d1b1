"""Song recommendations: what may be in a list, and whether users later play it."""

from __future__ import annotations

from collections import defaultdict

from churnscope.ml.recommend import plays_of, recommend_songs
from churnscope.plans.recommendations import song_recommendation_job
from churnscope.plans.tables import activity_log


def test_lists_hold_unplayed_songs_that_users_play_later(spark, sf001):
    rows = song_recommendation_job(spark, sf001).collect()
    played, later = (
        {(r.user_id, r.song) for r in plays_of(activity_log(spark, sf001, name)).collect()} for name in ("activity_log", "activity_update")
    )
    users, songs = {u for u, _ in played}, {s for _, s in played}
    lists = defaultdict(dict)
    for r in rows:
        lists[r.user_id][r.rank] = r.song
        assert (r.user_id, r.song) not in played and r.heard_later == ((r.user_id, r.song) in later)
    assert lists.keys() == users
    assert all(sorted(x) == list(range(1, 11)) and len(set(x.values())) == 10 for x in lists.values())
    chance = sum(u in users and s in songs for u, s in later - played) / (len(users) * len(songs) - len(played))
    assert sum(r.heard_later for r in rows) / len(rows) >= 5 * chance


def test_lists_are_personal_repeat_and_may_be_short(spark):
    # Two groups of users with songs of their own; made up for the test.
    rows = [(f"u{u}", f"s{u % 2}-{s}", 3) for u in range(12) for s in range(8) if (u // 2 + s) % 5]
    plays = spark.createDataFrame(rows, "user_id string, song string, plays long")
    played, songs = {(u, s) for u, s, _ in rows}, {s for _, s, _ in rows}
    got = recommend_songs(plays, 1, rank=4).collect()
    assert len(got) == 12 and all(r.song.startswith(f"s{int(r.user_id[1:]) % 2}-") for r in got)
    whole = sorted(recommend_songs(plays, 50, rank=4, block_rows=3).collect())
    assert {(r.user_id, r.song) for r in whole} == {(f"u{u}", s) for u in range(12) for s in songs} - played
    assert whole == sorted(recommend_songs(plays, 50, rank=4, block_rows=3).collect())
    assert recommend_songs(plays.where("false")).count() == 0
