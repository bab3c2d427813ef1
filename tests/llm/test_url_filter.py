"""Dated URL lists against a plain replay of all changes."""

import datetime as dt
import random

from claimlens.llm import url_filter

DAY = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(20)]


def covers(pattern, host, path):
    name, _, below = pattern.partition("/")
    inside = host == name if below else host == name or host.endswith("." + name)
    return inside and (not below or (path + "/").startswith(below + "/"))


def test_replay(spark):
    rnd = random.Random(7)
    hosts, paths = ["a.com", "b.a.com", "c.org", "d.c.org", "com"], ["", "x", "x/y", "xy", "z"]
    changes = [(rnd.choice(["ads", "spam"]), rnd.choice(hosts) + rnd.choice(["", "", "/x", "/x/y"]), rnd.random() < 0.6, rnd.choice(DAY)) for _ in range(120)]
    pages = [(i, rnd.choice(hosts), rnd.choice(paths), rnd.choice(DAY)) for i in range(300)]
    got = url_filter.judge(
        spark.createDataFrame([(i, f"https://www.{h}:80/{p}?q#f", day) for i, h, p, day in pages], "id long, url string, fetched_at date"),
        spark.createDataFrame(changes, "list string, pattern string, listed boolean, changed_at date"))
    got = {r.id: (r.blocked, r.lists) for r in got.collect()}
    for i, host, path, day in pages:
        want = set()
        for name, pattern in {c[:2] for c in changes}:
            seen = [c for c in changes if c[:2] == (name, pattern) and c[3] <= day]
            last = [c[2] for c in seen if c[3] == max(s[3] for s in seen)]
            if last and all(last) and covers(pattern, host, path):
                want.add(name)
        assert got[i] == (bool(want), sorted(want)), (host, path, day)


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, DAY[3]), (2, "http://a.com", None), (3, "", DAY[3]), (4, "A.com", DAY[3]), (4, "A.com", DAY[3])],
                                  "id long, url string, fetched_at date").selectExpr("*", "1 AS key", "2 AS pattern")
    changes = spark.createDataFrame([("l", "HTTP://www.A.com/", True, DAY[1]), ("l", None, True, DAY[1]), (None, "b", True, DAY[1]), ("l", "a.com", None, DAY[2])],
                                    "list string, pattern string, listed boolean, changed_at date")
    assert sorted((r.id, r.blocked) for r in url_filter.judge(pages, changes).collect()) == [(1, False), (2, False), (3, False), (4, True), (4, True)]
    assert not any(r.blocked for r in url_filter.judge(pages, changes.limit(0)).collect())
    assert url_filter.judge(pages.limit(0), changes).count() == 0
