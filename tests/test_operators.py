"""Custom operators against brute-force Python versions on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from radarline.operators.episodes import episodes
from radarline.operators.graph import connected_components
from radarline.operators.interval_join import interval_left_join
from radarline.operators.intervals import union_length_per_week

BASE = dt.datetime(2024, 1, 20)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

plates = st.sampled_from(["P1", "p1 ", "P2", None])
minutes = st.integers(min_value=0, max_value=5 * 24 * 60)


def at(m: int | None) -> dt.datetime | None:
    return None if m is None else BASE + dt.timedelta(minutes=m)


@SETTINGS
@given(events=st.lists(st.tuples(plates, st.one_of(st.none(), minutes)), max_size=12),
       sessions=st.lists(st.tuples(plates, st.one_of(st.none(), minutes), st.one_of(st.none(), minutes)),
                         max_size=8))
def test_interval_join_equals_nested_loop(spark, events, sessions):
    ev = spark.createDataFrame([(i, p, at(m)) for i, (p, m) in enumerate(events)],
                               "id long, cd_placa string, t timestamp_ntz")
    ss = spark.createDataFrame([(j, p, at(a), at(b)) for j, (p, a, b) in enumerate(sessions)],
                               "sid long, cd_placa string, dh_ini_mov timestamp_ntz, dh_ult_mov timestamp_ntz")
    got = sorted((r["id"], r["sid"]) for r in
                 interval_left_join(ev, ss, {"sid": "sid"}, event_ts="t").select("id", "sid").collect())

    def key(p):
        return None if p is None else p.rstrip(" ").upper()

    want = []
    for i, (p, m) in enumerate(events):
        hits = [j for j, (q, a, b) in enumerate(sessions)
                if p is not None and q is not None and m is not None and a is not None and b is not None
                and key(p) == key(q) and a <= m <= b]
        want += [(i, j) for j in hits] or [(i, None)]
    assert sorted(want, key=repr) == sorted(got, key=repr)


@SETTINGS
@given(edges=st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), max_size=20))
def test_components_equal_union_find(spark, edges):
    nodes = sorted({f"n{a:02d}" for a, _ in edges} | {f"n{b:02d}" for _, b in edges} | {"n99"})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(f"n{a:02d}"), find(f"n{b:02d}")
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[str, list[str]] = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = sorted((n, min(g)) for g in groups.values() for n in g)
    e = spark.createDataFrame([(f"n{a:02d}", f"n{b:02d}") for a, b in edges] or [("n99", "n99")], "src string, dst string")
    v = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = sorted(tuple(r) for r in connected_components(e, v).collect())
    assert got == want


@SETTINGS
@given(times=st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 600)), min_size=1, max_size=25))
def test_episodes_equal_sequential_scan(spark, times):
    rows = [(k, BASE + dt.timedelta(minutes=m // 2, seconds=30 * (m % 2)), float(i)) for i, (k, m) in enumerate(times)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")
    got = sorted(tuple(r) for r in episodes(df, "k", "t", "v", gap_minutes=10, bucket_minutes=30).collect())
    want = []
    for k in sorted({r[0] for r in rows}):
        pts = sorted((t, v) for kk, t, v in rows if kk == k)
        cur = [pts[0]]
        for t, v in pts[1:]:
            if t - cur[-1][0] > dt.timedelta(minutes=10):
                want.append((k, cur[0][0], cur[-1][0], len(cur), max(x[1] for x in cur)))
                cur = []
            cur.append((t, v))
        want.append((k, cur[0][0], cur[-1][0], len(cur), max(x[1] for x in cur)))
    assert got == sorted(want)


@SETTINGS
@given(spans=st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 20 * 24), st.integers(0, 48)),
                      min_size=1, max_size=10))
def test_union_length_equals_hour_grid(spark, spans):
    rows = [(k, BASE + dt.timedelta(hours=s), BASE + dt.timedelta(hours=s + d)) for k, s, d in spans]
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, e timestamp_ntz")
    got = {(r["k"], r["semana"]): r["horas"] for r in union_length_per_week(df, "k", "s", "e").collect()}
    want: dict = {}
    for k in {r[0] for r in rows}:
        covered = set()
        for kk, s, e in rows:
            if kk == k:
                h = s
                while h < e:
                    covered.add(h)
                    h += dt.timedelta(hours=1)
        for h in covered:
            monday = (h - dt.timedelta(days=h.weekday())).date()
            want[(k, monday)] = want.get((k, monday), 0) + 1
    assert {key: v for key, v in got.items() if v > 0} == {key: float(v) for key, v in want.items()}


@SETTINGS
@given(days=st.lists(st.integers(-10, 60), min_size=1, max_size=15), step=st.sampled_from([1, 3, 7, 10]),
       n=st.integers(1, 6))
def test_report_date_tagging_equals_window_check(spark, days, step, n):
    from radarline.plans.violations import tag_report_dates
    first = dt.date(2024, 1, 8)
    dates = [first + dt.timedelta(days=step * i) for i in range(n)]
    df = spark.createDataFrame([(i, BASE + dt.timedelta(days=d)) for i, d in enumerate(days)],
                               "i int, dh_excesso_velocidade timestamp_ntz")
    got = sorted((r["i"], r["as_of"]) for r in tag_report_dates(df, dates).collect())
    want = sorted((i, a) for i, d in enumerate(days) for a in dates
                  if a - dt.timedelta(days=7) <= (BASE + dt.timedelta(days=d)).date() <= a - dt.timedelta(days=1))
    assert got == want


def test_components_of_a_long_chain(spark):
    nodes = [0, *range(200, 0, -1)]
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "src long, dst long")
    got = connected_components(edges).collect()
    assert len(got) == 201 and {r["component"] for r in got} == {0}


def test_interval_join_with_a_session_without_a_real_end(spark):
    """The session ends in the year 9999 and covers both later events; without any event there is no row."""
    ev = spark.createDataFrame([(1, "P1", at(0)), (2, "P1", at(3000)), (3, "P1", at(9000))], "id long, cd_placa string, t timestamp_ntz")
    ss = spark.createDataFrame([(7, "P1", at(60), dt.datetime(9999, 12, 31))], "sid long, cd_placa string, dh_ini_mov timestamp_ntz, dh_ult_mov timestamp_ntz")
    join = lambda e: sorted((r["id"], r["sid"]) for r in interval_left_join(e, ss, {"sid": "sid"}, event_ts="t").collect())
    assert join(ev) == [(1, None), (2, 7), (3, 7)]
    assert join(ev.limit(0)) == []
