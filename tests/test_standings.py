"""Places over the whole history, drivers in any period, changes of a site's rate, and suggestions for unlisted sites."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from comparison import assert_same, duck_rows, spark_rows
from pyspark.sql import functions as F

from radarline.operators.global_order import with_positions
from radarline.operators.recipients import recipient_directory
from radarline.operators.similar_names import nearest_names
from radarline.plans import history, standings
from radarline.plans import reference_sql as R
from radarline.sources.tables import read_contacts_positional


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_rank_positions_and_distinct_drivers(spark, request, tables, out_dir):
    folder = request.getfixturevalue(tables)
    assert_same(standings.driver_rank_positions_job(spark, folder), folder, R.DRIVER_RANK_POSITIONS)
    for first, last in (("2024-01-01", "2024-03-25"), ("2024-01-15", "2024-01-22"), ("2025-01-06", "2025-01-06")):
        got = standings.distinct_drivers_any_period_job(spark, folder, first, last, output_dir=out_dir)
        assert_same(got, folder, R.fill(R.DISTINCT_DRIVERS_ANY_PERIOD, first=first, last=last))


def test_late_events_update_their_own_weeks_only(spark, sf_dir, out_dir):
    standings.distinct_drivers_any_period_job(spark, sf_dir, output_dir=out_dir)
    files = lambda: {r[0] for r in spark.read.parquet(f"{out_dir}/semanas").select("_metadata.file_path").distinct().collect()}
    before = files()
    since = dt.datetime(2024, 3, 25)
    again = standings.distinct_drivers_any_period_job(spark, sf_dir, loaded_since=since, output_dir=out_dir)
    assert_same(again, sf_dir, R.fill(R.DISTINCT_DRIVERS_ANY_PERIOD, first="2024-01-01", last="2024-03-25"))
    weeks = duck_rows(sf_dir, f"SELECT DISTINCT date_trunc('week', dh_excesso_velocidade)::DATE FROM speed_events WHERE dh_carga >= '{since}' AND dh_excesso_velocidade IS NOT NULL")
    changed = {p.split("semana=")[1][:10] for p in files() - before}
    assert changed and changed <= {str(w[0]) for w in weeks} and before & files()


def test_positions_have_no_gaps(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("v"), "id").repartition(5)
    got = with_positions(df, [F.col("v").desc(), F.col("id")], "v", "at", "total").collect()
    want = sorted(((i % 7, i) for i in range(1000)), key=lambda r: (-r[0], r[1]))
    assert [(r["v"], r["id"], r["at"]) for r in sorted(got, key=lambda r: r["at"])] == [(*r, k) for k, r in enumerate(want, 1)]
    assert max(r["total"] for r in got) == sum(v for v, _ in want)


def split(counts: list[int], at: int = 0) -> list[tuple[int, int]]:
    """The same test in floating point, from the definition."""
    n, mean = len(counts), sum(counts) / len(counts)
    s = math.sqrt(sum((c - mean) ** 2 for c in counts) / n)
    far = [round(abs(sum(counts[:t]) - t * mean) / (s * math.sqrt(n)), 12) for t in range(1, n)] if s else [0]
    if n < 8 or max(far, default=0) <= 1.36:
        return [(at, at + n - 1)]
    t = far.index(max(far)) + 1
    return split(counts[:t], at) + split(counts[t:], at + t)


def test_steady_stretches():
    rng = random.Random(2)
    series = [[rng.randint(0, 5) + (20 if k > a else 0) + (9 if k > a + 12 else 0) for k in range(n)] for n in (1, 7, 8, 30, 60) for a in (3, 10, 100) for _ in range(20)]
    found = [standings.steady_stretches(s) for s in series]
    assert found == [split(s) for s in series] and any(len(f) > 2 for f in found)


def test_site_rate_changes(spark, sf_dir):
    as_of = dt.date(2024, 4, 1)
    weekly = {}
    for r in history.weekly_site_summary_job(spark, sf_dir).collect():
        if r["semana"] + dt.timedelta(days=7) <= as_of:
            weekly.setdefault(r["obra"], {})[r["semana"]] = r["n_eventos"]
    want = []
    for obra, counts in weekly.items():
        mondays = [min(counts) + dt.timedelta(days=7 * k) for k in range((as_of - min(counts)).days // 7)]
        series = [counts.get(d, 0) for d in mondays]
        want += [(obra, mondays[a], mondays[b], b - a + 1, float(f"{sum(series[a:b + 1]) / (b - a + 1):.9g}")) for a, b in split(series)]
    assert spark_rows(standings.site_rate_changes_job(spark, sf_dir, as_of)) == sorted(want, key=repr)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(name: str, known: list[tuple[str, str]]) -> tuple[str, int] | tuple[None, None]:
    near = [(edits(name, k), s) for s, k in known if 5 * edits(name, k) <= max(len(name), len(k))]
    return min(near)[::-1] if near else (None, None)


def test_nearest_names(spark):
    """Made-up names with few different characters, so that many are near each other, and short ones."""
    rng = random.Random(4)
    make = lambda: "".join(rng.choice("ABÇ 1") for _ in range(rng.choice([1, 4, 5, 6, 9, 15, 20])))
    known = sorted({make() for _ in range(60)} | {"AAAAAAAAAA"})
    names = sorted({make() for _ in range(60)} | {k[:-2] + "XY" for k in known if len(k) > 9} | {"AAAAABAAAA", "BABABA"})
    shown = [(k.lower(), k) for k in known]
    got = nearest_names(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame(shown, "shown string, name string"))
    want = {n: nearest(n, shown) for n in names}
    assert {r["name"]: (r["nearest"], r["distance"]) for r in got.collect()} == {n: w for n, w in want.items() if w[0] is not None}


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_unlisted_site_suggestions(spark, request, tables):
    folder = request.getfixturevalue(tables)
    directory = recipient_directory(read_contacts_positional(spark, folder)).collect()
    known = [(r["obra"], r["obra"].rstrip(" ").upper()) for r in directory if r["obra"].strip(" ")]
    sites = duck_rows(folder, "SELECT upper(rtrim(ds_obra, ' ')) AS o, count(DISTINCT id_excesso) FROM speed_events WHERE rtrim(ds_obra, ' ') <> '' GROUP BY o")
    digits = lambda s: "".join(c for c in s if c in "0123456789")
    want = []
    for site, n in sites:
        if site not in {k for _, k in known}:
            name, distance = nearest(site, known)
            want.append((site, n, name, distance, None if name is None else digits(site) == digits(name)))
    got = spark_rows(standings.unlisted_site_suggestions_job(spark, folder))
    assert got == sorted(want, key=repr) and any(w[2] for w in want)
