"""Queries without reference SQL, checked against brute force or their stated bounds."""

from __future__ import annotations

from edge_tables import AS_OF
from pyspark.sql import functions as F

from radarline.functions.text import norm
from radarline.plans import events, fleet, history
from radarline.plans.violations import weekly_violations
from radarline.sources.tables import load_tables, read_table


def test_approx_distinct_drivers_within_five_percent(spark, sf_dir):
    approx = history.approx_distinct_drivers_job(spark, sf_dir)
    exact = history.with_keys(history.named(history.all_violations_job(spark, sf_dir))).groupBy(
        "semana", "obra").agg(F.count_distinct("motorista").alias("exact"))
    cond = (F.col("a.semana") == F.col("e.semana")) & F.col("a.obra").eqNullSafe(F.col("e.obra"))
    j = approx.alias("a").join(exact.alias("e"), cond, "full").collect()
    assert j and all(r["motoristas_aprox"] is not None and r["exact"] is not None for r in j)
    assert all(abs(r["motoristas_aprox"] - r["exact"]) <= round(0.05 * r["exact"]) for r in j)


def test_approx_quantiles_respect_rank_bounds(spark, sf_dir):
    q = {r["classe"]: r for r in history.approx_speed_quantiles_job(spark, sf_dir).collect()}
    cls = events.speeding_classification_job(spark, sf_dir).where(F.col("nu_velocidade").isNotNull())
    speeds: dict[str, list[float]] = {}
    for r in cls.select("classe", "nu_velocidade").collect():
        speeds.setdefault(r[0], []).append(r[1])
    assert set(q) == set(speeds)
    for c, vs in speeds.items():
        n = len(vs)
        assert q[c]["n"] == n
        for frac, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = q[c][col]
            assert v in vs
            assert sum(x < v for x in vs) <= (frac + 0.01) * n
            assert sum(x <= v for x in vs) >= (frac - 0.01) * n


def test_review_sample_size_membership_and_seed(spark, sf_dir):
    a = fleet.review_sample_per_site_job(spark, sf_dir, AS_OF, k=3, seed=5)
    b = fleet.review_sample_per_site_job(spark, sf_dir, AS_OF, k=3, seed=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    t = load_tables(spark, sf_dir, contacts=False)
    pop = (weekly_violations(t.events, t.sessions, t.history, AS_OF).where(F.col("ds_obra").isNotNull())
           .select(norm("ds_obra").alias("obra"), "id_excesso").distinct())
    sizes = {r["obra"]: r["count"] for r in pop.groupBy("obra").count().collect()}
    got = {r["obra"]: r["count"] for r in a.groupBy("obra").count().collect()}
    assert got == {o: min(3, n) for o, n in sizes.items()}
    assert a.join(pop, ["obra", "id_excesso"], "left_anti").count() == 0


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for n in nodes:
        groups.setdefault(find(n), set()).add(n)
    return {n: g for g in groups.values() for n in g}


def _blank(s):
    return s is None or s.rstrip(" ") == ""


def test_identity_clusters_equal_union_find(spark, sf_dir):
    got = {r["no"]: (r["componente"], r["tamanho"]) for r in fleet.driver_identity_clusters_job(spark, sf_dir).collect()}
    rows = []
    for r in read_table(spark, sf_dir, "speed_events").select("nm_colaborador", "id_ibutton", "id_colaborador").collect():
        rows.append([x for x in (None if _blank(r[0]) else "nome:" + r[0].rstrip(" ").upper(),
                                 None if _blank(r[1]) else "chave:" + r[1],
                                 None if r[2] is None else "id:" + str(r[2])) if x])
    for r in read_table(spark, sf_dir, "driver_sessions").select("nm_colaborador", "cd_ibutton").collect():
        rows.append([x for x in (None if _blank(r[0]) else "nome:" + r[0].rstrip(" ").upper(),
                                 None if _blank(r[1]) else "chave:" + r[1]) if x])
    nodes = {n for row in rows for n in row}
    comp = _components([(row[0], n) for row in rows for n in row[1:]], nodes)
    want = {n: (min(g), len(g)) for n, g in comp.items()}
    assert got == want


def test_shared_vehicle_components_equal_union_find(spark, sf_dir):
    got = {r["motorista"]: (r["componente"], r["n_placas"], r["n_motoristas"])
           for r in fleet.shared_vehicle_components_job(spark, sf_dir).collect()}
    s = read_table(spark, sf_dir, "driver_sessions").collect()
    pairs = [("p" + r["cd_placa"].rstrip(" ").upper(), "m" + r["nm_colaborador"].rstrip(" ").upper()) for r in s
             if r["cd_placa"] is not None and r["dh_ini_mov"] is not None and r["dh_ult_mov"] is not None
             and r["dh_ini_mov"] <= r["dh_ult_mov"] and r["nm_colaborador"] is not None]
    nodes = {n for p in pairs for n in p}
    comp = _components(pairs, nodes)
    want = {}
    for n, g in comp.items():
        if n.startswith("m"):
            plates = sorted(x[1:] for x in g if x.startswith("p"))
            want[n[1:]] = (plates[0], len(plates), sum(1 for x in g if x.startswith("m")))
    assert got == want
