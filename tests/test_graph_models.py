"""Graph, sketch and model jobs against brute-force or held-out checks."""

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from lakezones.datasets import AD_COLUMNS
from lakezones.operators.graph import connected_components, pagerank
from lakezones.plans import audience, catalog, server_logs, social, transactions
from lakezones.sources.tables import raw_transactions, server_log_lines, social_posts


def _components_brute_force(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in parent if find(m) == find(n)) for n in parent}


def test_components_match_union_find(spark, tables_odd):
    edges_df = social.mention_edges(social_posts(spark, tables_odd))
    edges = [(r["src"], r["dst"]) for r in edges_df.collect()]
    got = {r["node"]: r["component"] for r in connected_components(edges_df).collect()}
    assert got == _components_brute_force(edges)


def test_components_on_a_chain(spark):
    # A long path needs many label-propagation rounds.
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _components_brute_force(edges)


def _pagerank_brute_force(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    out = {}
    for s, t in edges:
        out.setdefault(s, []).append(t)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[v]] for v in nodes if v not in out)
        new += d * dangling / n
        for s, ts in out.items():
            for t in ts:
                new[idx[t]] += d * r[idx[s]] / len(ts)
        if np.abs(new - r).sum() < 1e-12:
            r = new
            break
        r = new
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 4), (4, 6)]
    nodes = {1, 2, 3, 4, 5, 6, 7}
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    v = spark.createDataFrame([(x,) for x in nodes], "node bigint")
    got = {r["node"]: r["score"] for r in pagerank(v, e).collect()}
    want = _pagerank_brute_force(nodes, edges)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for k in nodes:
        assert math.isclose(got[k], want[k], abs_tol=1e-8)


def test_heavy_hitters(spark, tables_mid):
    tx = transactions.clean_transactions(raw_transactions(spark, tables_mid))
    counts = {r["product_id"]: r["count"] for r in
              tx.filter(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()}
    n = sum(counts.values())
    got = {r["product_id"]: r["estimate"] for r in audience.heavy_hitter_products(tx).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(e - counts[p]) <= 0.001 * n for p, e in got.items())


def test_quantile_ranks(spark, tables_mid):
    logs = server_logs.clean_logs(server_logs.wrap_log_lines(server_log_lines(spark, tables_mid)))
    got = {r["date"]: r for r in server_logs.response_time_quantiles(logs).collect()}
    values = {}
    for r in logs.filter(F.col("date").isNotNull() & F.col("response_time").isNotNull()).collect():
        values.setdefault(r["date"], []).append(r["response_time"])
    for day, vs in values.items():
        vs.sort()
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = got[day][name]
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            target = q * len(vs)
            assert lo - 0.01 * len(vs) - 1 <= target <= hi + 0.01 * len(vs) + 1


def test_forecast_repeats_a_weekly_pattern(spark):
    """Made-up sales of ten weeks: weekends sell more, and one category only on Mondays."""
    start, rows = date(2024, 1, 1), []  # a Monday
    for n in range(70):
        rows.append((1, start + timedelta(n), 10 if n % 7 >= 5 else 4))
        if n % 7 == 0:
            rows.append((2, start + timedelta(n), 8))
    tx = spark.createDataFrame(rows, "product_id bigint, date date, quantity bigint")
    products = spark.createDataFrame([(1, "toys"), (2, "tools")], "id bigint, category string")
    found = {(r["category"], r["day"]): r["forecast_units"] for r in catalog.category_demand_forecast(tx, products).collect()}
    week = [start + timedelta(70 + n) for n in range(7)]
    assert found == {("toys", d): 10 if d.weekday() >= 5 else 4 for d in week} | {("tools", d): 8 if d.weekday() == 0 else 0 for d in week}


def test_influence_rank_matches_power_iteration_on_posts(spark, tables_odd):
    posts = social_posts(spark, tables_odd).dropDuplicates(["post_id"]).collect()
    nodes, edges = set(), set()
    for p in posts:
        if p["user_id"] is not None:
            nodes.add(p["user_id"])
        for m in p["mentions"] or []:
            if m is not None:
                nodes.add(m)
                if p["user_id"] is not None and m != p["user_id"]:
                    edges.add((p["user_id"], m))
    want = _pagerank_brute_force(nodes, sorted(edges))
    got = {r["user_id"]: r["score"] for r in social.mention_influence_rank_report(spark, tables_odd).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], abs_tol=1e-8) for k in want)
