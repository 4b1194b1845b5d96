"""Genre tree walks against a Python walk, and sketch error bounds against exact answers."""

import math

from pyspark.sql import functions as F

from ludex.operators import approx, hierarchy


def python_walk(parents):
    out = {}
    for g in parents:
        path, cur = [g], g
        while True:
            p = parents.get(cur)
            if p is None or p not in parents:
                out[g] = (cur, len(path) - 1, list(reversed(path)), False)
                break
            if p in path:
                out[g] = (None, None, None, True)
                break
            path.append(p)
            cur = p
    return out


def test_made_up_tree_with_cycle(spark, db_small):
    # Made-up genres: a chain, a cycle (5 <-> 6) with a child, and a dangling parent.
    rows = [(1, "a", None), (2, "b", 1), (3, "c", 2), (4, "d", 3), (5, "e", 6), (6, "f", 5), (7, "g", 5), (8, "h", 99)]
    genre = spark.createDataFrame(rows, "genre_id bigint, name string, parent_genre_id bigint")
    db = db_small.replace(genre=genre)
    got = {r.genre_id: (r.root_genre_id, r.depth, r.path_ids, r.cyclic) for r in hierarchy.genre_hierarchy(db).collect()}
    assert got == python_walk({g: p for g, _, p in rows})


def test_stored_tree_matches_python_walk(spark, db_small):
    parents = {r.genre_id: r.parent_genre_id for r in db_small.genre.collect()}
    got = {r.genre_id: (r.root_genre_id, r.depth, r.path_ids, r.cyclic) for r in hierarchy.genre_hierarchy(db_small).collect()}
    assert got == python_walk(parents)
    assert any(v[3] for v in got.values())


def test_rollup_counts_distinct_games(spark, db_small):
    h = hierarchy.genre_hierarchy(db_small).collect()
    ancestors = {r.genre_id: set(r.path_ids) for r in h if not r.cyclic}
    links = db_small.game_genre.where("is_primary").collect()
    games = {r.game_id for r in db_small.game.select("game_id").collect()}
    expected = {}
    for link in links:
        if link.genre_id in ancestors and link.game_id in games:
            for a in ancestors[link.genre_id]:
                expected.setdefault(a, set()).add(link.game_id)
    got = {r.genre_id: r.games for r in hierarchy.genre_rollup_performance(db_small).collect()}
    assert got == {k: len(v) for k, v in expected.items()}


def _rank_ok(values, chosen, q):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == chosen]
    tol = max(1, n // 100)
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol


def test_quantiles_within_rank_error(spark, db_small):
    g = db_small.game.join(db_small.publisher.select("publisher_id", "tier"), "publisher_id").where(
        F.col("revenue_est_usd").isNotNull()
    )
    by_tier = {}
    for r in g.select("tier", "revenue_est_usd").collect():
        by_tier.setdefault(r.tier, []).append(r.revenue_est_usd)
    for r in approx.approx_revenue_quantiles_by_tier(db_small).collect():
        vals = by_tier[r.tier]
        assert r.games == len(vals)
        assert r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, v, q)


def test_distinct_developers_within_error(spark, db_small):
    from ludex.functions.names import fold_text

    names = {r.genre_id: r.name for r in db_small.genre.collect()}
    devs = {r.game_id: r.developer_id for r in db_small.game.collect()}
    exact = {}
    for link in db_small.game_genre.collect():
        if link.genre_id in names and link.game_id in devs:
            exact.setdefault(fold_text(names[link.genre_id]), set()).add(devs[link.game_id])
    for r in approx.approx_distinct_developers_by_genre(db_small).collect():
        n = len(exact[fold_text(r.genre)])
        assert abs(r.developers - n) <= (2 if n < 40 else 0.05 * n)


def test_deep_chain_and_long_cycle(spark, db_small):
    # Made-up genres: a chain of depth 40 hanging off a root, and a cycle of length 7 with a tail of 5.
    rows = [(1, "r", None)] + [(i, f"c{i}", i - 1) for i in range(2, 42)]
    rows += [(100 + i, f"y{i}", 100 + (i + 1) % 7) for i in range(7)]
    rows += [(200 + i, f"t{i}", 200 + i + 1 if i < 4 else 103) for i in range(5)]
    genre = spark.createDataFrame(rows, "genre_id bigint, name string, parent_genre_id bigint")
    got = {r.genre_id: (r.root_genre_id, r.depth, r.path_ids, r.cyclic)
           for r in hierarchy.genre_hierarchy(db_small.replace(genre=genre)).collect()}
    assert got == python_walk({g: p for g, _, p in rows})
    assert got[41] == (1, 40, list(range(1, 42)), False)
