"""Embedding groups against all cosines on small invented vectors."""

import numpy as np
import pytest

from paylens.llm import embeddings


def brute_force(rows, least):
    links = {i: set() for i, _, _ in rows}
    unit = {}
    for i, label, v in rows:
        if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
            w = np.array(v, float) / np.max(np.abs(v))
            unit[i] = label, w / np.linalg.norm(w)
    for i, (a, x) in unit.items():
        for j, (b, y) in unit.items():
            if i != j and a == b and len(x) == len(y) and x @ y >= least:
                links[i].add(j)
    low = {i: i for i in links}
    for _ in links:
        for i, others in links.items():
            low[i] = min([low[i], *(low[j] for j in others)])
    return {i: (len(links[i]), low[i], low[i] == i) for i in links}


@pytest.mark.parametrize("tile", [2048, 16])
def test_links_and_groups_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE", tile)
    rng = np.random.default_rng(6)
    rows = []
    for k in range(30):
        base = rng.normal(size=12)
        for spread in (0.0, 0.0, 0.2, 0.35, 0.5):
            rows.append((k % 3, (base + spread * rng.normal(size=12)).tolist()))
    odd = [None, [], [0.0] * 12, [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] + [1.0] * 11, [3.0, 4.0], [6.0, 8.0]]
    rows += [(1, v) for v in odd] + [(None, rows[0][1]), (2, [1e200] * 12), (2, [1e-200] * 12)]
    rows = [(1000 - 3 * i, label, v) for i, (label, v) in enumerate(rows)]
    got = embeddings.near_duplicates(spark.createDataFrame(rows, "id bigint, label int, embedding array<double>")).collect()
    assert {r.id: (r.n_links, r.component, r.kept) for r in got} == brute_force(rows, 0.93)


def test_error_bounds_hold_and_no_link_is_missed():
    rng = np.random.default_rng(7)
    x = embeddings._unit(np.repeat(rng.normal(size=(80, 1100)), 3, axis=0) + 0.27 * rng.normal(size=(240, 1100)))
    exact = x @ x.T
    whole, scale, error = embeddings.quantise(x)
    rough = embeddings._products(whole, whole) * scale[:, None] * scale
    assert (np.abs(rough - exact) <= error[:, None] + error + error[:, None] * error + 1e-12).all()
    i, j = embeddings.near(x, x, 0.93)
    assert set(zip(i.tolist(), j.tolist(), strict=True)) == set(zip(*(k.tolist() for k in np.nonzero(exact >= 0.93)), strict=True))


def test_an_empty_table_gives_an_empty_result(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], "id bigint, label int, embedding array<float>")).count() == 0
