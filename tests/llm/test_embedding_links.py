"""Links and components of embeddings equal those of a full comparison."""

import numpy as np
import pandas as pd

from geoheat.llm import embedding_links as links


def brute_force(vectors, similarity=0.95):
    good = [i for i, v in vectors if v and None not in v and np.isfinite(v).all() and np.any(v)]
    own = dict(vectors)
    rows = {i: np.array(own[i]) / np.linalg.norm(own[i]) for i in good}
    near = {i: [j for j in good if j != i and len(own[i]) == len(own[j]) and rows[i] @ rows[j] >= similarity] for i in good}
    for i, _ in vectors:
        group, new = {i}, [i]
        while new:
            new = [j for x in new for j in near.get(x, []) if j not in group]
            group |= set(new)
        yield i, len(near.get(i, [])), min(group), min(group) == i


def test_matches_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK", 60)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    rows = [v for c in centres for v in c + rng.normal(size=(40, 16)) * rng.choice([0.1, 0.25, 1])]
    rows += list(rng.normal(size=(60, 16))) + [centres[0]] * 90 + [3 * centres[0]]
    rows = [v.tolist() for v in rows]
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    order = rng.permutation(len(rows)).tolist()
    vectors = [(i, rows[k]) for i, k in enumerate(order)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, links.embedding_links(table).collect())) == list(brute_force(vectors))


def test_tables_without_vectors(spark):
    schema = "vec_id long, embedding array<float>, n int"
    assert links.embedding_links(spark.createDataFrame([], schema)).count() == 0
    found = links.embedding_links(spark.createDataFrame([(4, None, 1), (None, [1.0], 1)], schema)).collect()
    assert [tuple(r) for r in found] == [(4, 0, 4, True)]


def test_few_rows_are_copied_at_a_time():
    frames = [pd.DataFrame({"id": range(7)}), pd.DataFrame({"id": []}), pd.DataFrame({"id": range(7, 10)})]
    assert [list(piece["id"]) for piece in links.pieces(frames, 3)] == [[0, 1, 2], [3, 4, 5], [6], [7, 8, 9]]
