import numpy as np
from pyspark.sql import functions as F

from lakebatch.llm import vector_dedup
from lakebatch.llm.vector_dedup import near_equal_vectors


def test_links_match_comparing_every_pair(spark, monkeypatch):
    """Random vectors with clusters of near copies, scaled and exact copies, and unusable ones."""
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 60)
    monkeypatch.setattr(vector_dedup, "SLICE_ROWS", 16)
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 8))
    vectors = [b + random.normal(size=8) * random.choice([0.03, 0.12, 0.3]) for b in base for _ in range(5)]
    vectors += [base[0] + random.normal(size=8) * 0.05 for _ in range(80)]
    rows = [(i, [float(np.float32(x)) for x in v], int(i % 7 == 0)) for i, v in enumerate(vectors)]
    rows += [(900 + i, rows[i][1], rows[i][2]) for i in range(5)] + [(950, [2 * x for x in rows[3][1]], rows[3][2]), (3, rows[3][1], rows[3][2])]
    bad = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0] * 5]
    rows += [(1000 + i, v, 0) for i, v in enumerate(bad)] + [(1100, rows[1][1], None), (None, rows[2][1], rows[2][2])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("unit", F.lit("clash"))

    usable = [r for r in rows if r[2] is not None and r[1] and len(r[1]) == 8 and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    v = np.array([r[1] for r in usable])
    v /= np.linalg.norm(v, axis=1)[:, None]
    labels = np.array([r[2] for r in usable])
    linked = (v @ v.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    component = np.arange(len(usable))
    for _ in usable:
        component = np.minimum(component, np.where(linked, component[None, :], len(usable)).min(axis=1))
    smallest = {c: min(r[0] for r, k in zip(usable, component) if k == c and r[0] is not None) for c in set(component)}
    want = [(r[0], int(n), smallest[c]) for r, n, c in zip(usable, linked.sum(axis=1), component)]
    want += [(r[0], 0, r[0]) for r in rows if not any(r is u for u in usable)]
    got = [(r.id, r.n_links, r.component_id) for r in near_equal_vectors(df).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert near_equal_vectors(df.limit(0)).count() == 0
