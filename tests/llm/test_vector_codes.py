import numpy as np
import pytest

from followrank.llm.vector_codes import compress_vectors, grow_tree, owned_balls


def plain_codes(rows, parts, entries, rounds):
    """K-means over every vector, one after the other."""
    whole = {i: [int(np.floor(4096 * x)) for x in v] for i, v in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, v: min(range(len(books[p])), key=lambda e: (far(books[p][e], v), e))
    for _ in range(rounds):
        for p in range(parts):
            own = [[] for _ in books[p]]
            for v in cut.values():
                own[nearest(p, v[p])].append(v[p])
            books[p] = [[sum(x) // len(o) for x in zip(*o)] if o else b for o, b in zip(own, books[p])]
    codes = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (c, sum(far(books[p][e], cut[i][p]) for p, e in enumerate(c))) for i, c in codes.items()}, books


def test_equals_plain_k_means(spark):
    random = np.random.default_rng(3)
    around = random.normal(size=(12, 8))
    vectors = (around[random.integers(0, 12, 700)] + random.normal(size=(700, 8)) / 9).astype("float32")
    vectors[50:150] = vectors[50]  # many equal points
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(i, v, i % 3, "x") for i, v in rows], "vec_id long, embedding array<float>, label int, code string")
    found, books = compress_vectors(table.repartition(3), parts=4, entries=6, rounds=4)
    assert found.columns == ["vec_id", "label", "code", "error"]
    codes, plain_books = plain_codes(rows, 4, 6, 4)
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == codes
    assert books.tolist() == plain_books


def test_balls_and_points_cover_everything_once():
    random = np.random.default_rng(5)
    points = random.integers(-50, 50, (3000, 2))
    codebook = np.array([[0, 0], [0, 0], [40, 40], [-40, 3], [1, 0]])
    tree = grow_tree(points)
    balls, owners, single, nearest = owned_balls(tree, codebook)
    assert len(balls) and len(single) < 2000
    own = np.full(3000, -1)
    for ball, owner in zip(balls, owners):
        assert (own[tree.first[ball] : tree.stop[ball]] == -1).all()
        own[tree.first[ball] : tree.stop[ball]] = owner
    assert (own[single] == -1).all()
    own[single] = nearest
    assert (own == ((tree.points[:, None] - codebook) ** 2).sum(2).argmin(1)).all()
    assert (np.sort(tree.order) == np.arange(3000)).all()


def test_odd_rows(spark):
    kind = "vec_id long, embedding array<double>, label int"
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 1), (2, [0.5, None], 1), (3, [nan, 0.0], 1), (4, [inf, 0.0], None), (5, [0.25, 1.0], None), (5, [0.25, 1.0], None), (None, [-0.1, 2.0], 2)]
    found, books = compress_vectors(spark.createDataFrame(rows, kind), parts=2)
    assert sorted((r.vec_id or 0, r.error) for r in found.collect()) == [(0, 0), (5, 0), (5, 0)]
    assert books.shape == (2, 3, 1)
    assert compress_vectors(spark.createDataFrame([], kind), parts=2)[0].collect() == []
    with pytest.raises(Exception, match="same number"):
        compress_vectors(spark.createDataFrame([(1, [1.0], 1), (2, [1.0, 2.0], 1)], kind).coalesce(1), parts=1)
