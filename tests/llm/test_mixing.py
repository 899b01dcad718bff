from itertools import product

import pytest

from slowlens.llm.mixing import capped_targets, mix, mix_documents, route


def test_targets_share_everything_and_respect_the_cap():
    targets = capped_targets([10, 1000, 1000], [1, 2, 3])
    assert targets[0] == 30 and abs(sum(targets) - 2010) < 1e-9
    assert abs(targets[2] / targets[1] - 1.5) < 1e-9
    assert capped_targets([], []) == [] and capped_targets([0, 5], [1, 1]) == [0, 5]


def cheapest(patterns, quotas, most):
    """Try every whole split of each pattern over its sources."""
    best = None
    options = [[c for c in product(range(most * size + 1), repeat=len(s)) if sum(c) <= most * size] for size, s in patterns]
    for choice in product(*options):
        got = [0] * len(quotas)
        for (_, sources), split in zip(patterns, choice, strict=True):
            for s, n in zip(sources, split, strict=True):
                got[s] += n
        if all(g <= q for g, q in zip(got, quotas, strict=True)):
            cost = sum(max(0, sum(c) - level * size) for (size, _), c in zip(patterns, choice, strict=True) for level in range(1, most))
            best = min(best or (0, 0), (-sum(got), cost)) if best else (-sum(got), cost)
    return best


@pytest.mark.parametrize("patterns, quotas", [
    ([(2, [0]), (2, [0, 1]), (1, [1])], [3, 3]), ([(2, [0, 1]), (2, [1])], [4, 2]), ([(1, [0]), (3, [0, 1])], [2, 3])])
def test_flow_is_full_and_cheapest(patterns, quotas):
    taken = route(patterns, quotas, most=2)
    cost = sum(max(0, t - size) for t, (size, _) in zip(taken, patterns, strict=True))
    assert (-sum(taken), cost) == cheapest(patterns, quotas, 2)


def test_documents_meet_the_targets(spark):
    rows = [(i, "w " * (i % 50), ["b", "a", None, "é"][i % 4], "x") for i in range(800)] + [(None, "w w", "a", "x"), (5, None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")
    first, again = (sorted(map(str, mix_documents(docs.drop("taken")).collect())) for _ in range(2))
    assert first == again
    found = mix_documents(docs.drop("taken")).toPandas()
    assert len(found) == len(rows) and (found.taken <= 3 * found["size"]).all()
    for _, part in found.groupby("source", dropna=False):
        assert part["size"].sum() == part.source_size.iloc[0]
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 1
    assert found.set_index("source").target.groupby(level=0, dropna=False).first().notna().all()


def test_overlapping_sources_and_empty_table(spark):
    docs = spark.createDataFrame([(i, 10, ["a"] if i % 2 else ["a", "b"]) for i in range(100)],
                                 "doc_id long, size long, sources array<string>")
    found = mix(docs, {"a": 500, "b": 700}).toPandas()
    only_a = found.sources.map(len) == 1
    assert found.taken.sum() == 1200 and found[only_a].taken.sum() == 500
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_documents(empty).count() == 0
