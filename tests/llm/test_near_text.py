import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from slowlens.llm import near_text
from slowlens.llm.near_text import linked_groups, near_duplicates, sketch
from slowlens.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, kept string"


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    return [w for w in lowered.split(" ") if w]


def shingles_of(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components_of(texts, percent):
    """All pairs, one after the other."""
    sets, root = {k: shingles_of(t) for k, t in texts.items()}, {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def invented_texts(seed, groups=12):
    """Made-up texts: random words, edited copies, exact copies, odd and very long ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    texts = []
    for _ in range(groups):
        base = [word() for _ in range(rng.choice([3, 8, 40, 300]))]
        texts.append(" ".join(base))
        for edits in rng.choices([0, 1, 2, 5], k=rng.randint(0, 6)):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append("\n".join(copy).upper() if edits == 0 else " ".join(copy))
    texts += [None, "", " \t\n", "one", "One", "x " * 30_000, " ", "a b"]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_shingle_sets_have_the_right_sizes():
    texts = invented_texts(1)
    found = shingle_sets(pa.array(list(texts.values()), pa.string()))
    assert [len(s) for s in found] == [len(shingles_of(t)) for t in texts.values()]


@pytest.mark.parametrize("size", [1, 7, 400, 30_000])
def test_sketch_fills_every_coordinate_and_estimates_similarity(size):
    rng = np.random.default_rng(size)
    a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
    assert (sketch(a, 400) != near_text._EMPTY).all()
    if size > 100:
        b = np.concatenate([a[: size // 2], rng.integers(0, 2**63, size // 2, dtype=np.uint64)])
        assert abs((sketch(a, 400) == sketch(b, 400)).mean() - 1 / 3) < 0.12


@pytest.mark.parametrize("group_shingles", [1_000_000, 60])
def test_components_match_all_pairs(spark, monkeypatch, group_shingles):
    monkeypatch.setattr(near_text, "GROUP_SHINGLES", group_shingles)
    texts = invented_texts(group_shingles)
    rows = near_duplicates(spark.createDataFrame([(k, t, "x") for k, t in texts.items()], SCHEMA), 0.85).collect()
    expected = components_of(texts, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        k: (len(shingles_of(texts[k])), expected[k], expected[k] == k) for k in texts}


def test_rows_without_id_and_repeated_rows(spark):
    text = "five words make one shingle"
    rows = near_duplicates(spark.createDataFrame([(None, text, ""), (4, text, ""), (4, text, ""), (2, text, "")], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows) == [
        (0, None, True), (2, 2, True), (4, 2, False), (4, 2, False)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pipeline_keeps_one_row_of_each_group_whatever_the_ids(spark):
    same, other = "five words make one shingle", "this text stands here only once"
    rows = [(None, same), (4, same), (4, same), (2, same), (2, other), (2, same), (7, "a third text of its own"), (None, "and one without any id")]
    docs = spark.createDataFrame([(i, t, "aa", "web", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [
        (0, "and one without any id"), (2, same), (2, other), (7, "a third text of its own")]


def test_linked_groups_follows_chains():
    sets = [np.arange(i, i + 20, dtype=np.uint64) for i in range(5)] + [np.arange(90, 99, dtype=np.uint64)]
    assert linked_groups(sets, 0.9).tolist() == [0, 0, 0, 0, 0, 5]
