import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from slowlens.llm import collocations as mining
from slowlens.llm.collocations import collocations, phrases_of

SCHEMA = "lang string, text string, phrase string"


def counted(docs, longest=5):
    """All phrases of each language and how often they occur, one document after the other."""
    found = {}
    for lang, text in docs:
        count = found.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for length in range(1, longest + 1):
                count.update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    return found


def expected(docs, least, longest=5, top=2000):
    rows = []
    for lang, count in counted(docs, longest).items():
        n = sum(c for phrase, c in count.items() if len(phrase) == 1)
        frequent = {p: c for p, c in count.items() if len(p) > 1 and c >= least}
        inside = {p[i:j] for p, c in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and count[p[i:j]] == c}
        best = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                score, k = min((1000 * a * n // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                best.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        rows += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(rows)


def invented(seed, count=300):
    """Made-up texts over few words, with passages that repeat and odd rows."""
    rng = random.Random(seed)
    words = ["a", "B", "é", "日本", "x y", "\x1c", "don't", "the", "of", "zz"]
    passages = [" ".join(rng.choices(words, k=rng.randint(2, 9))) for _ in range(8)]
    texts = []
    for _ in range(count):
        parts = [rng.choice([rng.choice(passages), " ".join(rng.choices(words, k=rng.randint(0, 6)))]) for _ in range(4)]
        texts.append((rng.choice(["en", "en", "en", "fr", None]), rng.choice([" ", ". ", ",", "\n", "\t", "\r\n"]).join(parts)))
    return [*texts, ("en", None), ("en", ""), ("de", " \t"), ("en", "a " * 5000), ("de", "Once, only."), *texts[:20]]


def test_equals_counting_every_phrase(spark):
    for seed, least, shard_words, top in ((1, 20, 500, 2000), (2, 5, 10**6, 7)):
        docs = invented(seed)
        frame = spark.createDataFrame([(*row, "clash") for row in docs], SCHEMA).repartition(3)
        got = sorted(tuple(r) for r in collocations(frame, least, top=top, shard_words=shard_words).collect())
        assert len(got) > 5 and got == expected(docs, least, top=top)


def test_counts_beyond_64_bits_are_exact(spark):
    big = spark.range(1).select(F.lit(4 * 10**12).cast("decimal(19,0)").alias("a"), F.lit(9 * 10**17).cast("decimal(19,0)").alias("n"))
    got = big.select(F.expr("(a * n * 1000) div (a * a)")).first()[0]
    assert got == 4 * 10**12 * 9 * 10**17 * 1000 // (4 * 10**12) ** 2


def test_phrases_of_a_text_and_their_neighbours():
    text = np.array([1, 2, 3, 0, 5, 1, 2, 3, 0, 5, 1, 2])
    found = {tuple(w): (n, b, a) for words, counts, before, after in phrases_of(text, 3)
             for w, n, b, a in zip(words.tolist(), counts.tolist(), before.tolist(), after.tolist())}
    assert found == {(1, 2): (3, 0, 0), (2, 3): (2, 1, 0), (5, 1): (2, 0, 2), (1, 2, 3): (2, 0, 0), (5, 1, 2): (2, 0, 0)}


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shards_of_a_bundle_give_each_phrase_once(spark, monkeypatch):
    given = []
    counts = mining.phrase_counts
    monkeypatch.setattr(mining, "phrase_counts", lambda *args: given.append(counts(*args)) or given[-1])
    # Made-up texts, the same in each of eight tasks.
    docs = spark.range(8, numPartitions=8).select(F.lit("en").alias("lang"), F.lit("one two three, one two. " * 50).alias("text"))
    found = {r.phrase: r.n for r in mining.frequent_phrases(docs).collect()}
    assert found == {"": 2000, "one": 800, "two": 800, "three": 400, "one two": 800, "two three": 400, "one two three": 400}
    assert given[0].count() == len(found)


def test_many_phrases_are_added_up_with_their_neighbours():
    rng = random.Random(3)
    rows = [(f"phrase {rng.randrange(90_000)}", 2, 1, rng.choice(["a", "a", "a", None, "b"]), rng.choice(["é", "é", "é", "é", "x"])) for _ in range(200_000)]
    names = ["phrase", "length", "n", "before", "after"]
    parts = [pa.table(dict(zip(names, map(list, zip(*rows[at::3])))), pa.schema(
        [("phrase", pa.string()), ("length", pa.int32()), ("n", pa.int64()), ("before", pa.string()), ("after", pa.string())])) for at in range(3)]
    sides = {}
    for phrase, _, _, before, after in rows:
        sides.setdefault(phrase, []).append((before, after))
    total = mining._added_up(parts)
    assert total.column_names == names and len(total) == len(sides)
    for row in total.to_pylist():
        before, after = map(set, zip(*sides[row["phrase"]]))
        assert row["n"] == len(sides[row["phrase"]])
        assert (row["before"], row["after"]) == tuple(min(s) if len(s) == 1 else None for s in (before, after))
