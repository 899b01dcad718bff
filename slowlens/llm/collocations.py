"""Collocations: phrases whose words occur together far more often than their parts would by chance.

The corpus is cut into shards, each with an index of its own, and the counts of
all shards are added up, first within bundles of shards. Only word pairs that are frequent in the whole corpus
are indexed, as no phrase is more frequent than the pairs in it. Rare words and
phrases are recognised by short codes, so that only frequent ones are written out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowlens.llm.common import mix64, read_table
from slowlens.llm.shingles import word_hashes
from slowlens.session import cut_lineage

#: Words of one shard, about.
SHARD_WORDS = 1 << 21
#: Tasks whose shards go into one bundle, and shards of each language from each of them.
BUNDLE_TASKS, BUNDLE_SHARDS = 8, 2
#: Rows of a bundle that are added up before they are given out.
BUNDLE_ROWS = 1 << 20
#: Bytes of text that are split into words at a time.
SLICE_BYTES = 1 << 20
#: Rows in one batch of results.
BATCH_ROWS = 1 << 17
UNKNOWN_LANGUAGE = "und"

#: A-Z count as a-z, a tab as a space, and every mark or line break that ends a piece as a full stop.
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz .........")


def _pack(numbers: np.ndarray) -> bytes:
    """Word numbers, compressed: their lowest bytes first, then the next ones, and so on."""
    planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = pa.decompress(packed[8:], decompressed_size=4 * size, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(4, size).T.copy().view("<i4").ravel()


class _Numbers(dict):
    """Numbers words from 1 in the order they come; 0 ends a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Shard:
    """Texts of one language as word numbers."""

    def __init__(self):
        self.numbers, self.parts, self.size = _Numbers({b".": 0}), [], 0

    def add(self, text: bytes) -> int:
        words = text.translate(_LETTERS).replace(b".", b" . ").split()
        self.parts += [np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)), np.zeros(1, np.int32)]
        self.size += len(words)
        return len(words)

    def row(self, shard: int, lang: str, bundle: int) -> pa.RecordBatch:
        words = pa.array([list(self.numbers)], pa.list_(pa.binary())).cast(pa.list_(pa.string()))
        text = np.concatenate(self.parts)
        return pa.RecordBatch.from_arrays([pa.array([shard], pa.int64()), pa.array([lang]), words, pa.array([_pack(text)], pa.binary()),
                                           pa.array([len(text)], pa.int64()), pa.array([bundle], pa.int64())],
                                          ["shard", "lang", "words", "text", "size", "bundle"])


def _slices(text: bytes) -> Iterator[bytes]:
    """Cut a long text at line breaks or full stops."""
    start = 0
    while len(text) - start > SLICE_BYTES:
        cuts = [c for c in (text.find(mark, start + SLICE_BYTES) for mark in (b".", b"\n")) if c >= 0]
        if not cuts:
            break
        yield text[start : min(cuts)]
        start = min(cuts)
    yield text[start:]


def word_shards(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The texts as shards of one language each: their distinct words, and the text as packed word numbers.

    A task holds up to twice the words of a shard. When they are reached, the longest shard is written, so that each
    language gets few long shards, and a frequent phrase is counted in few of them. Shards of one language with the
    same number of a ``bundle`` are counted together later on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, _Shard] = {}
        written: Counter[str] = Counter()
        task, size = TaskContext.get().partitionId(), 0
        numbers = count(task << 32)

        def row(lang: str) -> pa.RecordBatch:
            bundle = (task // BUNDLE_TASKS << 32) + written[lang] // BUNDLE_SHARDS
            written[lang] += 1
            return held.pop(lang).row(next(numbers), lang, bundle)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for part in _slices(text.as_py()):
                    shard = held.setdefault(lang, _Shard())
                    size += shard.add(part)
                    if shard.size < shard_words and size < 2 * shard_words:
                        continue
                    longest = max(held, key=lambda name: held[name].size)
                    size -= held[longest].size
                    yield row(longest)
        yield from map(row, list(held))

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "shard long, lang string, words array<string>, text binary, size long, bundle long")


def _hashes(lang: str, words: pa.Array) -> tuple[np.ndarray, np.uint64]:
    """A hash for each word number, and one for the language."""
    hashes, _ = word_hashes(pa.concat_arrays([words[1:], pa.array([lang + "."])]))
    return np.concatenate([[np.uint64(0)], hashes[:-1]]), hashes[-1]


def _code(mixed: np.ndarray, blocks: int) -> np.ndarray:
    """One of ``blocks`` blocks and 32 bits of a hash."""
    return ((mixed >> np.uint64(32)) % np.uint64(blocks) << np.uint64(32) | mixed & np.uint64(0xFFFFFFFF)).view(np.int64)


def _codes(lang: str, words: pa.Array, text: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """A code for each word, and for each two neighbouring words of a text (-1 where a piece ends)."""
    hashes, seed = _hashes(lang, words)
    pairs = np.empty(max(0, len(text) - 1), np.int64)
    for at in range(0, len(pairs), BATCH_ROWS):
        right = text[at + 1 : at + BATCH_ROWS + 1]
        left = text[at : at + len(right)]
        mixed = mix64(hashes[left] * np.uint64(3) + hashes[right] + seed)
        pairs[at : at + BATCH_ROWS] = np.where((left == 0) | (right == 0), -1, _code(mixed, blocks))
    return _code(mix64(hashes[1:] + seed), blocks), pairs


def _phrase_codes(lang: str, words: pa.Array, phrases: np.ndarray, blocks: int) -> np.ndarray:
    """A code for each phrase, given by its word numbers."""
    hashes, seed = _hashes(lang, words)
    mixed = np.full(len(phrases), seed)
    for column in phrases.T:
        mixed = mix64(hashes[column] + mixed * np.uint64(3))
    return _code(mixed, blocks)


def _packed(owner: int, codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Codes and counts of one shard, a row for each block. The owner is the shard or its bundle."""
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    block = codes >> 32
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    ends = np.append(starts[1:], len(codes))[: len(starts)]
    columns = [[c[a:b].tobytes() for a, b in zip(starts, ends, strict=True)] for c in (codes.astype(np.uint32), counts.astype(np.int32))]
    return pa.RecordBatch.from_arrays([pa.array(block[starts]), pa.array(np.full(len(starts), owner)),
                                       *[pa.array(c, pa.binary()) for c in columns]], ["block", "owner", "codes", "counts"])


_PACKED = "block long, owner long, codes binary, counts binary"


def _shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            shard, lang, words, text, *more = (column[i] for column in batch.columns)
            yield shard.as_py(), lang.as_py(), words.values, _unpack(text.as_py()), *more


def frequent_codes(packed: DataFrame, least: int) -> DataFrame:
    """For each owner, those of its codes that count at least ``least`` in all shards together.

    Where two words or phrases have the same code, a rare one may be let through, which only costs some work later on.
    A block of codes gets each of them once from each shard, so no frequent one fills a task.
    """

    def choose(rows: pa.Table) -> pa.Table:
        codes, counts = ([np.frombuffer(v.as_buffer(), kind) for v in rows[c]] for c, kind in (("codes", np.uint32), ("counts", np.int32)))
        known, place = np.unique(np.concatenate(codes), return_inverse=True)
        frequent = known[np.bincount(place, weights=np.concatenate(counts)) >= least]
        owned: dict[int, list[np.ndarray]] = {}
        for owner, c in zip(rows["owner"].to_pylist(), codes, strict=True):
            owned.setdefault(owner, []).append(c[np.isin(c, frequent)])
        block = rows["block"][0].as_py() << 32
        found = [np.unique(np.concatenate(c)).astype(np.int64) + block for c in owned.values()]
        return pa.table({"owner": pa.array(list(owned), pa.int64()), "codes": pa.array(found, pa.list_(pa.int64()))})

    chosen = packed.groupBy("block").applyInArrow(choose, "owner long, codes array<long>")
    # The codes grow with the corpus, so they are never sent to all tasks.
    return chosen.groupBy("owner").agg(F.flatten(F.collect_list("codes")).alias("codes")).hint("merge")


def word_and_pair_codes(shards: DataFrame, blocks: int) -> DataFrame:
    """The codes of all words and of all pairs of neighbouring words, with their counts in each shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, lang, words, text in _shard_rows(batches):
            single, pairs = _codes(lang, words, text, blocks)
            pairs, counts = np.unique(pairs[pairs >= 0], return_counts=True)
            yield _packed(shard, np.concatenate([single, pairs]), np.concatenate([np.bincount(text, minlength=len(words))[1:], counts]))

    return shards.select("shard", "lang", "words", "text").mapInArrow(run, _PACKED)


def frequent_runs(shards: DataFrame, blocks: int) -> DataFrame:
    """Shards cut down to runs of words in which each two neighbours are a frequent pair.

    ``shards`` has the frequent ``codes`` of each. The frequent words stay, with their ``counts`` in the whole shard;
    the first count is that of all words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, lang, words, text, frequent in _shard_rows(batches):
            codes = frequent.values.to_numpy() if frequent.is_valid else np.empty(0, np.int64)
            single, pairs = _codes(lang, words, text, blocks)
            counts = np.bincount(text, minlength=len(words))
            counts[0] = counts[1:].sum()
            runs = _runs(text, np.isin(pairs, codes))
            kept = np.concatenate([[True], np.isin(single, codes)])
            kept[runs] = True
            numbers = np.cumsum(kept) - 1
            columns = [pa.array([bundle]), pa.array([lang]), pa.array([words.filter(pa.array(kept)).to_pylist()], pa.list_(pa.string())),
                       pa.array([_pack(numbers[runs])], pa.binary()), pa.array([counts[kept]], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["bundle", "lang", "words", "text", "counts"])

    # Bundles of different languages get different numbers.
    return shards.select(F.xxhash64("lang", "bundle"), "lang", "words", "text", "codes").mapInArrow(
        run, "bundle long, lang string, words array<string>, text binary, counts array<long>")


class WordIndex:
    """FM-index of a text of word numbers that starts and ends with 0.

    Suffixes are sorted by their first ``depth`` words, which is enough for patterns of that length.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.size = len(text)
        ahead = np.concatenate([text, np.zeros(depth, np.int64)])
        order = np.lexsort([ahead[i : i + self.size] for i in reversed(range(depth))])
        #: The word before each suffix.
        self.before = text[order - 1]
        self._places = np.sort(self.before * self.size + np.arange(self.size))

    def extend(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where the suffixes that begin with a word and then a pattern start, given where the pattern's start."""
        return np.searchsorted(self._places, words * self.size + starts)


def _neighbours(index: WordIndex, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words before all occurrences of each pattern, one after the other, and where each pattern's begin."""
    offsets = np.cumsum(sizes) - sizes
    return index.before[np.repeat(starts - offsets, sizes) + np.arange(sizes.sum())], offsets


def _only(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The one word that stands beside every occurrence of a pattern, or 0."""
    least = np.minimum.reduceat(words, offsets)
    return np.where(least == np.maximum.reduceat(words, offsets), least, 0)


def phrases_of(text: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """All phrases of 2 to ``longest`` words between the zeros of a text, one length after the other.

    Gives their words (a row per phrase), their counts, and the only word to their left and to their right (0 if
    there are several, or a piece ends). A phrase is an interval in the index of the text and one in the index of
    the reversed text; a word to the right is looked up in the second and narrows both.
    """
    known, text = np.unique(np.concatenate([[0], text, [0]]), return_inverse=True)
    if len(known) < 2:
        return
    forward, backward = WordIndex(text, longest), WordIndex(text[::-1], longest)
    sizes = np.bincount(text)
    left = right = (np.cumsum(sizes) - sizes)[1:]
    sizes, words = sizes[1:], np.arange(1, len(known))[:, None]
    for length in range(1, longest + 1):
        after, offsets = _neighbours(backward, right, sizes)
        if length > 1:
            yield known[words], sizes, known[_only(*_neighbours(forward, left, sizes))], known[_only(after, offsets)]
        steps, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes) * len(known) + after, return_counts=True)
        owner, word = np.divmod(steps, len(known))
        smaller = np.cumsum(counts) - counts - offsets[owner]
        owner, word, smaller, sizes = (column[word > 0] for column in (owner, word, smaller, counts))
        if not len(owner):
            return
        left, right = left[owner] + smaller, backward.extend(word, right[owner])
        words = np.column_stack([words[owner], word])


def _runs(text: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Words linked to a neighbour, with a 0 wherever two that follow one another are not linked."""
    linked = np.concatenate([[False], linked, [False]])
    kept = np.flatnonzero(linked[1:] | linked[:-1])
    breaks = np.cumsum(~linked[kept])
    runs = np.zeros(len(kept) + (breaks[-1] if len(breaks) else 0), np.int64)
    runs[np.arange(len(kept)) + breaks - 1] = text[kept]
    return runs


def long_phrase_codes(runs: DataFrame, longest: int, blocks: int) -> DataFrame:
    """The codes of all phrases of three and more words, with their counts in each shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, lang, words, text in _shard_rows(batches):
            found = [(_phrase_codes(lang, words, phrases, blocks), counts) for phrases, counts, *_ in phrases_of(text, longest) if phrases.shape[1] > 2]
            if found:
                yield _packed(bundle, *[np.concatenate(column) for column in zip(*found, strict=True)])

    return runs.select("bundle", "lang", "words", "text").mapInArrow(run, _PACKED)


def _added_up(parts: list[pa.Table]) -> pa.Table:
    """One row for each phrase, with its neighbour on a side if all parts have the same one there."""
    every = pc.CountOptions(mode="all")
    sides = [(side, *how) for side in ("before", "after") for how in (("min",), ("count_distinct", every))]
    total = pa.concat_tables(parts).group_by(["phrase", "length"]).aggregate([("n", "sum"), *sides]).combine_chunks()
    only = {side: pc.if_else(pc.equal(total[f"{side}_count_distinct"], 1), total[f"{side}_min"], None) for side in ("before", "after")}
    return pa.table({"phrase": total["phrase"], "length": total["length"], "n": total["n_sum"], **only})


def phrase_counts(runs: DataFrame, longest: int, blocks: int) -> DataFrame:
    """Phrases of each bundle of shards with their counts and their only left and right neighbours.

    ``runs`` also has the frequent ``codes`` of each bundle's long phrases, and has the shards of a bundle one after the
    other. A phrase of no words stands for all words.
    """

    def table(phrases: pa.Array, length: int, counts: np.ndarray, before: pa.Array, after: pa.Array) -> pa.Table:
        return pa.table({"phrase": phrases, "length": pa.array(np.full(len(phrases), length, np.int32)), "n": pa.array(counts, pa.int64()),
                         "before": before, "after": after})

    def tables(lang: str, words: pa.Array, text: np.ndarray, counts: np.ndarray, codes: np.ndarray) -> Iterator[pa.Table]:
        none = pa.nulls(len(words), pa.string())
        yield table(pa.array([""]), 0, counts[:1], none[:1], none[:1])
        yield table(words[1:], 1, counts[1:], none[1:], none[1:])
        beside = pa.concat_arrays([pa.nulls(1, pa.string()), words[1:]])
        for found in phrases_of(text, longest):
            if found[0].shape[1] > 2:
                chosen = np.isin(_phrase_codes(lang, words, found[0], blocks), codes)
                found = [column[chosen] for column in found]
            phrases, counts, before, after = found
            if len(phrases):
                joined = pc.binary_join_element_wise(*[words.take(pa.array(w)) for w in phrases.T], " ")
                yield table(joined, phrases.shape[1], counts, beside.take(pa.array(before)), beside.take(pa.array(after)))

    def rows(lang: str, total: pa.Table) -> Iterator[pa.RecordBatch]:
        for batch in total.combine_chunks().to_batches(BATCH_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(batch), pa.string()), *batch.columns], ["lang", *batch.schema.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = None, None
        for bundle, lang, words, text, counts, frequent in _shard_rows(batches):
            if held and ((bundle, lang) != last or len(held) > BUNDLE_ROWS):
                yield from rows(last[1], held)
                held = None
            codes = frequent.values.to_numpy() if frequent.is_valid else np.empty(0, np.int64)
            found = list(tables(lang, words, text, counts.values.to_numpy(), codes))
            held, last = _added_up([held, *found] if held else found), (bundle, lang)
        if held:
            yield from rows(last[1], held)

    return runs.select("bundle", "lang", "words", "text", "counts", "codes").mapInArrow(
        run, "lang string, phrase string, length int, n long, before string, after string")


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in texts of one language.

    ``n`` is the count and ``length`` the number of words (0 for the row that counts all words of a language).
    ``extends`` tells that every occurrence stands beside the same word.
    """
    shards = cut_lineage(word_shards(docs, shard_words), "shards")
    blocks = (shards.agg(F.sum("size")).first()[0] or 0) // SHARD_WORDS + 1
    pairs = frequent_codes(word_and_pair_codes(shards, blocks), least)
    runs = cut_lineage(frequent_runs(shards.join(pairs.withColumnRenamed("owner", "shard"), "shard", "left"), blocks), "runs")
    long = frequent_codes(long_phrase_codes(runs, longest, blocks), least).withColumnRenamed("owner", "bundle")
    counts = phrase_counts(runs.join(long, "bundle", "left"), longest, blocks)

    def same(side: str) -> Column:
        return (F.count(side) == F.count("*")) & (F.min(side) == F.max(side))

    total = counts.groupBy("lang", "phrase", "length").agg(
        F.sum("n").alias("n"), F.coalesce(same("before") | same("after"), F.lit(False)).alias("extends"))
    return total.where(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Reads ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are ignored, and repeated rows count. A-Z
    count as a-z, pieces end at ``. , ; : ! ?`` and line breaks, and words at spaces and tabs.

    A phrase of 2 to ``longest`` words that occurs ``a`` times, at least ``least``, is cut in two parts that occur ``l``
    and ``r`` times; with ``n`` words in all, its score is ``1000 a n / (l r)``, rounded down, at its lowest cut (the
    first of equals). A phrase that always stands within the same longer one of at most ``longest`` words is left out.
    Ties go to the greater ``a``, then to the phrase that sorts first.
    """
    phrases = cut_lineage(frequent_phrases(docs, least, longest, shard_words), "phrases")
    sizes = phrases.where("length = 0").select("lang", F.col("n").alias("all"))
    known = phrases.where("length > 0").select("lang", "phrase", "n")
    cuts = (phrases.where(f"length > 1 AND (length = {int(longest)} OR NOT extends)")
            .select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("rest", F.expr("substring(phrase, length(first) + 2)")))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "all", "l", "r")}
    scored = cuts.join(sizes, "lang").select("*", (exact["a"] * exact["all"] * 1000).alias("_over"), (exact["l"] * exact["r"]).alias("_under"))
    lowest = scored.select("*", F.expr("_over div _under").alias("score")).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", F.col("all").alias("n"))).alias("c"))
    found = lowest.select("lang", "phrase", "c.*")
    # Most rows may be of one language, so each of many parts finds its best first.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    found = found.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "_part"], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return found.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest collocations of each language of the documents table."""
    return collocations(read_table(spark, tables, "documents"))
