"""Packing documents into training sequences of several context sizes."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slowlens.llm.common import read_table

#: Context sizes in tokens, longest first; each is twice the next.
TIERS = (2048, 1024, 512, 256)
#: Tokens of one training step.
STEP_TOKENS = 8 * TIERS[0]
#: Bytes of words and ids that a worker remembers: the first it meets, which has the frequent ones among them.
REMEMBERED_BYTES = 32 << 20
#: What an entry takes beside its word and ids, about.
_ENTRY_BYTES = 170
#: Marks that end a word without changing its ids.
_MARKS = (b".", b",", b"!", b"?", b";", b":")
#: Words of lower-case Latin letters whose UTF-8 bytes stand for themselves in byte-level vocabularies.
_LATIN = re.compile(rb"(?:[a-z]|\xc3[\xa1-\xac\xae-\xb6\xb8-\xbf])+")


class WordIds(dict):
    """Token ids, as little-endian 32-bit bytes, of words in UTF-8, found when first asked for.

    A closing mark is looked up by itself. Lower-case Latin words need no
    normalisation and go straight to the tokenizer's model if it agrees on samples.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.room = tokenizer, tokenizer.model, REMEMBERED_BYTES
        self.marks = {mark: self.whole(mark) for mark in _MARKS}
        self.latin = all(self.direct(w.encode()) == self.whole(w.encode())
                         for w in ("the", "unforeseeably", "über", "préférée"))

    def whole(self, text: bytes) -> bytes:
        found = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0]
        return np.array(found.ids, "<u4").tobytes()

    def direct(self, word: bytes) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(word.decode("latin-1"))])

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in self.marks and word[-2:-1].isalnum():
            return self[word[:-1]] + self.marks[word[-1:]]
        ids = self.direct(word) if self.latin and _LATIN.fullmatch(word) else self.whole(word)
        if self.room > 0:
            self.room -= _ENTRY_BYTES + len(word) + len(ids)
            self[word] = ids
        return ids


class Encoder:
    """Token ids of texts as little-endian 32-bit bytes.

    Where a tokenizer drops white space, words have the same ids wherever they
    stand, so those of frequent words are remembered. Other tokenizers get whole texts.
    """

    def __init__(self, path: str):
        # Spark runs a worker per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.words = WordIds(Tokenizer.from_file(path))
        parts = (b"ab,c", b"d", b"e's", b"12", b".")
        self.by_word = self.words.whole(b"aB,c  d\ne's 12.") == b"".join([self.words.whole(part) for part in parts])

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self.words.whole(text.encode())
        words = text.encode().lower().split()
        if "<|" in text:
            # The strings of special tokens count only as they are written.
            words = [word if b"<|" in word else word.lower() for word in text.encode().split()]
        return b"".join(map(self.words.__getitem__, words))


_encoders: dict[str, Encoder] = {}


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Pack whole documents into sequences of at most 2048 tokens.

    Reads ``doc_id`` and ``text``; a null text is empty. ``tokenizer`` is the
    path of a tokenizer file that every executor has. A document is its ids
    and then ``end_id``.

    A document goes to the shortest context size that holds it, or to the longest.
    Each size is packed by itself, documents following one another and cut
    where a sequence is full, so long documents keep long contexts. What the
    sizes have left over at the end of a partition fills long windows
    together; only the last of those is short. Sequences are dealt to steps
    of equal token counts.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``ids``
    (little-endian 32-bit), ``doc_tokens``, ``sequence_id``, ``offset``, ``sequence_tokens``
    and ``step_id``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, Encoder(tokenizer))
        base = TaskContext.get().partitionId() << 32
        waiting: dict[int, list[tuple]] = {tier: [] for tier in TIERS}
        filled = dict.fromkeys(TIERS, 0)
        rows: list[tuple] = []
        sequences, steps, open_steps = 0, 0, []

        def close(pieces: list[tuple], tokens: int) -> None:
            nonlocal sequences, steps
            step = next((s for s in open_steps if s[1] + tokens <= STEP_TOKENS), None)
            if step is None:
                step = [steps, 0]
                steps += 1
                open_steps.append(step)
            step[1] += tokens
            if step[1] == STEP_TOKENS:
                open_steps.remove(step)
            offset = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, len(ids) // 4, ids, total, base + sequences, offset, tokens, base + step[0]))
                offset += len(ids) // 4
            sequences += 1

        def add(tier: int, doc_id: int, start: int, ids: bytes, total: int) -> None:
            at = 0
            while at < len(ids):
                piece = ids[at : at + 4 * (tier - filled[tier])]
                waiting[tier].append((doc_id, start + at // 4, piece, total))
                filled[tier] += len(piece) // 4
                at += len(piece)
                if filled[tier] == tier:
                    close(waiting[tier], tier)
                    waiting[tier], filled[tier] = [], 0

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            rows.clear()
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                total = len(ids) // 4
                add(next((t for t in reversed(TIERS) if total <= t), TIERS[0]), doc_id, 0, ids, total)
                if len(rows) >= 5000:
                    yield flush()
        longest = TIERS[0]
        for tier in TIERS[1:]:
            rest, waiting[tier], filled[tier] = waiting[tier], [], 0
            for piece in rest:
                add(longest, *piece)
        if waiting[longest]:
            close(waiting[longest], filled[longest])
        if rows:
            yield flush()
        # The worker stays for later stages, which need the memory.
        pa.default_memory_pool().release_unused()

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_id"]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
             "sequence_tokens long, step_id long")


def word_tokenizer() -> str:
    """Path of the word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(read_table(spark, tables, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_tokens", "step_id")
