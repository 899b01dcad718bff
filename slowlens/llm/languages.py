"""Language proportions of documents by expectation-maximisation over n-gram models."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlens.llm.common import map_batches, read_table, seeds, text_slices, utf8_buffers

#: Documents per language that the models are fitted on, about.
FIT_ROWS = 4000
UNKNOWN = "und"
#: Languages with shares below this are first tried to be dropped all at once.
FAINT = 0.02

_GRAMS = 1 << 15
_LETTER = re.compile(r"[^\W\d_]")
_CODE = (seeds(256, start=300) >> np.uint64(32)).astype(np.uint32)
_CODE[ord("A") : ord("Z") + 1] = _CODE[ord("a") : ord("z") + 1]
_OTHER = [b for b in range(128) if not chr(b).isalpha()]
_CODE[_OTHER] = _CODE[0x20]


def gram_counts(texts: pa.Array) -> list[np.ndarray]:
    """For each text, how often each hashed three-byte sequence occurs; all ASCII non-letters count as a space.

    Texts get a space on both sides, so every letter is in a sequence.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    data, starts = utf8_buffers(pc.binary_join_element_wise(space, texts, space, none))
    code = _CODE[data]
    grams = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA6B) + code[2:] * np.uint32(0xC2B2AE35)
    blank = (code[:-2] == _CODE[0x20]) & (code[1:-1] == _CODE[0x20])
    grams = np.where(blank, _GRAMS, grams >> np.uint32(17)).astype(np.int64)
    return [np.bincount(grams[a : max(a, b - 2)], minlength=_GRAMS + 1)[:_GRAMS]
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]


@dataclass
class LanguageModels:
    """The chance of each hashed n-gram (column) in each language (row)."""

    names: list[str]
    chances: np.ndarray

    def mixture(self, counts: np.ndarray) -> dict[str, float]:
        """The languages of a text and their shares.

        Expectation-maximisation finds the shares that make the n-grams most
        likely. Languages are then dropped, the least needed first, as long as that
        lowers the likelihood by less than a penalty, half the logarithm of
        the n-gram count.
        """
        seen = np.flatnonzero(counts)
        weight = counts[seen].astype(float)
        total = weight.sum()
        if not total:
            return {}
        held = self.chances[:, seen]
        chosen = np.arange(len(self.names))
        shares, likelihood = _expect(held, weight, np.full(len(chosen), 1 / len(chosen)))
        penalty = 0.5 * np.log(total)
        clear = shares >= min(FAINT, shares.max())
        if not clear.all():
            # What is lost in all bounds what is lost with each.
            fewer, less = _expect(held[clear], weight, shares[clear] / shares[clear].sum())
            if likelihood - less <= penalty:
                chosen, shares, likelihood = chosen[clear], fewer, less
        while len(chosen) > 1:
            # Dropping a language costs at most this much, which is what it costs with the others' proportions unchanged.
            parts = shares[:, None] * held[chosen]
            others = np.maximum(parts.sum(axis=0) - parts, 1e-300) / (1 - shares[:, None])
            for least in np.argsort(-(np.log(others) @ weight)):
                rest = np.delete(np.arange(len(chosen)), least)
                fewer, less = _expect(held[chosen[rest]], weight, shares[rest] / shares[rest].sum())
                if likelihood - less <= penalty:
                    break
            else:
                break
            chosen, shares, likelihood = chosen[rest], fewer, less
        return {self.names[i]: float(s) for i, s in zip(chosen, shares, strict=True)}


def _expect(held: np.ndarray, weight: np.ndarray, shares: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Shares after some rounds of expectation-maximisation, and their log-likelihood."""
    total = weight.sum()
    for _ in range(rounds if len(shares) > 1 else 0):
        shares = shares * (held @ (weight / (shares @ held))) / total
        shares = np.maximum(shares, 1e-9) / np.maximum(shares, 1e-9).sum()
    return shares, float(weight @ np.log(shares @ held))


def fit_languages(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModels:
    """Fit n-gram models on ``doc_id``, ``text`` and ``lang``, using about ``fit_rows`` documents per language.

    Rows without text or language are left out. Languages are few; their names
    and models reach the driver.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels([], np.zeros((0, _GRAMS)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, fit_rows / n))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) <= share[F.col("lang")] * 1_000_003

    def count(table: pa.Table) -> pa.Table:
        total = np.ones(_GRAMS)
        for batch in table.to_batches():
            for part in text_slices(batch, "text"):
                for counts in gram_counts(part.column("text")):
                    total += counts
        return pa.table({"lang": table.column("lang")[:1], "counts": [total.tobytes()]})

    rows = sorted(labelled.where(drawn).groupBy("lang").applyInArrow(count, "lang string, counts binary").collect())
    chances = np.array([np.frombuffer(r.counts) for r in rows]).reshape(len(rows), _GRAMS)
    return LanguageModels([r.lang for r in rows], chances / chances.sum(axis=1, keepdims=True))


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add the languages of each whole text to the columns of ``docs``.

    ``lang_pred`` is the language with the largest share, ``score`` that share
    and ``languages`` all chosen languages with theirs. A text that is null or has no
    letters is ``und`` with a score of 0. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "languages")
    schema = docs.schema.simpleString()[len("struct<") : -1]
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        best, scores, all_ = [], [], []
        for part in text_slices(batch, "text"):
            column = part.column("text")
            for text, counts in zip(column, gram_counts(column), strict=True):
                found = shared.value.mixture(counts) if _LETTER.search(text.as_py() or "") and shared.value.names else {}
                best.append(max(found, key=found.get) if found else UNKNOWN)
                scores.append(min(1.0, max(found.values(), default=0.0)))
                all_.append(list(found.items()))
        return (batch.append_column("lang_pred", pa.array(best)).append_column("score", pa.array(scores, pa.float64()))
                .append_column("languages", pa.array(all_, pa.map_(pa.string(), pa.float64()))))

    return map_batches(docs, run, f"{schema}, lang_pred string, score double, languages map<string, double>")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out of fitting."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    models = fit_languages(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text"), models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
