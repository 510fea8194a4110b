"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language on the executors; the model is a matrix of
log probabilities with one row per language and one column per hash bucket.
Its size is fixed by the number of languages and buckets, so it is broadcast,
and texts are scored in batches, as one product of their sparse n-gram counts with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import hand_over_few_texts

BUCKETS = 1 << 16
UNDETERMINED = "und"
#: Characters scored at a time, for texts of any length.
PIECE_CHARS = 1 << 20
#: N-gram counts that are multiplied with the model at a time.
BATCH_COUNTS = 1 << 17


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """By code point: whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str, n: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of the n-grams of lower-cased letters; other characters count as one separator each."""
    total = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), PIECE_CHARS):
        piece = f" {text[max(0, at - n + 1) : at + PIECE_CHARS].lower()} "
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(_letters()[codes], codes, np.uint32(32)).astype(np.uint32)
        grams = np.zeros(max(0, len(codes) - n + 1), np.uint32)
        for k in range(n):
            grams = (grams + codes[k : k + len(grams)]) * np.uint32(0x9E3779B1)
            grams ^= grams >> np.uint32(15)
        total += np.bincount(grams & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    buckets = np.flatnonzero(total)
    return buckets, total[buckets]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their log priors, and log probabilities of the n-gram buckets (languages x buckets)."""

    languages: list[str]
    prior: np.ndarray
    log_probability: np.ndarray
    n: int = 3

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """For each text, the likeliest language and its posterior probability; undetermined without letters or languages."""
        batch: list[tuple[np.ndarray, np.ndarray] | None] = []
        size = 0
        for text in texts:
            known = text and self.languages and any(map(str.isalpha, text))
            batch.append(ngram_counts(text, self.n) if known else None)
            size += len(batch[-1][0]) if known else 0
            if size >= BATCH_COUNTS:
                yield from self._score(batch)
                batch, size = [], 0
        yield from self._score(batch)

    def _score(self, batch: list[tuple[np.ndarray, np.ndarray] | None]) -> Iterator[tuple[str, float]]:
        """Languages of texts given as sparse rows of counts; a row without counts is undetermined."""
        rows = [r for r in batch if r is not None]
        if rows:
            buckets, counts = (np.concatenate(c) for c in zip(*rows, strict=True))
            starts = np.cumsum([0, *(len(b) for b, _ in rows[:-1])])
            scores = np.stack([np.add.reduceat(line[buckets] * counts, starts) for line in self.log_probability]) + self.prior[:, None]
            best = scores.argmax(axis=0)
            certain = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
            found = zip(best.tolist(), certain.tolist(), strict=True)
        for row in batch:
            if row is None:
                yield UNDETERMINED, 0.0
            else:
                language, score = next(found)
                yield self.languages[language], score


def _most_per_language(counts: list[int], limit: int) -> float:
    """How many documents each language may give at most, so that all together give ``limit``."""
    for i, n in enumerate(sorted(counts)):
        even = limit / (len(counts) - i)
        if n > even:
            return even
        limit -= n
    return float("inf")


def train(labelled: DataFrame, n: int = 3, max_documents: int = 200_000, max_languages: int = 500) -> LanguageModel:
    """Fit a model to the columns text and lang; rows where either is null teach nothing.

    Beyond ``max_documents`` labelled rows, a share of the commonest languages, chosen by
    a hash of the text, is used, and all rows of the rarer ones; how common a language
    is counts in full.  More than ``max_languages`` labels are refused, as the
    model is held in memory.  Ties between languages go to the first in alphabetical
    order.  No labelled row gives a model that determines nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                total = totals.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                buckets, counts = ngram_counts(text.as_py(), n)
                total[buckets] += counts
                total[BUCKETS] += 1  # documents, so that one without n-grams shows its language
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen)), pa.array(seen), pa.array(total[seen])], names=["lang", "bucket", "n"])

    hand_over_few_texts(labelled.sparkSession)
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    per_language = known.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(per_language) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    documents = {r["lang"]: r["count"] for r in per_language}
    most = _most_per_language(list(documents.values()), max_documents)
    shares = [F.lit(x) for lang, n in documents.items() if n > most for x in (lang, int(most / n * (1 << 30)))]
    if shares:
        share = F.coalesce(F.try_element_at(F.create_map(*shares), F.col("lang")), F.lit(1 << 30))
        known = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share)
    counts = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    matrix = np.zeros((len(languages), BUCKETS + 1))
    row = np.array([languages.index(x) for x in table["lang"].to_pylist()], int)
    matrix[row, table["bucket"].to_numpy()] = table["n"].to_numpy()
    grams = matrix[:, :BUCKETS] + 0.5  # so that an unseen n-gram does not rule a language out
    prior = np.array([documents[x] for x in languages], float)
    return LanguageModel(
        languages, np.log(prior / max(1, prior.sum())),
        np.log(grams / grams.sum(axis=1, keepdims=True)), n)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred (a language of the model, or ``und``) and score (0 to 1, the posterior probability).

    Only the text decides, and all of it.  Null texts and texts without a letter are
    ``und`` with score 0.  All rows and columns come back; columns that are called
    lang_pred or score are replaced.
    """
    hand_over_few_texts(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(shared.value.predict(texts), columns=["lang_pred", "score"])

    own = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*own, predict("text").alias("_found")).select(*own, "_found.lang_pred", "_found.score")
