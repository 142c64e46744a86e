"""Toxic spans and document scores from a linear-chain conditional random field over words.

Each word is toxic or not; telling words add evidence, and the chain lets neighbouring
words support each other.  Marginals from the forward-backward recursion give the spans,
and their sum gives the document's score.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.llm import words
from fieldscan.llm.tables import read_documents, read_text_table

# The field is fitted on at most this many labelled documents of either class.
SAMPLE_DOCUMENTS = 2500
# Likelihood-ratio statistic beyond which a word tells toxic documents from clean ones.
TELLING = 18.0
SEGMENT = 24
TOXIC_FROM = 0.7
SPANS = "array<struct<first:int,last:int,probability:double>>"


@dataclass
class ToxicField:
    """Fitted field: telling words and their weights, chain potentials, and the score's calibration."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    links: np.ndarray
    slope: float
    offset: float

    def score(self, expected: np.ndarray) -> np.ndarray:
        """Probability that a document is toxic, from its expected number of toxic words."""
        return 1 / (1 + np.exp(-(self.offset + self.slope * np.log(expected + 0.01))))

    def marginals(self, evidence: np.ndarray, gaps: np.ndarray, after: int) -> np.ndarray:
        """Probability that each telling word of a document is toxic, given all its words.

        ``gaps`` holds the number of plain words before each telling word, ``after`` that
        behind the last.  A stretch of plain words is one power of the same matrix, so only
        telling words take a step.
        """
        word = np.exp([0.0, self.bias])
        values, vectors = np.linalg.eig(self.links * word)
        inverse = np.linalg.inv(vectors)
        shrink = values / np.abs(values).max()

        def plain(count: np.ndarray) -> np.ndarray:
            return np.einsum("ij,nj,jk->nik", vectors, shrink ** np.atleast_1d(count)[:, None], inverse)

        across = plain(gaps) @ self.links
        local = np.exp(np.stack([np.zeros(len(evidence)), self.bias + evidence], 1))
        ahead, back = np.empty((len(evidence), 2)), np.empty((len(evidence), 2))
        # No link leads to a document's first word.
        state = (word @ plain(gaps[0] - 1)[0] @ self.links if gaps[0] else np.ones(2)) * local[0]
        ahead[0] = state / state.sum()
        for i in range(1, len(evidence)):
            state = ahead[i - 1] @ across[i] * local[i]
            ahead[i] = state / state.sum()
        back[-1] = plain(after)[0].sum(1)
        for i in range(len(evidence) - 1, 0, -1):
            state = across[i] @ (local[i] * back[i])
            back[i - 1] = state / state.sum()
        both = ahead * back
        return both[:, 1] / both.sum(1)


# Field without telling words, which scores all documents alike.
NOTHING_LEARNED = ToxicField(np.empty(0, np.uint64), np.empty(0), -3.0, np.ones((2, 2)), 0.0, -2.0)


def telling_words(found: words.Words, toxic: np.ndarray) -> np.ndarray:
    """Hashes of the words that occur in clearly more toxic than clean documents."""
    own = [np.unique(found.hashes[a:b]) for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
    word, number = np.unique(np.concatenate(own), return_inverse=True)
    in_toxic = np.bincount(number, np.repeat(toxic, [len(x) for x in own]), len(word))
    total = np.bincount(number, minlength=len(word))
    share = toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (
            in_toxic * np.log(in_toxic / (total * share))
            + np.nan_to_num((total - in_toxic) * np.log((total - in_toxic) / (total * (1 - share))))
        )
    return word[(in_toxic > 2 * share * total / (1 + share)) & (ratio >= TELLING)]


def without_copies(found: words.Words) -> list[int]:
    """Documents of a sample, leaving out near copies: a copied text would make all its words telling."""
    seen: set[tuple[int, int]] = set()
    kept = []
    for doc, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:], strict=True)):
        runs = words.run_hashes(found.hashes[a:b], min(4, b - a)) if b > a else found.hashes[a:b]
        keys = {(salt, int(words.mix(runs ^ np.uint64(salt * 7919)).min())) for salt in range(1, 7)} if len(runs) else set()
        if keys and not keys & seen:
            kept.append(doc)
        seen |= keys
    return kept


def lookup(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each word in the vocabulary, or -1."""
    if not len(vocabulary):
        return np.full(len(hashes), -1)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[place] == hashes, place, -1)


def fit_chain(word: np.ndarray, label: np.ndarray, size: int, rounds: int = 80) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights of telling words, bias and log chain potentials that fit labelled segments of words.

    Rows of ``word`` and ``label`` are segments; gradient ascent on the conditional
    likelihood, with expectations from the forward-backward recursion over all rows at once.
    """
    weights, bias, chain = np.zeros(size + 1), -3.0, np.zeros((2, 2))
    seen = np.bincount(word.ravel() + 1, minlength=size + 1)[1:] + 1.0
    n, length = word.shape
    for _ in range(rounds):
        local = np.exp(np.clip(bias + np.where(word >= 0, weights[word], 0.0), -30, 30))
        local = np.stack([np.ones_like(local), local], 2)
        links = np.exp(chain)
        ahead, back = np.empty((length, n, 2)), np.ones((length, n, 2))
        ahead[0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            ahead[t] = ahead[t - 1] @ links * local[:, t]
            ahead[t] /= ahead[t].sum(1, keepdims=True)
        for t in range(length - 1, 0, -1):
            back[t - 1] = (back[t] * local[:, t]) @ links.T
            back[t - 1] /= back[t - 1].sum(1, keepdims=True)
        both = ahead * back
        miss = label - (both[..., 1] / both.sum(2)).T
        expected = np.zeros((2, 2))
        for t in range(1, length):
            pair = ahead[t - 1, :, :, None] * links * (local[:, t] * back[t])[:, None, :]
            expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        actual = np.bincount((label[:, :-1] * 2 + label[:, 1:]).ravel(), minlength=4).reshape(2, 2)
        known = word >= 0
        weights[:size] += 4 * (np.bincount(word[known], miss[known], size) - 0.02 * weights[:size]) / seen
        bias += 4 * miss.sum() / miss.size
        chain += 4 * ((actual - expected) / miss.size - 0.001 * chain)
    return weights[:size], float(bias), np.exp(chain)


def calibrate(expected: np.ndarray, toxic: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over the log of the expected toxic words."""
    x = np.stack([np.log(expected + 0.01), np.ones(len(expected))], 1)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (importance * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (importance * (toxic - p)) - 0.1 * beta)
        beta += np.clip(step, -2, 2)
    return max(float(beta[0]), 0.0), float(beta[1])


def document_marginals(field: ToxicField, found: words.Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each document: its telling words' places in it and their marginals."""
    number = lookup(field.vocabulary, found.hashes)
    at = np.flatnonzero(number >= 0)
    bounds = np.searchsorted(at, found.bounds)
    for start, end, a, b in zip(found.bounds[:-1], found.bounds[1:], bounds[:-1], bounds[1:], strict=True):
        own = at[a:b]
        gaps = np.diff(own, prepend=start - 1) - 1
        yield own, field.marginals(field.weights[number[own]], gaps, end - 1 - own[-1]) if b > a else own.astype(float)


def learn_field(texts: pa.Array, marks: np.ndarray, totals: dict[int, int]) -> ToxicField:
    """Fit the field on texts marked toxic (1) or clean (0); ``totals`` counts all labelled documents of either class."""
    kept = without_copies(words.find_words(texts, words.ALPHANUMERIC))
    toxic = marks[kept] if kept else marks[:0]
    if not 0 < toxic.sum() < len(toxic):
        return NOTHING_LEARNED
    found = words.find_words(texts.take(pa.array(kept)), words.ALPHANUMERIC)
    vocabulary = telling_words(found, toxic)
    number = lookup(vocabulary, found.hashes)
    label = np.where(number >= 0, np.repeat(toxic, np.diff(found.bounds)), 0)
    cut = len(number) // SEGMENT * SEGMENT
    number, label = number[:cut].reshape(-1, SEGMENT), label[:cut].reshape(-1, SEGMENT)
    telling = (number >= 0).any(1)
    used = telling | (np.arange(len(number)) % max(1, len(number) // (telling.sum() + 1000)) == 0)
    field = ToxicField(vocabulary, *fit_chain(number[used], label[used], len(vocabulary)), 0.0, 0.0)
    expected = np.array([p.sum() for _, p in document_marginals(field, found)])
    share = np.array([totals[0] / (toxic == 0).sum(), totals[1] / (toxic == 1).sum()])
    field.slope, field.offset = calibrate(expected, toxic, share[toxic] / share[toxic].mean())
    return field


def fit_toxic_field(docs: DataFrame, labels: DataFrame) -> ToxicField:
    """Fit the field on a sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values and unlabelled documents
    are ignored.  At most SAMPLE_DOCUMENTS documents of each class, chosen by a hash of
    their id, are read.  One task fits the field on them, and only the fitted field reaches
    the driver.  In a toxic document every telling word counts as toxic, in a clean one
    none.  Without both classes the field finds nothing and scores all documents alike.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = dict(known.groupBy("toxic").count().collect())
    if len(totals) < 2:
        return NOTHING_LEARNED
    clean, toxic = (
        known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS) for value in (0, 1)
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := list(batches):
            rows = pa.Table.from_batches(parts).combine_chunks()
            field = learn_field(pa.array(rows["text"].to_pylist(), pa.string()), rows["toxic"].to_numpy().astype(np.int64), totals)
            yield pa.record_batch({"field": pa.array([pickle.dumps(field)], pa.binary())})

    fitted = (
        docs.select("doc_id", "text")
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .select("doc_id", "text", "toxic")
        .repartition(1)
        .sortWithinPartitions("doc_id", "text")
        .limit(2 * SAMPLE_DOCUMENTS)
        .mapInArrow(fit, "field binary")
        .first()
    )
    return pickle.loads(fitted.field) if fitted else NOTHING_LEARNED


def score_toxicity(docs: DataFrame, field: ToxicField, keep_text: bool = False) -> DataFrame:
    """Score whole documents: all columns, but ``text`` only if asked, with ``score`` and ``toxic_spans``.

    Only the text decides.  A span is a telling word that is toxic with probability of a
    half or more: its characters (end exclusive) and that probability.  A null or empty text
    gets the score of a text without telling words.  No row is shuffled.
    """
    keep = [c for c in docs.columns if c not in ("text", "score", "toxic_spans")] + ["text"] * keep_text

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            found = words.find_words(part.column("text"), words.ALPHANUMERIC)
            begins = words.text_bytes(part.column("text"))[1]
            expected, spans = np.zeros(len(part)), []
            for doc, (at, p) in enumerate(document_marginals(field, found)):
                expected[doc] = p.sum()
                own, at, p = [], at[p >= 0.5], p[p >= 0.5]
                if len(at):
                    # Characters begin at bytes other than 10xxxxxx.
                    chars = np.concatenate([[0], np.cumsum((found.data[begins[doc] : begins[doc + 1]] & 0xC0) != 0x80)])
                    first, last = chars[found.starts[at] - begins[doc]], chars[found.ends[at] - begins[doc]]
                    own = [dict(first=a, last=b, probability=c) for a, b, c in zip(first.tolist(), last.tolist(), p.tolist(), strict=True)]
                spans.append(own)
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("probability", pa.float64())]))
            yield pa.record_batch(
                [*(part.column(c) for c in keep), pa.array(field.score(expected)), pa.array(spans, kind)],
                [*keep, "score", "toxic_spans"],
            )

    rest = "".join(f"`{name}` {kind}, " for name, kind in docs.select(*keep).dtypes)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(scan, f"{rest}score double, toxic_spans {SPANS}")


def held_out() -> str:
    """Rule for documents whose labels are never learned from: a third, by the checksum of the id."""
    return "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 3 = 1, false)"


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out third."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    field = fit_toxic_field(docs, read_text_table(spark, data_dir, "labels").where(f"not {held_out()}"))
    return score_toxicity(docs, field).select(
        "doc_id",
        F.expr(held_out()).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.col("toxic_spans"),
    )
