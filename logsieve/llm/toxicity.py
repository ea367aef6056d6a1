"""Toxic passages: maximum-scoring segments of token log-odds.

Every token gets the log-odds of standing in a toxic text, with a Dirichlet
prior that draws rare words towards their stem and rare stems towards the
corpus; tokens without evidence count slightly against.  One linear scan finds
all maximal segments.  How high the best segment of a clean text of the same length
would score follows an extreme-value distribution; what exceeds it is a toxic
passage, and the passages' significance makes the document's score.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.labelled import id_remainder, training_documents
from logsieve.llm.words import LOWER, Block, blocks, distinct, span_hashes, text_bytes
from logsieve.sources.tables import read_table

#: Tokens are runs of letters and digits; bytes of other scripts count as letters.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
STEM_BYTES = 5
#: What a token without evidence adds to a segment.
DRIFT = -0.25
#: Pseudo-counts of the priors.
WORD_PRIOR, STEM_PRIOR = 2.0, 4.0
#: A token is suspect if its log-odds exceed ``LEAST`` even when lowered by ``CERTAIN`` standard errors.
LEAST, CERTAIN = 1.0, 2.5


@dataclass
class Model:
    """Scores of known words and stems (by sorted hash), and the calibration."""

    words: np.ndarray
    word_scores: np.ndarray
    stems: np.ndarray
    stem_scores: np.ndarray
    #: Location and scale of clean texts' best segments; slope and intercept of the document score.
    location: float = 0.0
    scale: float = 1.0
    slope: float = 1.0
    intercept: float = -3.0


def hashed_tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each token and of its stem, in lower case."""
    end = np.minimum(block.end, block.start + STEM_BYTES)
    return block.hashes(LOWER), span_hashes(block.data, block.start, end, LOWER)


def _find(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
    return at, known[at] == values if len(known) else np.zeros(len(values), bool)


def token_scores(model: Model, words: np.ndarray, stems: np.ndarray) -> np.ndarray:
    """Log-odds of each token: its own if known, else its stem's."""
    out = np.full(len(words), DRIFT)
    at, hit = _find(model.stems, stems)
    out[hit] = model.stem_scores[at[hit]]
    at, hit = _find(model.words, words)
    out[hit] = model.word_scores[at[hit]]
    out[1:][words[1:] == words[:-1]] = DRIFT  # a word said again at once is no new evidence
    return out


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)``, in one pass over the positive scores."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, high = i, sums[i], sums[i + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= high:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        found.append((start, i + 1, low, high))
    return [(a, b, high - low) for a, b, low, high in found]


def passages(model: Model, scores: np.ndarray) -> tuple[list[tuple[int, int, float]], float]:
    """Significant segments with their significance, and the sum of it: minus the log of the chance in a clean text."""
    chosen, total, usual = [], 0.0, model.location + model.scale * np.log(max(len(scores), 1))
    for a, b, value in segments(scores):
        expected = np.exp(-np.clip((value - usual) / model.scale, -30, 50))
        significance = -np.log(max(-np.expm1(-expected), 1e-20))
        if significance > 3:
            chosen.append((a, b, float(significance)))
            total += significance
    return chosen, total


def log_odds(owner: np.ndarray, tokens: np.ndarray, toxic: np.ndarray, prior: np.ndarray | float,
             weight: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens, their smoothed toxic share of documents, and how many documents have them."""
    at = distinct(owner, tokens)
    known, which, count = np.unique(tokens[at], return_inverse=True, return_counts=True)
    hits = np.bincount(which, weights=toxic[owner[at]], minlength=len(known))
    return known, (hits + weight * prior) / (count + weight), count


def learn(docs: list[tuple[int, np.ndarray, np.ndarray]]) -> Model:
    """Fit token scores on three quarters of the examples ``(label, words, stems)`` and calibrate on the rest.

    Every fourth example, from the first, calibrates; of the others only the distinct words matter.
    """
    counted = [d for i, d in enumerate(docs) if i % 4]
    held = [d for i, d in enumerate(docs) if i % 4 == 0]
    empty = np.empty(0, np.uint64)
    toxic = np.array([d[0] for d in counted], bool)
    base = min(max((toxic.sum() + 0.5) / (len(toxic) + 1), 1e-3), 1 - 1e-3)
    owner = np.repeat(np.arange(len(counted)), [len(d[1]) for d in counted])
    words, stems = (np.concatenate([empty, *(d[i] for d in counted)]) for i in (1, 2))
    known_stems, stem_share, stem_count = log_odds(owner, stems, toxic, base, STEM_PRIOR)
    _, first = np.unique(words, return_index=True)
    prior = stem_share[np.searchsorted(known_stems, stems[first])]
    known_words, word_share, word_count = log_odds(owner, words, toxic, prior, WORD_PRIOR)

    def scored(share: np.ndarray, count: np.ndarray) -> np.ndarray:
        odds = np.log(share / (1 - share)) - np.log(base / (1 - base))
        error = np.sqrt(1 / (count * share + 0.5) + 1 / (count * (1 - share) + 0.5))
        return np.where(odds - CERTAIN * error > LEAST, odds, DRIFT)

    stem_scores, word_scores = scored(stem_share, stem_count + STEM_PRIOR), scored(word_share, word_count + WORD_PRIOR)
    suspect = stem_scores > 0
    # Clean words need an entry only where their stem is suspect.
    kept = (word_scores > 0) | np.isin(stems[first], known_stems[suspect])
    model = Model(known_words[kept], word_scores[kept], known_stems[suspect], stem_scores[suspect])
    scores = [(label, token_scores(model, w, s)) for label, w, s in held]
    best = np.array([(max((v for _, _, v in segments(x)), default=0.0), np.log(max(len(x), 1)))
                     for label, x in scores if not label] or [(0.0, 0.0)])
    # Moments of a Gumbel distribution whose location grows with the log of the length.
    model.scale = max(float(best[:, 0].std()) * 6 ** 0.5 / np.pi, 0.5)
    model.location = float((best[:, 0] - model.scale * best[:, 1]).mean()) - 0.5772 * model.scale
    total = np.minimum([passages(model, x)[1] for _, x in scores] or [0.0], 50)
    truth = np.array([label for label, _ in scores] or [0], float)
    at = np.array([model.slope, model.intercept])
    x = np.stack([total, np.ones(len(total))])
    for _ in range(100):  # Newton steps of a logistic fit, kept short, with a mild pull to the starting point
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        slope = x @ (p - truth) + 0.1 * (at - [1.0, -3.0])
        at = at - np.clip(np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.1 * np.eye(2), slope), -0.2, 0.2)
    model.slope, model.intercept = max(float(at[0]), 0.0), float(at[1])
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Model:
    """Learn from a bounded sample of labelled documents, in one task that any executor can repeat.

    Without labelled documents no token is suspect, and all texts get the same low score.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            known = batch.column(1).to_numpy()
            for block in blocks(batch.column(2), between=BETWEEN):
                words, stems = hashed_tokens(block)
                for doc in range(block.docs):
                    at = np.arange(block.bounds[doc], block.bounds[doc + 1])
                    if len(examples) % 4:  # only counted, so once each is enough
                        at = at[np.unique(words[at], return_index=True)[1]]
                    if known[block.first + doc] is not None:
                        examples.append((int(known[block.first + doc]), words[at], stems[at]))
        yield pa.RecordBatch.from_arrays([pa.array([cloudpickle.dumps(vars(learn(examples)))])], ["model"])

    found = training_documents(docs, labels, label).mapInArrow(run, "model binary").first()
    return Model(**cloudpickle.loads(bytes(found[0]))) if found else learn([])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, passages`` of every row.

    ``score`` is the probability of label 1.  ``passages`` lists each significant
    toxic passage: its byte range in the text and its significance.  Texts
    without words have none and get the lowest score.
    """
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("significance", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), between=BETWEEN):
                scores = token_scores(model, *hashed_tokens(block))
                suspect = np.flatnonzero(block.per_doc((scores > 0).astype(np.int64)))
                total, found = np.zeros(block.docs), [[] for _ in range(block.docs)]
                for doc in suspect.tolist():
                    a, b = block.bounds[doc], block.bounds[doc + 1]
                    chosen, total[doc] = passages(model, scores[a:b])
                    found[doc] = [{"start": int(block.start[a + i] - block.offsets[doc]),
                                   "end": int(block.end[a + j - 1] - block.offsets[doc]), "significance": s}
                                  for i, j, s in chosen]
                logit = model.intercept + model.slope * np.minimum(total, 50)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.docs), pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30)))),
                     pa.array(found, pa.list_(passage))], ["doc_id", "score", "passages"])

    return docs.select("doc_id", text_bytes().alias("bytes")).mapInArrow(
        run, "doc_id bigint, score double, passages array<struct<start: bigint, end: bigint, significance: double>>")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document and its toxic passages, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    found = score(docs, fit(docs, read_table(spark, tables_dir, "labels")))
    return found.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
