"""Toxicity scoring with a support vector machine (SVM) on a subsequence string kernel.

The similarity of two sentences is the sum over their word pairs. Words are compared using two
powers of the subsequence kernel: a low one that tolerates inserted and missing characters, and a
high one that separates an insult from a similarly spelled benign word. The kernel is approximated
with the Nystroem method, using the words most associated with the toxic label as landmarks.

The SVM is trained on sentences by multiple-instance learning (Andrews, Tsochantaridis and Hofmann,
2002): every sentence of a clean text is clean, and a toxic text contributes those that the current
model scores highest. Texts that are single labelled sentences work the same way. A text's score is
computed from its highest sentence margins, calibrated by logistic regression.
"""

from __future__ import annotations

import json
import random
import string
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.batches import map_texts, slices
from gleanery.llm.sentences import Sentences, split_sentences
from gleanery.llm.string_kernel import SubsequenceKernel
from gleanery.llm.training import (
    fit_logistic,
    sample_labelled_documents,
    sigmoid_column,
    with_prediction,
)
from gleanery.operators.ordering import top_per_group
from gleanery.scratch import scratch_scope, stage_with_metrics

MAX_TRAINING_ROWS = 10_000
N_LANDMARKS = 160
CANDIDATES_PER_TEXT = 3
KERNEL_POWERS = (4, 16)
COST = 30.0
MINING_PASSES = 3
TOP_K_SENTENCES = 3
# Evidence (in nats) at which a single word marks a sentence as toxic in the initial model.
HIGH_CONFIDENCE_STRENGTH = 7.0
# SVM cost of the augmented examples, in which an insult has one character inserted.
OBFUSCATION_COST = 100.0
_SLICE_BYTES = 12 << 20
_MAX_CACHED_WORDS = 500_000
_POOLING_BYTES = 128 << 10
_TRAINING_ROWS_PER_TASK = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of the sentence-level SVM and its text-level calibration.

    A sentence's margin is ``bias`` plus one term per word, linear in its landmark kernel features.
    A text's log odds are ``offset`` plus the dot product of ``scales`` with three summaries of its
    tanh-scaled margins: the maximum, the mean of the top two, and the mean of the top 20%.
    """

    landmarks: list[str]
    coefficients: np.ndarray
    bias: float
    scales: tuple[float, ...] = (4.0, 0.0, 0.0)
    offset: float = 0.0

    def word_terms(self, words: pa.Array) -> np.ndarray:
        word_scores = np.zeros(len(words))
        for rows, kernels in SubsequenceKernel(self.landmarks).in_steps(words):
            word_scores[rows] = np.einsum(
                "ij,j->i", _kernel_powers(kernels), self.coefficients
            )
        return word_scores

    def to_json(self) -> str:
        return json.dumps(vars(self) | {"coefficients": self.coefficients.tolist()})

    @classmethod
    def from_json(cls, text: str) -> ToxicityModel:
        params = json.loads(text)
        coefficients = np.array(params["coefficients"], np.float32)
        return cls(
            **params | {"coefficients": coefficients, "scales": tuple(params["scales"])}
        )


class _ToxicityScorer:
    """Applies a model to batches of texts, caching word scores until the cache is full.

    The cache is a broadcast variable because each worker keeps its own copy across tasks. It is
    only an optimisation: a new worker starts with an empty cache and produces the same results.
    """

    def __init__(self, spark: SparkSession, model: ToxicityModel):
        self._model = model
        self._memory = spark.sparkContext.broadcast(
            [pa.array([], pa.string()), np.empty(0)]
        )

    def _word_terms(self, words: pa.Array) -> np.ndarray:
        cached_words, cached_scores = self._memory.value
        cache_indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy()
        word_scores = np.empty(len(words))
        is_new = cache_indices < 0
        word_scores[~is_new] = cached_scores[cache_indices[~is_new]]
        word_scores[is_new] = self._model.word_terms(words.filter(is_new))
        if len(cached_words) < _MAX_CACHED_WORDS:
            self._memory.value[:] = (
                pa.concat_arrays([cached_words, words.filter(is_new)]),
                np.concatenate((cached_scores, word_scores[is_new])),
            )
        return word_scores

    def examine(self, texts: pa.Array) -> pa.Array:
        """Return each text's margin ``summaries`` and its top-scoring normalised ``sentences``."""
        sentences = split_sentences(texts)
        (vocabulary, codes, word_offsets), offsets = sentences
        word_scores = self._word_terms(vocabulary)[codes]
        margins = self._model.bias + np.add.reduceat(word_scores, word_offsets[:-1])
        scaled_margins = np.tanh(margins)
        summaries = []
        top_indices = [np.empty(0, int)]
        for start, stop in pairwise(offsets):
            order = start + np.argsort(-margins[start:stop], kind="stable")
            summaries.append(
                [scaled_margins[order[:n]].mean() for n in (1, 2, 1 + len(order) // 5)]
            )
            top_indices.append(order[:TOP_K_SENTENCES])
        flat_indices = np.concatenate(top_indices)
        fields = [margins[flat_indices], sentences.texts(flat_indices)]
        top_sentences = pa.StructArray.from_arrays(fields, ["margin", "words"])
        sentence_lists = pa.ListArray.from_arrays(
            np.cumsum([len(x) for x in top_indices]), top_sentences
        )
        return pa.StructArray.from_arrays(
            [pa.array(summaries), sentence_lists], ["summaries", "sentences"]
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    n_landmarks: int = N_LANDMARKS,
) -> ToxicityModel:
    """Train a model on at most ``max_rows`` labelled texts, where ``label`` 1 means toxic.

    Each pass collects a few sentences per text to the driver. ``n_landmarks`` should exceed the
    number of distinct insults. If the labels contain only one class, the model always predicts it.
    If there are no labels, it always predicts non-toxic.
    """
    spark = documents.sparkSession
    with scratch_scope(spark):
        sample, metrics = stage_with_metrics(
            sample_labelled_documents(documents, labels, max_rows),
            "labelled",
            n_rows=F.count("*"),
            rate=F.avg("label"),
        )
        if metrics["rate"] in (None, 0, 1):
            return ToxicityModel(
                [], np.empty(0, np.float32), 1.0 if metrics["rate"] else -1.0
            )
        sample = sample.repartition(-(-metrics["n_rows"] // _TRAINING_ROWS_PER_TASK))
        model = _build_initial_model(sample, metrics["rate"], n_landmarks)
        clean: set[str] = set()
        for _ in range(MINING_PASSES):
            mined = sample.select(
                "label", _score_texts(spark, model)["sentences"]
            ).collect()
            clean |= {
                x.words
                for label, sentences in mined
                if not label
                for x in _select_toxic_candidates(sentences)
            }
            toxic = {
                x.words
                for label, sentences in mined
                if label
                for x in _select_toxic_candidates(sentences)
            }
            model = _fit_sentence_classifier(model, sorted(toxic), sorted(clean))
        summaries = _score_texts(spark, model)["summaries"]
        return _calibrate(model, sample.select("label", summaries).collect())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` and ``worst_sentence``, computed over the full text.

    The text is the only input, and null is scored as an empty string. Rows are scored
    independently without a shuffle, so null ids, duplicate rows and empty tables need no special
    handling. Existing columns with the same names as the outputs are overwritten.
    """
    scorer_output = F.col("score")
    terms = (
        scale * scorer_output["summaries"][i] for i, scale in enumerate(model.scales)
    )
    output_columns = {
        "score": sigmoid_column(sum(terms, F.lit(model.offset))),
        "worst_sentence": scorer_output["sentences"][0]["words"],
    }
    scored = documents.withColumn("score", _score_texts(documents.sparkSession, model))
    return with_prediction(scored.withColumns(output_columns))


def _score_texts(spark: SparkSession, model: ToxicityModel) -> Column:
    fields = "summaries array<double>, sentences array<struct<margin: double, words: string>>"
    return map_texts(_ToxicityScorer(spark, model).examine, fields, _SLICE_BYTES)


def _select_toxic_candidates(top_sentences: list[Row]) -> list[Row]:
    return top_sentences[:1] + [
        sentence for sentence in top_sentences[1:] if sentence.margin > 0
    ]


def _calibrate(model: ToxicityModel, examples: list[Row]) -> ToxicityModel:
    """Fit the calibration offset and scales.

    Summaries with a negative scale are dropped so that more insults cannot lower the score.
    """
    labels, summaries = map(np.array, zip(*sorted(examples)))
    is_active = np.ones(len(model.scales), bool)
    while True:
        offset, scales = fit_logistic(
            summaries * is_active, labels, np.ones(len(labels)), ridge=1.0
        )
        if scales.min() >= 0:
            return replace(model, scales=tuple(scales.tolist()), offset=offset)
        is_active[scales.argmin()] = False


def _build_initial_model(
    sample: DataFrame, base_rate: float, n_landmarks: int
) -> ToxicityModel:
    """Select as landmarks the words with the strongest evidence of above-average toxicity.

    Each toxic text contributes only its top-ranked words, to exclude words that merely co-occur
    with an insult.
    """
    distinct_words = map_texts(_distinct_word_lists, "array<string>")
    words = sample.select(
        "doc_id", "label", F.explode_outer(distinct_words).alias("word")
    )
    n_toxic = F.sum("label")
    n_clean = F.sum(1 - F.col("label"))
    toxic_rate = (n_toxic + base_rate) / (n_toxic + n_clean + 1)
    evidence = n_toxic * F.log(toxic_rate / base_rate) + n_clean * F.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    strengths = words.groupBy("word").agg(
        F.when(toxic_rate > base_rate, evidence * toxic_rate).alias("strength")
    )
    candidates = words.filter("label = 1").join(
        strengths.filter("strength > 0 and word != ''"), "word"
    )
    sort_keys = [F.desc("strength"), "word"]
    top_candidates = top_per_group(
        candidates, ["doc_id"], sort_keys, CANDIDATES_PER_TEXT
    )
    landmarks = (
        top_candidates.select("word", "strength")
        .distinct()
        .orderBy(*sort_keys)
        .take(n_landmarks)
    )

    coefficients = np.zeros((len(KERNEL_POWERS), len(landmarks)), np.float32)
    coefficients[-1] = [row.strength for row in landmarks]
    return ToxicityModel(
        [row.word for row in landmarks], coefficients.ravel(), -HIGH_CONFIDENCE_STRENGTH
    )


def _distinct_word_lists(texts: pa.Array) -> pa.Array:
    words, offsets = split_sentences(texts)
    distinct = words._replace(offsets=words.offsets[offsets]).distinct()
    return pa.ListArray.from_arrays(
        distinct.offsets, distinct.vocabulary.take(distinct.codes)
    )


def _fit_sentence_classifier(
    model: ToxicityModel, toxic: list[str], clean: list[str]
) -> ToxicityModel:
    obfuscated = _make_obfuscated_examples(model, toxic, clean)
    groups = ((toxic, 1, COST), (obfuscated, 1, OBFUSCATION_COST), (clean, -1, COST))
    examples = [(text, sign, cost) for texts, sign, cost in groups for text in texts]
    texts, signs, costs = zip(*examples)
    kernel = SubsequenceKernel(model.landmarks)
    whitening = _nystrom_whitening(
        kernel.matrix(pa.array(model.landmarks, pa.string()))
    )
    batches = slices(pa.array(texts), _POOLING_BYTES)
    features = np.vstack(
        [_pooled_kernel_features(kernel, batch) @ whitening for batch in batches]
    )
    weights, bias = fit_linear_svm(features, np.array(signs), np.array(costs))
    return replace(
        model, coefficients=(whitening @ weights).astype(np.float32), bias=bias
    )


def _make_obfuscated_examples(
    model: ToxicityModel, toxic: list[str], clean: list[str]
) -> list[str]:
    """Generate misspelled toxic examples for data augmentation.

    The top-scoring word of each toxic sentence has a random letter inserted and is prepended to a
    random clean sentence.
    """
    vocabulary = sorted({word for sentence in toxic for word in sentence.split()})
    word_scores = dict(
        zip(vocabulary, model.word_terms(pa.array(vocabulary, pa.string())))
    )
    rng, examples = random.Random(0), []
    for words in filter(None, map(str.split, toxic)):
        top_word = max(words, key=word_scores.get)
        position = rng.randint(1, len(top_word))
        obfuscated = (
            top_word[:position]
            + rng.choice(string.ascii_lowercase)
            + top_word[position:]
        )
        examples.append(f"{obfuscated} {rng.choice(clean)}")
    return examples


def _kernel_powers(kernels: np.ndarray) -> np.ndarray:
    # Clamp small values, whose powers would be subnormal floats and slow down arithmetic.
    squares = {1: np.maximum(kernels, 0.01)}
    while (power := max(squares)) < max(KERNEL_POWERS):
        squares[2 * power] = np.square(squares[power])
    return np.hstack([squares[power] for power in KERNEL_POWERS])


def _pooled_kernel_features(kernel: SubsequenceKernel, texts: pa.Array) -> np.ndarray:
    (vocabulary, codes, word_offsets), offsets = split_sentences(texts)
    return np.add.reduceat(
        _kernel_powers(kernel.matrix(vocabulary))[codes], word_offsets[offsets[:-1]]
    )


def _nystrom_whitening(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the Nystroem map: the inverse square root of the landmark Gram matrix, per power."""
    size = len(gram_matrix)
    whitening = np.zeros((len(KERNEL_POWERS) * size,) * 2, np.float32)
    for i, power in enumerate(KERNEL_POWERS):
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix.astype(float) ** power)
        block = slice(i * size, (i + 1) * size)
        whitening[block, block] = (
            eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-4)) @ eigenvectors.T
        )
    return whitening


def fit_linear_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray, max_steps: int = 50
) -> tuple[np.ndarray, float]:
    """Minimise ``|w|^2 + sum(cost * hinge^2)`` by the primal Newton method (Chapelle, 2007)."""
    design = np.column_stack((features, np.ones(len(features))))
    penalty = np.append(np.ones(features.shape[1]), 1e-6)

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signs * (design @ weights), 0)

    def objective(weights: np.ndarray) -> float:
        return penalty @ weights**2 + costs @ slack(weights) ** 2

    weights = np.zeros(design.shape[1])
    for _ in range(max_steps):
        is_support = slack(weights) > 0
        sqrt_costs = np.sqrt(costs[is_support])
        weighted = design[is_support]
        weighted *= sqrt_costs[:, None]
        hessian = np.diag(penalty) + weighted.T @ weighted
        step = (
            np.linalg.solve(hessian, (sqrt_costs * signs[is_support]) @ weighted)
            - weights
        )
        previous_loss = objective(weights)
        weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
        if previous_loss - objective(weights) <= 1e-6 * previous_loss:
            break
    return weights[:-1], float(weights[-1])
