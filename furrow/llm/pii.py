"""Finding and masking personal data by weak supervision. The texts meet only built-in functions.

Regex, gazetteer and context labelers vote on loosely matched candidates. Expectation-maximisation over the
votes of the whole corpus estimates how reliable each labeler is, and so gives each candidate a soft label.
Those train a classifier on the candidate's shape and neighbouring word, which also speaks where the
labelers are silent or tied. Its spans are added to those of the sure patterns, which always stay.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.pii_rules import KINDS, LABELERS, find_candidates, sure_spans
from furrow.llm.rows import null_to_empty, store
from furrow.llm.spans import let, mask_spans, make_span
from furrow.llm.weak_labels import estimate_accuracies, fit_logistic, log_odds, logistic

_FEATURE_BUCKETS = 1 << 12
_FEATURES_PER_SPAN = 4
# The features were learnt from the votes, so at full weight they would count the same evidence twice.
_FEATURE_SHARE = 0.5


@dataclass(frozen=True)
class SpanClassifier:
    accuracies: dict[str, float]
    feature_weights: list[float]

    def probability(self, candidate: Column) -> Column:
        """How likely one of the :func:`candidates` is personal data."""
        weights = F.from_json(F.lit(json.dumps(self.feature_weights)), "array<double>")
        learnt = F.aggregate(
            _features(candidate),
            F.lit(0.0),
            lambda total, bucket: total + F.get(weights, bucket),
        )
        strengths = (float(log_odds(self.accuracies[labeler])) for labeler in LABELERS)
        voted = sum(
            candidate["votes"][index] * strength
            for index, strength in enumerate(strengths)
        )
        return 1 / (1 + F.exp(-(voted + _FEATURE_SHARE * learnt)))


def fit_span_classifier(docs: DataFrame, max_examples: int = 100_000) -> SpanClassifier:
    """Learn from the ``text`` of ``docs``, which need no labels. Without candidates, the labelers' prior stands.

    Accuracies come from all candidates, counted by their few possible rows of votes. The features' weights are
    fitted on at most ``max_examples`` distinct examples, drawn by hash.
    """
    found = docs.select(
        F.explode(find_candidates(null_to_empty("text"))).alias("candidate")
    )
    examples = store(
        found.groupBy(
            "candidate.votes", _features(F.col("candidate")).alias("features")
        ).count()
    )
    ballots = sorted(
        examples.groupBy("votes").agg(F.sum("count").alias("count")).collect()
    )
    accuracies = estimate_accuracies(
        _to_matrix(ballots, "votes", len(LABELERS)),
        _to_matrix(ballots, "count", 1).ravel(),
    )

    sample = examples.orderBy(F.xxhash64("votes", "features")).take(max_examples)
    soft_labels = logistic(
        _to_matrix(sample, "votes", len(LABELERS)) @ log_odds(accuracies)
    )
    features = _to_matrix(sample, "features", _FEATURES_PER_SPAN)
    counts = _to_matrix(sample, "count", 1).ravel()
    weights = fit_logistic(features, soft_labels, counts, _FEATURE_BUCKETS)
    return SpanClassifier(
        dict(zip(LABELERS, accuracies.tolist())), weights.round(4).tolist()
    )


def find_pii(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.6
) -> DataFrame:
    """Add the ``sure_spans`` of each ``text``, and as ``spans`` those and the ones that reach ``threshold``.

    Both are arrays of (``kind``, ``start``, ``end``) in code points, ordered by kind and then start. Spans of
    different kinds may overlap. Every row gives one row, whatever its length, repeats or ids, and nothing is
    shuffled. A null or empty text has no spans. Other columns pass through, unless they have one of the two names.
    """
    sure = docs.withColumn("sure_spans", sure_spans(null_to_empty("text")))
    return sure.withColumn(
        "spans", _all_spans(F.col("sure_spans"), classifier, threshold)
    )


def mask_pii(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.6
) -> DataFrame:
    """Put a mark such as ``[EMAIL]`` in place of each span of :func:`find_pii`. All else stays, null texts too."""
    spans = _all_spans(sure_spans(null_to_empty("text")), classifier, threshold)
    return docs.withColumn(
        "text", let(spans, lambda found: mask_spans(F.col("text"), found))
    )


def _all_spans(sure: Column, classifier: SpanClassifier, threshold: float) -> Column:
    accepted = F.filter(
        find_candidates(null_to_empty("text")),
        lambda each: classifier.probability(each) >= threshold,
    )
    together = F.concat(
        sure, F.transform(accepted, lambda each: make_span(each["kind"], each))
    )
    kinds = F.lit(list(KINDS))
    ranked = F.transform(
        together,
        lambda each: F.struct(
            F.array_position(kinds, each["kind"]), each.alias("span")
        ),
    )

    def without_repeats(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda each, index: ~each.eqNullSafe(F.get(ordered, index - 1))
        )

    return let(F.sort_array(ranked)["span"], without_repeats)


def _features(candidate: Column) -> Column:
    shape = candidate["value"]
    for characters, mark in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]", "9")):
        shape = F.regexp_replace(shape, characters, mark)
    last_word = F.lower(F.regexp_extract(candidate["before"], r"(\p{L}++)\P{L}*+\z", 1))
    gap = F.regexp_extract(candidate["before"], r"[^\p{L}0-9]*+\z", 0)
    values = (F.lit(""), shape, last_word, gap)
    hashes = (
        F.xxhash64(F.lit(index), candidate["kind"], value)
        for index, value in enumerate(values)
    )
    return F.array(
        *(F.pmod(each, F.lit(_FEATURE_BUCKETS)).cast("int") for each in hashes)
    )


def _to_matrix(rows: list, name: str, width: int) -> np.ndarray:
    return np.array([row[name] for row in rows], np.int64).reshape(-1, width)
