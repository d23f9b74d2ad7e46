"""PII detection and redaction: regexes generate candidate spans and boosted trees classify them.

Spans that pass strict format validation are always accepted. Other candidates are accepted if their
predicted probability meets the threshold for their kind, which is calibrated on held-out annotated
texts. Detection runs row by row, uses only built-in functions and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm import spans
from basketlens.llm.arrays import let, prefix_scan
from basketlens.llm.boosting import Ensemble
from basketlens.llm.corpus import text_or_empty
from basketlens.llm.pii_candidates import (
    KINDS,
    find_candidates,
    certain,
    prefilter_text,
)
from basketlens.sources.scratch import materialize

# Fallback threshold for kinds with no positive examples in the held-out set.
DEFAULT_THRESHOLD = 0.9


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training a PII detector.

    At most ``max_texts`` annotated texts are used; one in ``held_out_every`` is held out for
    calibration. Thresholds maximize the F-beta score with beta = ``recall_weight``, since leaking
    PII is worse than over-redacting.
    """

    max_texts: int = 20_000
    held_out_every: int = 4
    trees: int = 16
    depth: int = 6
    recall_weight: float = 2.0


@dataclass(frozen=True)
class Detector:
    """A tree ensemble and per-kind thresholds. With no trees, it detects only validated formats."""

    ensemble: Ensemble = Ensemble()
    thresholds: Mapping[str, float] = field(default_factory=dict)

    def spans(self, text: Column) -> Column:
        """Return PII spans sorted by kind and start, with ``probability`` and ``certain`` fields.

        Candidates nested inside another span are dropped.
        """

        def make_scored_span(
            match: Column, probability: Column, is_certain: bool
        ) -> Column:
            base_span = spans.span(match, match["kind"])
            return base_span.withField("probability", probability).withField(
                "certain", F.lit(is_certain)
            )

        def find_spans(prefiltered: Column) -> Column:
            validated = F.transform(
                certain(prefiltered), lambda c: make_scored_span(c, F.lit(1.0), True)
            )
            scored = F.transform(
                find_candidates(prefiltered),
                lambda c: make_scored_span(
                    c, let(c["features"], self.ensemble.probability), False
                ),
            )
            thresholds = F.lit(
                [self.thresholds.get(kind, DEFAULT_THRESHOLD) for kind in KINDS]
            )
            accepted = F.filter(
                scored, lambda c: c["probability"] >= thresholds[_kind_index(c)]
            )
            return F.concat(validated, accepted)

        detected_spans = _drop_nested_spans(let(prefilter_text(text), find_spans))
        return _sort_spans(detected_spans, lambda s: (_kind_index(s), s["start"]))


def train(
    annotated: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> Detector:
    """Train a detector on rows with a ``text`` and all its ground-truth ``spans``.

    A candidate is positive if its kind, start and end match a ground-truth span. Rows are
    deduplicated, null ``spans`` are treated as empty, and texts without candidates are ignored.
    """
    text_hash = F.xxhash64("text")
    sample = (
        annotated.select("text", "spans")
        .distinct()
        .orderBy(text_hash)
        .limit(settings.max_texts)
    )
    candidates = sample.repartition("text").select(
        (F.pmod(text_hash, settings.held_out_every) == 0).alias("held_out"),
        F.transform("spans", lambda s: spans.span(s, s["kind"])).alias("truth"),
        F.explode_outer(find_candidates(text_or_empty())).alias("candidate"),
    )
    candidate_span = spans.span(F.col("candidate"), F.col("candidate.kind"))
    label = F.coalesce(F.array_contains("truth", candidate_span), F.lit(False)).alias(
        "label"
    )
    examples = materialize(candidates.select("held_out", "candidate.*", label)).dropna(
        subset="kind"
    )

    # A single sorted partition makes training deterministic, and is safe as the sample is bounded.
    training_set = (
        examples.filter("NOT held_out")
        .coalesce(1)
        .sortWithinPartitions("features", "label")
    )
    if training_set.isEmpty():
        return Detector()
    ensemble = Ensemble.fit(training_set, settings.trees, settings.depth)
    probability = let(F.col("features"), ensemble.probability).alias("probability")
    held_out = examples.filter("held_out").select("kind", "label", probability)
    return Detector(ensemble, calibrate_thresholds(held_out, settings.recall_weight))


def calibrate_thresholds(scored: DataFrame, recall_weight: float) -> dict[str, float]:
    """Find each kind's best F-beta threshold from rows of ``kind``, ``label`` and ``probability``.

    The threshold is the midpoint between the lowest accepted and highest rejected probability.
    """
    score_counts = scored.groupBy("kind", "probability").agg(
        F.count_if("label").alias("right"), F.count("*").alias("taken")
    )
    descending_window = Window.partitionBy("kind").orderBy(F.desc("probability"))
    true_positives, predicted_positives = (
        F.sum(name).over(descending_window) for name in ("right", "taken")
    )
    actual_positives = F.sum("right").over(Window.partitionBy("kind"))
    threshold_scores = score_counts.select(
        "kind",
        (
            true_positives / (recall_weight**2 * actual_positives + predicted_positives)
        ).alias("merit"),
        (
            (
                F.col("probability")
                + F.lead("probability", 1, 0.0).over(descending_window)
            )
            / 2
        ).alias("cut"),
    )
    best_thresholds = (
        threshold_scores.filter("merit > 0")
        .groupBy("kind")
        .agg(F.max(F.struct("merit", "cut"))["cut"])
    )
    return dict(best_thresholds.collect())


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add or overwrite a ``spans`` column with the PII detected in each ``text``.

    Texts are scanned in full, and null texts have no spans. Rows are processed independently, so
    null ids and duplicate rows need no special handling, and empty input gives empty output.
    """
    return docs.withColumn("spans", detector.spans(F.col("text")))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each span that :func:`detect_pii` finds with a placeholder; null texts stay null."""
    text = F.col("text")
    return docs.withColumn(
        "text", let(detector.spans(text), lambda s: spans.redact_spans(text, s))
    )


def _kind_index(span: Column) -> Column:
    return F.array_position(F.lit(list(KINDS)), span["kind"]) - 1


def _sort_spans(
    detected_spans: Column, sort_key: Callable[[Column], tuple[Column, ...]]
) -> Column:
    return F.sort_array(
        F.transform(detected_spans, lambda s: F.struct(*sort_key(s), s.alias("span")))
    )["span"]


def _drop_nested_spans(detected_spans: Column) -> Column:
    """Drop spans contained in another span, unless they are marked ``certain``."""

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_by_end(running_max_end: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda s, i: s["certain"]
                | (i == 0)
                | (s["end"] > F.get(running_max_end, i - 1)),
            )

        return let(prefix_scan(sorted_spans["end"], F.greatest), filter_by_end)

    def precedence_key(s: Column) -> tuple[Column, ...]:
        return s["start"], -s["end"], ~s["certain"], -s["probability"]

    return let(_sort_spans(detected_spans, precedence_key), drop_nested)
