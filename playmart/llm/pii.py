"""Detect and redact PII with gradient-boosted trees over candidate spans, using only built-in SQL functions.

Base rules always accept well-formed emails, IP addresses, card numbers and international phone numbers. The trees
score all other candidates on format and context features, using a per-kind threshold calibrated on a holdout set.
The trees are compiled to a single SQL expression, so detection and redaction run as a projection with no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    struct,
    when,
)

from playmart.llm.documents import deterministic_random, prepare_texts
from playmart.llm.pii_candidates import (
    CANDIDATES_SQL,
    FEATURE_ARRAY,
    IS_BASE,
    KINDS,
    IS_DUPLICATE_PLAIN_EMAIL,
    sql_let,
    running,
)
from playmart.sources.scratch import materialize

HOLDOUT_FRACTION = 0.25
LEARNING_RATE = 0.4
_KIND_NAMES = f"array({', '.join(map(repr, KINDS))})"


@dataclass(frozen=True)
class PiiDetector:
    """A SQL expression that computes log-odds from the feature array `f`, and a log-odds threshold per PII kind."""

    log_odds: str
    thresholds: dict[str, float]


def _tree_sql(lines: Iterator[str], weight: float) -> str:
    """Compile the lines of an MLlib tree's debug string into nested SQL conditionals."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{float(line.removeprefix('Predict:')) * weight!r}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_sql(lines, weight)
    _ = next(lines)
    right_sql = _tree_sql(lines, weight)
    return f"if(f[{feature}] <= {threshold}D, {left_sql}, {right_sql})"


def _calibrate_thresholds(
    scored_df: DataFrame, false_positive_cost: float
) -> dict[str, float]:
    """Return the per-kind threshold that maximises true positives minus false positive cost on the holdout set."""
    gain = F.sum(
        col("weight") * when(col("label") == 1, 1).otherwise(-false_positive_cost)
    )
    score_window = Window.partitionBy("kind").orderBy(desc("score"))
    thresholds_df = (
        scored_df.groupBy("kind", "score")
        .agg(gain.alias("gain"))
        .select(
            "kind",
            F.sum("gain").over(score_window).alias("gain"),
            (
                (
                    col("score")
                    + coalesce(lead("score").over(score_window), least("score", lit(0)))
                )
                / 2
            ).alias("cut"),
        )
    )
    best_df = (
        thresholds_df.filter("gain > 0")
        .groupBy("kind")
        .agg(F.max(struct("gain", "cut"))["cut"])
    )
    return {KINDS[kind]: threshold for kind, threshold in best_df.collect()}


def fit_detector(
    examples_df: DataFrame,
    max_examples: int = 100_000,
    num_trees: int = 12,
    max_depth: int = 6,
    false_positive_cost: float = 2.0,
) -> PiiDetector:
    """Train on at most `max_examples` rows of (text, spans), where spans are (kind, start, stop) in code points.

    A candidate is labelled positive if it exactly matches a span. A quarter of the texts is held out to calibrate
    the thresholds, with one false positive costing `false_positive_cost` false negatives. A kind with no positive
    gain on the holdout set uses only its base rules, as does every kind if there are no examples.
    """
    sample_df = (
        examples_df.filter("text IS NOT NULL")
        .select("text", "spans")
        .orderBy(deterministic_random("text"))
        .limit(max_examples)
    )
    is_match = f"exists(spans, s -> s.kind = {_KIND_NAMES}[c.kind] AND s.start = c.start AND s.stop = c.stop)"
    candidates_df = (
        sample_df.withColumn("c", explode(expr(CANDIDATES_SQL)))
        .filter(~expr(IS_DUPLICATE_PLAIN_EMAIL))
        .select(
            "c.kind",
            expr(FEATURE_ARRAY).alias("f"),
            expr(f"double({is_match} <=> true)").alias("label"),
            (deterministic_random(lit("held out"), "text") < HOLDOUT_FRACTION).alias(
                "held_out"
            ),
        )
    )
    candidates_df = materialize(
        candidates_df.groupBy(*candidates_df.columns).agg(count("*").alias("weight"))
    )
    train_df = candidates_df.filter("NOT held_out").withColumn(
        "features", array_to_vector("f")
    )
    if train_df.isEmpty():
        return PiiDetector("0D", {})
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=LEARNING_RATE,
        weightCol="weight",
        seed=0,
    )
    model = classifier.fit(train_df)
    # MLlib's margin is half the log-odds.
    log_odds = " + ".join(
        _tree_sql(iter(tree.toDebugString.splitlines()[1:]), 2 * weight)
        for tree, weight in zip(model.trees, model.treeWeights)
    )
    scored_df = candidates_df.filter("held_out").withColumn("score", expr(log_odds))
    return PiiDetector(log_odds, _calibrate_thresholds(scored_df, false_positive_cost))


def _spans_sql(detector: PiiDetector) -> str:
    """Build SQL for the accepted (kind, start, stop, is_base) spans of `text`, sorted by start.

    Spans added by the classifier are dropped if another span contains them.
    """
    thresholds = ", ".join(
        f"double('{detector.thresholds.get(kind, 'inf')}')" for kind in KINDS
    )
    meets_threshold = f"{sql_let('f', FEATURE_ARRAY, detector.log_odds)} >= array({thresholds})[c.kind]"
    span = "named_struct('start', c.start, 'shortness', -c.stop, 'is_added', NOT is_base, 'kind', c.kind)"
    span_or_null = sql_let(
        "is_base", IS_BASE, f"if(is_base OR {meets_threshold}, {span}, NULL)"
    )
    accepted = (
        f"sort_array(array_compact(transform({CANDIDATES_SQL}, c -> {span_or_null})))"
    )
    running_max_stop = running(
        "transform(accepted, s -> -s.shortness)", "greatest({}, {})"
    )
    outermost = sql_let(
        "reached",
        running_max_stop,
        "filter(accepted, (s, i) -> NOT s.is_added OR -s.shortness > reached[i])",
    )
    fields = f"{_KIND_NAMES}[s.kind] AS kind, s.start AS start, -s.shortness AS stop, NOT s.is_added AS is_base"
    return (
        f"transform({sql_let('accepted', accepted, outermost)}, s -> struct({fields}))"
    )


def _redaction_sql() -> str:
    """Build SQL that replaces each group of overlapping `spans` in `text` with a tag for the first span's kind."""
    gap = "array_join(slice(letters, reached[i] + 1, s.start - reached[i]), '')"
    segments = f"transform(spans, (s, i) -> if(s.start < reached[i], '', concat({gap}, '[', upper(s.kind), ']')))"
    redacted = f"concat(array_join({segments}, ''), substring(text, element_at(reached, -1) + 1))"
    running_max_stop = running("spans.stop", "greatest({}, {})")
    return f"""if(size(spans) = 0, text, {sql_let("letters", "split(text, '')", sql_let("reached", running_max_stop, redacted))})"""


def detect_pii(docs_df: DataFrame, detector: PiiDetector) -> DataFrame:
    """Scan each row's full text and return (doc_id, spans, redacted).

    `spans` holds (kind, start, stop, is_base) in code points, sorted by start; `stop` is exclusive. All base-rule
    spans are included, even if they overlap. Classifier spans with the same offsets are deduplicated, keeping the
    kind listed first in `KINDS`. A null or empty text yields no spans and an empty redacted text.
    """
    # Use explode to evaluate the spans once: unlike a projection, a generator is never inlined downstream.
    spans_df = prepare_texts(docs_df).select(
        "doc_id", "text", explode(array(expr(_spans_sql(detector)))).alias("spans")
    )
    return spans_df.select("doc_id", "spans", expr(_redaction_sql()).alias("redacted"))
