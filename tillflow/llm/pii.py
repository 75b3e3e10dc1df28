"""PII detection and redaction using regex candidate generators and boosted trees.

High-recall patterns generate candidate spans, which may overlap. The trees score each candidate on
format and context features, and a per-kind threshold, calibrated on held-out examples, selects the
spans to redact. Everything runs as native row-level Spark SQL, so the corpus is read once and
never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    count_if,
    decode,
    element_at,
    encode,
    exists,
    explode,
    expr,
    format_string,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from tillflow.llm.boosting import BoostedTrees, FeatureCounts
from tillflow.llm.frames import bind_once, store, nest_columns, unnest_columns
from tillflow.llm.pii_candidates import (
    KINDS,
    features,
    is_valid_span,
    find_candidate_spans,
    prefix_scan,
)

# UTF-32 is fixed-width (byte offset = character index * 4), so slicing needs no scan.
_WIDE = "UTF-32"
_WIDE_BYTES = 4
_WIDE_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanModel:
    """Calibrated trees and the minimum probability for redaction of each of the `KINDS`."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]


def _to_named_span(span: Column) -> Column:
    kind = lit(list(KINDS))[span["kind"]].alias("kind")
    return struct(kind, span["start"].alias("start"), span["end"].alias("end"))


def fit_span_model(
    examples: DataFrame, precision: float = 0.97, max_examples: int = 100_000
) -> SpanModel:
    """Train on `text` and labelled `spans` (kind, start, end), e.g. from `generate_seed_examples`.

    At most `max_examples` candidates are sampled by hash. Candidates from two thirds of the texts
    train the trees. The rest calibrate them and set each kind's threshold for the target
    `precision`.
    """
    span = col("span")
    text_hash = xxhash64("text")
    with store(examples.select("text", "spans")) as stored:
        candidates = stored.select(
            "*", explode(find_candidate_spans(col("text"))).alias("span")
        ).select(
            text_hash.alias("lot"),
            span["kind"].alias("kind"),
            features(span).alias("features"),
            exists("spans", lambda true_span: true_span == _to_named_span(span)).alias(
                "right"
            ),
        )
        sample = candidates.orderBy(*candidates.columns).limit(max_examples)
        grouped = sample.groupBy(
            (col("lot") % 3 == 0).alias("held_out"), "kind", "features"
        )
        rows = sorted(grouped.agg(count_if("right"), count("*")).collect())
    if not rows:
        return SpanModel(BoostedTrees(()), (1.0,) * len(KINDS))
    held_out, kind, *count_fields = map(np.array, zip(*rows))
    counts = FeatureCounts(*count_fields)
    trees = BoostedTrees.fit(counts.where(~held_out)).calibrated(counts.where(held_out))
    by_kind = (
        counts.where(held_out & (kind == kind_index))
        for kind_index in range(len(KINDS))
    )
    return SpanModel(
        trees, tuple(trees.threshold(subset, precision) for subset in by_kind)
    )


def _prefix_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each sorted span, followed by the overall maximum."""
    return bind_once(
        concat(array(lit(0)), spans["end"]), lambda ends: prefix_scan(ends, greatest)
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span, unless they are flagged `certain`."""

    def with_sort_keys(span: Column) -> Column:
        keys = span["start"], -span["end"], ~span["certain"], -span["chance"]
        return struct(
            *(key.alias(f"key{i}") for i, key in enumerate(keys)), span.alias("span")
        )

    def filter_nested(sorted_spans: Column) -> Column:
        return bind_once(
            _prefix_max_ends(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: s["certain"] | (s["end"] > max_ends[i])
            ),
        )

    return bind_once(
        sort_array(transform(spans, with_sort_keys))["span"], filter_nested
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace `spans` (kind, start, end, `certain`, `chance`), sorted by start, then kind.

    Offsets are zero-based code point indices with an exclusive end. A span is `certain` if it
    matches a strict pattern and passes validation; such spans are always kept. Null or empty text
    has no spans. Rows are processed independently, so ids and duplicates do not affect the result.
    """

    def featurize(span: Column) -> Column:
        certain = (span["strict"] & is_valid_span(span)).alias("certain")
        span_fields = (span[name].alias(name) for name in ("start", "kind", "end"))
        return struct(*span_fields, certain, features(span).alias("features"))

    nested_df = nest_columns(
        docs, spans=transform(find_candidate_spans(col("text")), featurize)
    )
    probability_sql = model.trees.sql("s.features")
    fields_sql = f"s.start, s.kind, s.end, s.certain, {probability_sql} AS chance"
    scored = expr(f"transform(spans, s -> struct({fields_sql}))")
    thresholds = lit(list(model.thresholds))
    selected = F.filter(
        scored, lambda s: s["certain"] | (s["chance"] >= thresholds[s["kind"]])
    )
    kind_names = lit(list(KINDS))
    sorted_spans = sort_array(_drop_nested_spans(selected))
    spans = transform(
        sorted_spans, lambda s: s.withField("kind", kind_names[s["kind"]])
    )
    return unnest_columns(nested_df.withColumn("spans", spans), "spans")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder like `[EMAIL]`. Overlapping spans share the first."""

    def replace_spans(encoded: Column, bound_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(
                encoded, start * _WIDE_BYTES + 1, (end - start) * _WIDE_BYTES
            )
            return decode(concat(lit(_WIDE_MARK), chunk), _WIDE)

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            segment = concat(slice_text(max_ends[i], span["start"]), placeholder)
            return when(span["start"] >= max_ends[i], segment)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(bound_spans, redact_segment), ""), suffix)

    def redact_if_needed(bound_spans: Column) -> Column:
        inputs = struct(
            encode(text, _WIDE).alias("wide"),
            _prefix_max_ends(bound_spans).alias("reach"),
        )
        redacted = bind_once(
            inputs,
            lambda bound: replace_spans(bound["wide"], bound_spans, bound["reach"]),
        )
        return when(size(bound_spans) > 0, redacted).otherwise(text)

    return bind_once(spans, redact_if_needed)


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Redact PII in `text`, preserving all rows and columns. Null text stays null."""
    spans_df = find_personal_data(nest_columns(docs, text=col("text")), model)
    redacted = redact_spans(col("text"), col("spans"))
    return unnest_columns(
        spans_df.select(col("row").withField("text", redacted).alias("row"))
    )
