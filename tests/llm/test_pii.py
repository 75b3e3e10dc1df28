"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import corpus
from tillflow.llm import pii, queries
from tillflow.llm.boosting import BoostedTrees, FeatureCounts
from tillflow.llm.pii_examples import generate_seed_examples


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_valid_card_number(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    checksum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


STRICT_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark) -> pii.SpanModel:
    return pii.fit_span_model(generate_seed_examples(spark))


def test_detects_strict_spans_and_secrets_in_sample(spark, sample_dir):
    texts = dict(corpus.read_rows(sample_dir, "documents", "doc_id", "text"))
    result = queries.personal_data_spans(spark, sample_dir)
    rows, secret_count = result.collect(), 0
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        strict_spans = [":".join(map(str, span)) for span in find_strict_spans(text)]
        assert row[1:5] == tuple(
            sum(s.startswith(kind) for s in strict_spans) for kind in STRICT_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in strict_spans
        ] == strict_spans
        assert re.search("[0-9@]|AKIA", text) or not row.spans
        assert row.spans.count("secret") == len(
            re.findall("password=|token = |AKIA", text)
        )
        secret_count += row.spans.count("secret")
    assert secret_count > 10
    corpus.assert_native_plan(result)


def test_certain_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    parts = [*"0123456789 .-+@(_)aé😀\n", "255", "256", "0007.", "a@b.c", "+1 555"]
    parts += ["4111 1111 1111 1111"]
    parts += ["1.", "12.", "1.2.3.4", "4111111111111111@x.y", "79927398713", "00000000"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3_000)] + [
        None
    ]
    detected_df = pii.find_personal_data(
        corpus.make_documents_df(spark, [(None, text) for text in texts]), model
    )
    rows = detected_df.select("text", "spans").collect()
    assert len(rows) == len(texts)
    for text, spans in rows:
        assert [
            (s.kind, s.start, s.end) for s in spans if s.certain
        ] == find_strict_spans(text)
    corpus.assert_extra_columns_preserved(detected_df, replaced=("spans",))


def test_redacts_based_on_format_and_context(spark, model):
    redactions = {
        "\ufeff😀 jo@example.org\ufeff and 10.0.0.1.": "\ufeff😀 [EMAIL]\ufeff and [IP].",
        "Ask maria [at] example [dot] org today": "Ask [EMAIL] today",
        "Call 2025550147 now": "Call [PHONE] now",
        "We are on (202) 555-0147.": "We are on [PHONE].",
        "so +1 (269) 555-0196 4111111111111111 and": "so [PHONE] [CARD] and",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "password=hunter2024x and on": "password=[SECRET] and on",
        "from 2001:db8::8a2e:7334 today": "from [IP] today",
        "see 4111111111111111@example.org": "see [EMAIL]",
        "x jo@example.org " * 5_000: "x [EMAIL] " * 5_000,
    }
    unchanged = [
        "Invoice 2025550147 is paid",
        "It holds 2025550147 bytes",
        "order 123-45-6789",
        "at 12:30:45 on 2024-01-05, note: Something",
        "a" * 200_000 + " @",
        "1" * 200_000,
        "1 " * 100_000,
        "",
        None,
    ]
    expected = [*redactions.values(), *unchanged]
    docs = corpus.make_documents_df(spark, list(enumerate([*redactions, *unchanged])))
    redacted_df = pii.redact_personal_data(docs, model)
    assert redacted_df.columns == docs.columns
    assert [
        text for _, text in sorted(redacted_df.select("doc_id", "text").collect())
    ] == expected


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = generate_seed_examples(spark, 10_000).exceptAll(
        generate_seed_examples(spark)
    )
    detected_df = pii.find_personal_data(
        held_out_df.withColumn("true", col("spans")), model
    )
    expected, predicted = set(), set()
    for row in detected_df.collect():
        expected |= {(row.text, *span) for span in row["true"]}
        predicted |= {
            (row.text, s.kind, s.start, s.end) for s in row.spans if not s.certain
        }
        expected -= {(row.text, *span) for span in find_strict_spans(row.text)}
    assert len(expected & predicted) > 0.93 * max(len(predicted), len(expected))


def test_untrained_model_redacts_only_strict_spans(spark):
    untrained_model = pii.fit_span_model(generate_seed_examples(spark, 0))
    docs = corpus.make_documents_df(spark, [(1, "jo@example.org, call 202-555-0147")])
    assert (
        pii.redact_personal_data(docs, untrained_model).first().text
        == "[EMAIL], call 202-555-0147"
    )


def test_boosted_trees_learn_feature_interaction_and_match_generated_sql(spark):
    features = np.array([(a, b) for a in range(6) for b in range(6)])
    labels = (features[:, 0] > 1) != (features[:, 1] > 3)
    counts = FeatureCounts(features, np.where(labels, 90, 10), np.full(36, 100))
    trees = BoostedTrees.fit(counts).calibrated(counts)
    assert trees.probabilities(features) == pytest.approx(
        np.where(labels, 0.9, 0.1), abs=0.02
    )
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "f array<int>"
    )
    sql_probs = [prob for (prob,) in features_df.selectExpr(trees.sql("f")).collect()]
    assert sql_probs == pytest.approx(trees.probabilities(features))
    assert trees.threshold(counts, 0.85) == 0.5 and trees.threshold(counts, 0.95) > 0.89
