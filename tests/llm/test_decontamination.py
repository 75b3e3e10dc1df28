import hashlib
import re
from collections import Counter, defaultdict

from tests.compare import collect_rows
from tests.llm import corpus
from tillflow.llm import decontamination, queries

TEN_WORDS = "one two three four five six seven eight nine zebra"
BENCHMARK_ITEMS = [
    (10, f"{TEN_WORDS} eleven twelve"),
    (9, TEN_WORDS.upper()),
    (9, TEN_WORDS),
    (3, "Rare, pair!"),
    (4, "Écoles"),
    (5, "la " * 12),
    (None, "nameless item"),
    (6, None),
    (7, "?!"),
]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))


def reference_contamination(documents, items) -> list[tuple]:
    items_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, 1) if words else 0):
            items_by_ngram[tuple(words[start : start + 10])].add(item_id)
    rows = []
    lengths = {len(ngram) for ngram in items_by_ngram}
    for doc_id, text in documents:
        words = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_items |= item_ids - {None}
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                tuple(sorted(map(str, matched_items))),
            )
        )
    return rows


def make_items_df(spark, items):
    return corpus.make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_sample_matches_brute_force(spark, sample_dir):
    documents = corpus.read_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_contamination(
            documents, corpus.read_rows(sample_dir, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    result = queries.benchmark_overlap(spark, sample_dir)
    assert sorted(collect_rows(result.drop("n_near_items"))) == sorted(expected)
    corpus.assert_native_plan(result)


def test_edge_cases_match_brute_force_without_broadcast(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr("tillflow.llm.frames.BROADCAST_BYTES", 0)
    documents = corpus.edge_case_documents() + [
        (1, f"Start: {TEN_WORDS.title().replace(' ', '_')}, ELEVEN; and {TEN_WORDS}"),
        (2, TEN_WORDS.removesuffix(" zebra")),
        (3, "pair rare rare-pair ÉCOLES écoles"),
        (4, "la " * 3_000),
        (5, "la " * 9),
        (6, "a nameless item"),
        (6, "a nameless item"),
        (6, "item a nameless"),
        (None, TEN_WORDS),
    ]
    docs = corpus.make_documents_df(spark, documents)
    result = decontamination.contamination(docs, make_items_df(spark, BENCHMARK_ITEMS))
    rows = ((*row[:3], tuple(row[3])) for row in collect_rows(result))
    assert Counter(rows) == Counter(reference_contamination(documents, BENCHMARK_ITEMS))


def test_full_index_finds_proximity_matches_within_slop(spark):
    documents = [
        (gap, TEN_WORDS.replace("two", "two" + " filler" * gap)) for gap in range(4)
    ]
    documents += [
        (4, TEN_WORDS.replace("four five", "five four")),
        (5, TEN_WORDS.replace("five", "other")),
    ]
    index = decontamination.build_index(corpus.make_documents_df(spark, documents))
    assert index.where("term = 'filler'").count() == 6
    windows = decontamination.item_windows(make_items_df(spark, [(1, TEN_WORDS)]))
    matches = decontamination.find_matches(index, windows, slop=2).select(
        "doc_id", "exact"
    )
    assert sorted(collect_rows(matches)) == [
        (0, True),
        (1, False),
        (2, False),
        (4, False),
    ]


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [
        (1, TEN_WORDS.replace("two", "two and")),
        (2, None),
        (None, "fine"),
        *[(3, "fine")] * 2,
    ]
    docs = corpus.make_documents_df(
        spark, [*clean_rows, (1, TEN_WORDS), (None, f"so {TEN_WORDS}")]
    )
    result = decontamination.drop_contaminated(
        docs, make_items_df(spark, BENCHMARK_ITEMS)
    )
    assert Counter(collect_rows(result.select("doc_id", "text"))) == Counter(clean_rows)
    corpus.assert_extra_columns_preserved(result)


def test_returns_one_result_per_row_with_many_duplicates(spark):
    docs = corpus.make_documents_df(spark, [(None, f"so {TEN_WORDS}")] * 20_000)
    result = decontamination.contamination(docs, make_items_df(spark, [(1, TEN_WORDS)]))
    result_counts = result.groupBy("n_words", "n_hit", "items").count()
    assert result_counts.collect() == [(11, 10, ["1"], 20_000)]


def test_empty_benchmark_produces_no_matches(spark):
    result = decontamination.contamination(
        corpus.make_documents_df(spark, [(1, TEN_WORDS)]), make_items_df(spark, [])
    )
    assert collect_rows(result) == [(1, 10, 0, [], [])]
