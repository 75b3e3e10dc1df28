import random
from collections import Counter

import pytest

from tests.compare import assert_matches_sql, collect_rows
from tests.llm import corpus
from tillflow.crosscheck import crosscheck_sql
from tillflow.llm import queries, substrings


def reference_substring_dedup(documents, length: int) -> Counter:
    def get_windows(doc_id, words):
        starts = range(len(words) - length + 1) if doc_id is not None else ()
        return [(start, tuple(words[start : start + length])) for start in starts]

    tokenized = [(i, corpus.split_words(text)) for i, text in documents]
    min_doc_ids = {}
    rows = Counter()
    for doc_id, words in tokenized:
        for _, window in get_windows(doc_id, words):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, words in tokenized:
        starts = (
            start
            for start, window in get_windows(doc_id, words)
            if min_doc_ids[window] < doc_id
        )
        removed_positions = {
            start + offset for start in starts for offset in range(length)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        rows[doc_id, deduped_text, len(words), len(removed_positions)] += 1
    return rows


def count_result_rows(result) -> Counter:
    return Counter(
        collect_rows(result.select("doc_id", "text", "n_words", "n_removed"))
    )


def test_repeated_passages_match_reference_sql(spark, sample_dir):
    result = queries.repeated_passages(spark, sample_dir)
    assert_matches_sql(result, sample_dir, crosscheck_sql("repeated_passages"))


def test_edge_cases_and_frequent_passage_match_brute_force(spark, as_if_huge):
    passage = corpus.generate_text(1, 60).split()
    documents = corpus.edge_case_documents() + [
        (
            n,
            f"{corpus.generate_text(n, n % 7)}\n{' '.join(passage[n % 3 : 49 + n % 5])} end{n}",
        )
        for n in range(100, 220)
    ]
    documents += [
        (1, " ".join(passage * 2)),
        (2, "la " * 200),
        (3, "la " * 50),
        (4, "la " * 49),
    ]
    documents += [(None, " ".join(passage)), (5, " ".join(passage).title())]
    documents += [(6, f"again {' '.join(passage)}")] * 10_000
    result = substrings.remove_repeated_passages(
        corpus.make_documents_df(spark, documents)
    )
    assert count_result_rows(result) == reference_substring_dedup(documents, 50)
    corpus.assert_extra_columns_preserved(result, replaced=("n_words",))


@pytest.mark.parametrize("window, seed", [(13, 2), (12, 6), (11, 20)])
def test_finds_all_repeats_with_two_word_vocabulary(spark, window, seed):
    rng = random.Random(window)
    documents = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(80)
    ]
    result = substrings.remove_repeated_passages(
        corpus.make_documents_df(spark, documents), window, seed
    )
    assert count_result_rows(result) == reference_substring_dedup(documents, window)


def test_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    levels, original_fn = [], substrings._survivors
    monkeypatch.setattr(
        substrings,
        "_survivors",
        lambda *args: levels.append(args[1]) or original_fn(*args),
    )
    documents = [(n, corpus.generate_text(n, 200)) for n in range(5)]
    result = substrings.remove_repeated_passages(
        corpus.make_documents_df(spark, documents)
    )
    assert levels == [8] and substrings.level_lengths(8, 50) == [8, 16, 32, 50]
    assert count_result_rows(result) == reference_substring_dedup(documents, 50)
