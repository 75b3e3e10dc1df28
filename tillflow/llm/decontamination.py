"""Benchmark contamination detection using a positional inverted index.

The index stores the positions of each word. To match a window of benchmark words, each word's
positions are shifted back by its offset in the window and the posting lists are intersected,
starting with the two rarest words. Common words are then looked up only in the few remaining
candidate documents. Implemented entirely in native Spark SQL.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from tillflow.functions.text import or_empty
from tillflow.llm.frames import (
    broadcast_if_small,
    document_key,
    store,
    nest_columns,
    unnest_columns,
)

WINDOW_WORDS = 10
# Words consist of ASCII letters, digits and any non-ASCII characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# End-of-document sentinel. It never equals a real word, and its position is the word count.
_END_TERM = ""
_BLOCK_WORDS = 32


def _tokenize(text: Column) -> Column:
    """Split into ASCII-lowercased words. A single-character split is much faster than a regex."""
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalized = translate(
        or_empty(text), string.ascii_uppercase + _SEPARATORS, replacements
    )
    return array_remove(split(normalized, " "), "")


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return one row per word of each sliding window: item_id, window, length, offset and term.

    An item shorter than `window_words` yields one window, and an item without words yields none.
    Identical windows share a `window` id, so they are searched for only once.
    """
    tokenized = items.select("item_id", _tokenize(col("text")).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    phrase = F.slice("words", col("first"), window_words).alias("phrase")
    phrases = (
        tokenized.withColumn("first", explode(starts))
        .select("item_id", phrase)
        .distinct()
    )
    unique_phrases = phrases.select("phrase").distinct()
    window_ids = store(
        unique_phrases.withColumn("window", monotonically_increasing_id())
    ).rows
    terms = posexplode("phrase").alias("offset", "term")
    windows = phrases.join(window_ids, "phrase")
    return store(
        windows.select("item_id", "window", size("phrase").alias("length"), terms)
    ).rows


def build_index(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Materialize and return the postings (term, doc_id, key, position) of all documents.

    `key` is a unique row id, so postings from duplicate rows are never joined to each other.
    If `vocabulary` is given, only its `term` values are indexed, which is enough to search for
    windows of those terms. Otherwise, the index can be reused for any benchmark.
    """
    terms = posexplode(concat(_tokenize(col("text")), array(lit(_END_TERM))))
    key_columns = {"key": monotonically_increasing_id(), "content": document_key()}
    keyed_docs = docs.select("doc_id", "text").withColumns(key_columns)
    postings = keyed_docs.select(
        "doc_id", *key_columns, terms.alias("position", "term")
    )
    postings = postings.withColumn(
        "content", when(col("term") == _END_TERM, col("content"))
    )
    if vocabulary is not None:
        sentinel = docs.sparkSession.range(1).select(lit(_END_TERM))
        indexed_terms = broadcast_if_small(
            vocabulary.select("term").union(sentinel).distinct()
        )
        postings = postings.join(indexed_terms, "term", "left_semi")
    return store(postings).rows


def _proximity_join(queries: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Join each query `term` to its postings within `slop` words of `start` + `offset`.

    Positions are bucketed into blocks for the join, so repetitive documents add no extra cost.
    """
    expected_pos = col("start") + col("offset")
    first, last = (
        floor((expected_pos + delta) / _BLOCK_WORDS) for delta in (-slop, slop)
    )
    query_blocks = queries.withColumn("block", explode(sequence(first, last)))
    block = floor(col("position") / _BLOCK_WORDS).alias("block")
    posting_blocks = postings.select("key", "term", "position", block)
    joined = query_blocks.join(posting_blocks, ["key", "term", "block"])
    distance = F.abs(col("position") - expected_pos)
    return joined.where(distance <= slop).withColumn("drift", distance)


def _find_candidates(index: DataFrame, terms: DataFrame, slop: int) -> DataFrame:
    """Return (doc_id, key, window, start) where a window's two rarest terms match within `slop`."""
    postings = index.join(
        broadcast_if_small(terms.select("term").distinct()), "term", "left_semi"
    )
    counts = terms.join(
        broadcast_if_small(postings.groupBy("term").count()), "term", "left"
    )
    by_rarity = sort_array(collect_list(struct("count", "offset", "term")))
    second = coalesce(get(by_rarity, 1), by_rarity[0]).alias("second")
    rarest = broadcast_if_small(
        counts.groupBy("window").agg(by_rarity[0].alias("first"), second)
    )

    start = (col("position") - col("first.offset")).alias("start")
    anchors = index.join(rarest, col("term") == col("first.term"))
    queries = anchors.select(
        "doc_id", "key", "window", start, "second.term", "second.offset"
    )
    second_postings = index.join(rarest, col("term") == col("second.term"), "left_semi")
    candidates = _proximity_join(queries, second_postings, slop).select(
        "doc_id", "key", "window", "start"
    )
    return store(candidates.distinct()).rows


def find_matches(index: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """Return every window match: doc_id, key, item_id, `start` position, `length` and `exact`.

    In a proximity match, each word is within `slop` words of its expected position relative to the
    window's rarest word. In an exact match, every word is at its expected position.
    """
    terms = store(windows.drop("item_id").distinct()).rows
    candidates = _find_candidates(index, terms, slop)
    candidate_keys = broadcast_if_small(candidates.select("key").distinct())
    postings = index.join(candidate_keys, "key", "left_semi")
    queries = candidates.join(broadcast_if_small(terms), "window")

    match_keys = ["doc_id", "key", "window", "start", "length"]
    term_matches = _proximity_join(queries, postings, slop)
    nearest = term_matches.groupBy(*match_keys, "offset").agg(
        F.min("drift").alias("drift")
    )
    aggregates = count("*").alias("found"), (F.max("drift") == 0).alias("exact")
    matches = (
        nearest.groupBy(*match_keys)
        .agg(*aggregates)
        .where(col("found") == col("length"))
    )
    items = broadcast_if_small(
        windows.where(col("offset") == 0).select("window", "item_id")
    )
    item_matches = matches.join(items, "window")
    return item_matches.select("doc_id", "key", "item_id", "start", "length", "exact")


def _last_postings(index: DataFrame) -> DataFrame:
    """Return each row's sentinel posting, whose `content` hash joins back to the source row."""
    return index.where(col("term") == _END_TERM)


def contamination(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 2
) -> DataFrame:
    """Return contamination metrics per row: doc_id, n_words, n_hit, items and near_items.

    `n_hit` counts the words covered by exact matches. `items` lists the ids of benchmark items
    with an exact match, and `near_items` those with only proximity matches, both sorted as strings.

    Null and empty texts have no words in either input. Duplicate rows and texts with a shared or
    null id each get their own result. Duplicate items count once, and an item with a null id
    contributes to `n_hit` but is not listed. An empty benchmark produces no matches. Other columns
    are ignored.
    """
    windows = item_windows(items, window_words)
    index = build_index(docs, windows)
    is_exact = col("exact")
    item_id = col("item_id").cast("string")
    hit_positions = when(is_exact, sequence("start", col("start") + col("length") - 1))
    match_stats = (
        find_matches(index, windows, slop)
        .withColumn("word", explode_outer(hit_positions))
        .groupBy("key")
        .agg(
            size(collect_set("word")).alias("n_hit"),
            sort_array(collect_set(when(is_exact, item_id))).alias("items"),
            sort_array(collect_set(item_id)).alias("all_items"),
        )
    )
    empty_array = array().cast("array<string>")
    return (
        _last_postings(index)
        .join(broadcast_if_small(match_stats), "key", "left")
        .select(
            "doc_id",
            col("position").cast("long").alias("n_words"),
            coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
            coalesce("items", empty_array).alias("items"),
            coalesce(array_except("all_items", "items"), empty_array).alias(
                "near_items"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the rows that match no benchmark window, preserving all columns."""
    windows = item_windows(items, window_words)
    index = build_index(docs, windows)
    matched = _last_postings(index).join(
        find_matches(index, windows, slop), "key", "left_semi"
    )
    contaminated_keys = broadcast_if_small(
        matched.select("doc_id", "content").distinct()
    )
    nested = nest_columns(docs, own_id=col("doc_id"), own_content=document_key())
    join_cond = col("own_id").eqNullSafe(col("doc_id")) & (
        col("own_content") == col("content")
    )
    return unnest_columns(nested.join(contaminated_keys, join_cond, "left_anti"))
