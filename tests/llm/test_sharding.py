from collections import Counter, defaultdict

from tests.compare import collect_rows
from tests.llm import corpus
from tillflow.llm import queries
from tillflow.llm.frames import document_key
from tillflow.llm.sharding import assign_shards, write_shards


def reference_shards(
    rows: list[tuple], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    """Assign (doc_id, hash bits, size) rows to shards using extendible hashing."""
    if len(rows) < 2 or sum(size for _, _, size in rows) <= max_bytes:
        return {doc_id: f"b{prefix}" for doc_id, _, _ in rows}
    low, high = (
        reference_shards(
            [row for row in rows if row[1].startswith(prefix + bit)],
            max_bytes,
            prefix + bit,
        )
        for bit in "01"
    )
    return low | high


def test_only_oversized_buckets_are_split(spark):
    documents = [(n, "é" * (n % 50)) for n in range(1_500)] + [
        (2_000, "y" * 5_000),
        (2_001, None),
    ]
    docs = corpus.make_documents_df(spark, documents)
    hashed_rows = [
        (doc_id, f"{key % 2**64:064b}", len((text or "").encode()))
        for doc_id, text, key in docs.select("doc_id", "text", document_key()).collect()
    ]
    sharded_df = assign_shards(docs, max_bytes=300)
    shards = dict(sharded_df.select("doc_id", "shard").collect())
    assert shards == reference_shards(hashed_rows, 300)
    assert len({len(shard) for shard in shards.values()}) > 3
    corpus.assert_native_plan(sharded_df)


def test_edge_case_rows_round_trip_within_shard_size_limit(spark, tmp_path):
    documents = (
        corpus.edge_case_documents()
        + [(1, "the same row")] * 400
        + [(None, "z" * 1_500)] * 3
    )
    written_df = write_shards(
        corpus.make_documents_df(spark, documents),
        f"{tmp_path}/shards",
        max_bytes=1_000,
    )
    assert Counter(collect_rows(written_df.select("doc_id", "text"))) == Counter(
        documents
    )
    sizes_by_shard = defaultdict(list)
    for shard, text in written_df.select("shard", "text").collect():
        sizes_by_shard[shard].append(len((text or "").encode()))
    assert all(
        sum(sizes) <= 1_000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(sizes_by_shard)
    corpus.assert_extra_columns_preserved(written_df, replaced=("shard",))


def test_table_below_size_limit_uses_single_shard(spark, sample_dir):
    texts = corpus.read_rows(sample_dir, "documents", "doc_id", "text")
    expected = [(doc_id, "b", 0, len(text.encode())) for doc_id, text in texts]
    assert sorted(collect_rows(queries.document_shards(spark, sample_dir))) == sorted(
        expected
    )
