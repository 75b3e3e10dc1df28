"""Small test corpora. All text, addresses and credentials are synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key hash variant fingerprint root count salt position positions word term score spans "
    "ids length start number slot bucket n Shard n_words listed possible verdict dotted.name"
).split()

_SPECIAL_CHARACTERS = (
    "  ÉCOLE École nbsp \x1c\x85 😀 İ J̌\x00 tab\there.\r\nEnd, <|endoftext|> it's "
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from synthetic words, a few of them frequent and most of them rare."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ré",
        "su",
        "ten",
        "ob",
        "ü",
        "ra",
        "ne",
        "vi",
        "dor",
    ]
    sizes = (rng.randint(1, 4) for _ in range(n_words))
    return " ".join("".join(rng.choices(syllables, k=size)) for size in sizes)


def edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, special characters, long text, and duplicate rows and ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "One"),
        (905, _SPECIAL_CHARACTERS),
        (906, generate_text(906, 30_000)),
        (907, "x" * 50_000),
        (908, generate_text(908, 70)),
        (908, generate_text(908, 70)),
        (909, generate_text(909, 70)),
        (909, generate_text(910, 70)),
        (None, generate_text(911, 70)),
        (None, None),
        (-(2**63), generate_text(912, 70)),
        (2**63 - 1, generate_text(912, 70)),
    ]


def make_documents_df(
    spark: SparkSession, documents: list[Document], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame, adding each of `CONFLICTING_COLUMNS` with its name as the value."""
    ids, texts = zip(*documents) if documents else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .select("*", *extra_columns)
    )


def assert_extra_columns_preserved(
    result: DataFrame, replaced: tuple[str, ...] = ()
) -> None:
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced
    ]
    values = (
        result.select(*(f"`{name}`" for name in preserved_columns)).distinct().collect()
    )
    assert values == [tuple(preserved_columns)]
    assert len({name.lower() for name in result.columns}) == len(result.columns)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def assert_native_plan(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop", plan
    )
