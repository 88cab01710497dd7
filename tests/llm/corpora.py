"""Small test corpora. All texts, names and numbers are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SYLLABLES = ["ka", "lo", "mi", "nu", "ré", "sa", "ti", "vo", "zü", "pe", "do", "fa"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row id_key text_key digest serial winner fingerprint root place spans score label
    length ids piece start sequence_id offset group lot key range anchor unique word n""".split()

EDGE_CASE_TEXTS = [
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "it's they'll I'M 'd'",
    "a\n\n b \n c  d  e \n f\u0085 g　   h\x1c i\x1f.",
    "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <|endoftext|>, <|endof",
    "é ́ İstanbul ΟΔΥΣΣΕΥΣ ẞ ǅ ﬁ Å × ÷ é.",
    "数据 日本語のテキスト 😀👩‍👩‍👧 ١٢٣ ½ 12,345.67",
    "nul\x00byte \x7f � ﻿ ... ,,, a.b,c",
    "ab" * 400,
]


def generate_prose(seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [10, 1, 1])[0] for word in words
    ).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with null ids and texts, duplicate ids and rows, extreme ids and a long text."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (1, None),
        (None, None),
        (None, generate_prose(1)),
        (None, generate_prose(2)),
        (2, generate_prose(2)),
        (3, generate_prose(3)),
        (3, generate_prose(3)),
        (3, generate_prose(4)),
        (-(2**63), generate_prose(5)),
        (2**62, generate_prose(5)),
        (4, generate_prose(6, 30_000)),
    ]


def make_corpus(spark, rows, num_partitions: int = 3, clashing: bool = False):
    docs = spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
                "text": pa.array([text for _, text in rows], pa.string()),
            }
        )
    ).repartition(num_partitions)
    if not clashing:
        return docs
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return docs.withColumns(
        extra_columns | {"a map": F.expr("map(1, 2)"), "lang": F.expr("string(NULL)")}
    )


def load_sample_rows(data_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def assert_columns_untouched(result, docs) -> None:
    assert result.dtypes == docs.dtypes
    assert result.select(CONFLICTING_COLUMNS).distinct().collect() == [
        tuple(CONFLICTING_COLUMNS)
    ]


def has_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
