"""Corpus table readers and document key helpers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapelens.sources.inputs import input_path

MAX_ID = 2**63 - 1

# Composite key that identifies and orders documents, even when ids are null or duplicated.
DOC_KEY = ("id_key", "text_key")

_BITMAP_WORDS = 1 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: doc_id, text and any additional columns."""
    return spark.read.parquet(input_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table: doc_id and one 0/1 column per label."""
    return spark.read.parquet(input_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table: vec_id, embedding (a numeric array) and label."""
    return spark.read.parquet(input_path(data_dir, "embeddings"))


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def select_id_and_text(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )


def key_columns(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """Return the ``DOC_KEY`` columns: the id with nulls last, and a text hash as a tiebreaker.

    The hash has 64 bits because millions of different texts may share an id, especially null.
    """
    return [
        F.coalesce(F.col(id_col).cast("long"), F.lit(MAX_ID)).alias("id_key"),
        F.xxhash64(text_or_empty(text_col)).alias("text_key"),
    ]


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with helper columns."""
    return F.struct("*").alias("row")


def split_by_key_bitmap(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``DOC_KEY`` may be in ``keys`` and definite non-matches.

    Membership is tested against a fixed-size broadcast bitmap, so the non-matches can bypass a
    join. The false positive rate grows with the number of keys.
    """
    key_hash = f"xxhash64({', '.join(DOC_KEY)})"
    word_index = F.expr(f"shiftrightunsigned({key_hash}, 6) % {_BITMAP_WORDS}").alias(
        "word"
    )
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = F.broadcast(
        keys.groupBy(word_index).agg(F.expr(f"bit_or({bit_mask}) AS bits"))
    )
    joined = rows.select("*", word_index).join(bitmap, "word", "left")
    is_set = F.expr(f"coalesce(bits, 0) & {bit_mask} != 0")
    return joined.filter(is_set).select(rows.columns), joined.filter(~is_set).select(
        rows.columns
    )


def first_of_each(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Return the first row of each group. The group limit is also applied before the shuffle.

    Requires a ``row_struct`` column, whose hash breaks ties in ``order`` deterministically.
    """
    row_hash = F.xxhash64(F.col("row").cast("string"))
    row_number = F.row_number().over(
        Window.partitionBy(*group).orderBy(*order, row_hash)
    )
    return rows.withColumn("place", row_number).filter("place = 1").drop("place")
