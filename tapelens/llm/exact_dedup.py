"""Exact deduplication that resolves heavy hitters (the most frequent texts) before the shuffle.

Each task builds a Misra-Gries summary of its digests. The merged summaries yield a bounded set of
candidates, an exact count verifies them and selects a survivor for each, and the survivors are
broadcast. Duplicates of those texts are then resolved map-side; only the other rows are shuffled.

Texts are compared after collapsing each run of ASCII whitespace to one space. Null counts as empty.
The row with the smallest id survives (null ids last), and exactly one row is kept among tied or
identical rows. Other columns may have any names, and empty input produces empty output.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelens.llm.corpus import (
    first_of_each,
    key_columns,
    split_by_key_bitmap,
    text_or_empty,
    row_struct,
)
from tapelens.operators.joins import lookup_join
from tapelens.session import stored

DEFAULT_COUNTERS = 4096


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text after normalising whitespace."""
    # Single spaces are already normalised, and not matching them avoids most replacements.
    normalised = F.regexp_replace(
        text_or_empty(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return F.unhex(F.sha2(normalised, 256))


def exact_duplicates(
    docs: DataFrame,
    counters: int = DEFAULT_COUNTERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and digest for each input row.

    ``counters`` bounds the size of each summary and of the broadcast. It never changes the result.
    """
    digests = _materialize_digests(docs, id_col, text_col)
    heavy_hitters = F.broadcast(verify_heavy_hitters(digests, counters))
    remaining = digests.join(heavy_hitters, "digest", "left_anti")
    resolved = digests.join(heavy_hitters, "digest").unionByName(
        lookup_join(remaining, _select_survivors(remaining), ["digest"])
    )
    return resolved.selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "serial = winner.serial AS kept",
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    counters: int = DEFAULT_COUNTERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate rows by text, preserving all columns.

    The digests identify texts with no duplicates. Those rows skip the shuffle and are not rehashed.
    """
    digests = _materialize_digests(docs, id_col, text_col)
    heavy_hitters = F.broadcast(verify_heavy_hitters(digests, counters))
    remaining = digests.join(heavy_hitters, "digest", "left_anti")
    duplicate_digests = (
        remaining.groupBy("digest").count().filter("count > 1").select("digest")
    )
    duplicates = lookup_join(remaining, duplicate_digests, ["digest"], "inner")
    duplicates = stored(
        duplicates.unionByName(digests.join(heavy_hitters, "digest", "left_semi")),
        "copies",
    )

    candidates, unique_rows = split_by_key_bitmap(
        docs.select(*key_columns(id_col, text_col), row_struct()), duplicates
    )
    candidates = candidates.select(
        text_digest(F.col("row")[text_col]).alias("digest"), "id_key", "row"
    )
    candidates = candidates.join(heavy_hitters, "digest", "left").filter(
        "winner IS NULL OR id_key = winner.id_key"
    )
    survivors = first_of_each(
        candidates.select("digest", "id_key", "row"), ["digest"], ["id_key"]
    )
    return survivors.select("row").union(unique_rows.select("row")).select("row.*")


def find_heavy_hitters(
    digests: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return up to ``counters`` digests, including all with over ``2 / (counters + 1)`` of rows.

    The merged summaries undercount a digest by at most ``1 / (counters + 1)`` of the rows, and
    no more than ``counters`` digests can have an estimate above that fraction.
    """
    if counters < 1:
        raise ValueError("a summary needs at least one counter")
    summaries = digests.select("digest").mapInArrow(
        partial(_misra_gries, counters), "digest binary, at_least long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("at_least").alias("at_least"))
    return merged.orderBy(F.desc("at_least"), "digest").limit(counters)


def verify_heavy_hitters(
    digests: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return the exact group size and survivor of each heavy-hitter candidate with duplicates."""
    candidates = F.broadcast(find_heavy_hitters(digests, counters).select("digest"))
    groups = _select_survivors(digests.join(candidates, "digest", "left_semi"))
    return stored(groups.filter("group_size > 1").repartition(1), "frequent-texts")


def _materialize_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Compute and store the digests so that ``serial`` is a unique row id, stable across reads."""
    digests = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        *key_columns(id_col, text_col),
        text_digest(text_col).alias("digest"),
        F.monotonically_increasing_id().alias("serial"),
    )
    return stored(digests, "digests")


def _select_survivors(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min(F.struct("id_key", "serial", "doc_id")).alias("winner"),
        F.count("*").alias("group_size"),
    )


def _misra_gries(
    counters: int, digests: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Summarise a partition, decrementing counts after each batch to fit ``counters`` entries."""
    summary: Counter[bytes] = Counter()
    for batch in digests:
        summary.update(batch["digest"].to_pylist())
        if len(summary) > counters:
            cutoff = heapq.nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {digest: n - cutoff for digest, n in summary.items() if n > cutoff}
            )
    columns = [
        pa.array(summary.keys(), pa.binary()),
        pa.array(summary.values(), pa.int64()),
    ]
    yield pa.record_batch(columns, names=["digest", "at_least"])
