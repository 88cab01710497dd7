"""Clean a corpus of raw documents and pack it into training sequences.

    python corpus_pipeline.py DATA OUT

``DATA`` contains ``documents.parquet`` and ``labels.parquet``. Each stage takes a SparkSession, the
previous stage's output, and the data directory. Every stage except the last preserves its input
columns, regardless of their names.

In every stage, null text is treated as empty, null ids sort last, text is never truncated, and
empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapelens.llm import exact_dedup, packing, pii, quality, simhash
from tapelens.llm.corpus import read_documents
from tapelens.llm.queries import checksummed_pieces, quality_model
from tapelens.session import get_session, stored

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Duplicate rows are kept or dropped together. If there are no labels, all rows are kept.
    """
    return quality.filter_by_quality(docs, quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    segments: int = simhash.SimHashConfig.segments,
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest id per cluster.

    Texts are linked into a cluster when their SimHashes are within a Hamming distance of 4.
    ``segments`` controls the search layout, which affects performance but not the result.
    """
    config = simhash.SimHashConfig(shingle_words=4, max_distance=4, segments=segments)
    return simhash.drop_near_duplicates(docs, config)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` if present. No rows are dropped."""
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return pii.redact_personal_data(docs, length_col=length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token ids and position in a 1,024-token sequence."""
    return packing.pack_pieces(checksummed_pieces(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Iterable[Stage] = STAGES
) -> DataFrame:
    """Run all stages, materializing intermediate results as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = stages
    for name, stage in cleaning_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("out", help="new folder for the packed pieces")
    segments_help = (
        "parts of a SimHash with a table each; 2 suit a billion documents or more"
    )
    parser.add_argument(
        "--segments",
        type=int,
        default=simhash.SimHashConfig.segments,
        help=segments_help,
    )
    args = parser.parse_args()
    near_dedup_stage = partial(drop_near_copies, segments=args.segments)
    stages = dict(STAGES, simhash_near_dedup=near_dedup_stage).items()
    run(get_session(), args.data, stages).write.parquet(args.out, compression="zstd")


if __name__ == "__main__":
    main()
