"""Queries that run each corpus operator on a full input table and summarize its output per row."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelens.functions.text import quoted_list
from tapelens.llm import (
    bpe,
    exact_dedup,
    packing,
    passages,
    pii,
    quality,
    records,
    sentence_pieces,
    sharding,
    simhash,
    vector_codes,
)
from tapelens.llm.corpus import (
    select_id_and_text,
    read_documents,
    read_embeddings,
    read_labels,
)
from tapelens.llm.tokens import ID_TYPE, resolve_tokenizer_path
from tapelens.operators.joins import lookup_join
from tapelens.session import new_workspace_path, stored

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component.

    Documents are linked if their fingerprints are within Hamming distance 4.
    """
    groups = simhash.near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return their positions and CRC-32s."""
    return packing.pack_pieces(
        checksummed_pieces(read_documents(spark, data_dir)).drop("ids")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    lexicon = bpe.build_lexicon(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    return docs.select(
        "doc_id", bpe.round_trip("text", lexicon).alias("trip")
    ).selectExpr(
        "doc_id",
        "bigint(size(trip.ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(trip.ids AS array<string>)), 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's rule-based PII spans; list all spans as ``kind:start:end``."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    rule_based_spans = (
        f"filter(spans, s -> s.kind IN ({quoted_list(pii.RULE_BASED_KINDS)}))"
    )
    return pii.find_personal_data(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{k}'))) AS n_{k}"
            for k in pii.RULE_BASED_KINDS
        ),
        f"sha2({format_spans(rule_based_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "bigint(size(spans)) AS n_spans",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and the size of each document's exact-duplicate group."""
    groups = exact_dedup.exact_duplicates(read_documents(spark, data_dir))
    return groups.selectExpr("* EXCEPT (digest)", "lower(hex(digest)) AS text_sha256")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size.

    This scheme makes no guarantees when the shard count grows, so ``grown_shard`` is null.
    """
    docs = select_id_and_text(read_documents(spark, data_dir))
    checksum = F.crc32("text")
    return sharding.assign_shards(
        docs, carry=["doc_id", checksum.alias("text_crc32")]
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100+ bytes; return per-document removal counts and remaining-text hash."""
    return passages.remove_repeated_passages(
        read_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout set."""
    score = quality_model(spark, data_dir).score("text").alias("score")
    scored = read_documents(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read them back and summarize each record."""
    path = new_workspace_path(spark, "token-records")
    docs = read_documents(spark, data_dir)
    records.write_records(docs, path, resolve_tokenizer_path(BYTE_TOKENIZER), END_ID)
    return records.read_records(spark, path).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count (with EOS) and the SHA-256 of its ids and decoded text."""
    docs = read_documents(spark, data_dir)
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    return sentence_pieces.encode(docs, model_path, with_decoded=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's code and error, its label's total error, and the codebook hash."""
    compressed = vector_codes.compress(
        read_embeddings(spark, data_dir), carry=["label"]
    )
    digest = sha256(
        ",".join(map(str, compressed.codebooks.ravel())).encode()
    ).hexdigest()
    # Wrap the label in a struct to make the join null-safe.
    codes = stored(compressed.codes, "vector-codes").withColumn(
        "label", F.struct("label")
    )
    label_errors = codes.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    return lookup_join(codes, label_errors, ["label"]).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_labels(spark, data_dir).filter(~_is_held_out())
    return quality.train(read_documents(spark, data_dir), labels)


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces for packing, each with its ``ids`` and ``ids_crc32``."""
    pieces = packing.split_into_pieces(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), END_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 5 <=> 0")
