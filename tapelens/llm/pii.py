"""Detect and redact personal data (PII) using rules and bootstrapped context patterns.

Rule-based matches for email addresses, IP addresses, card numbers, international phone numbers and
secrets are the seeds. Any other word containing a digit or an @ is a candidate. The words around
seeds and candidates are lexical patterns, and patterns and instances form a corpus-wide graph. A
pattern is accepted if nearly all of its distinct instances are known PII. Its remaining instances
are then labeled as PII with lower confidence and can support further patterns (Agichtein and
Gravano, 2000). Patterns that co-occur with instances only at chance level are uninformative and are
excluded from the graph (Pantel and Pennacchiotti, 2006).

Intermediate tables store instances only as salted hashes, and the salt is not persisted.
"""

import secrets
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelens.functions import exprs
from tapelens.llm import batches
from tapelens.llm.bpe import word_counts
from tapelens.llm.corpus import (
    DOC_KEY,
    select_id_and_text,
    key_columns,
    split_by_key_bitmap,
    row_struct,
)
from tapelens.llm.mentions import DETECTION_RULES, SECRET_KIND, find_mentions
from tapelens.operators.joins import lookup_join
from tapelens.session import stored

RULE_BASED_KINDS = tuple(DETECTION_RULES)
DISCOVERED_KIND = "identifier"

_DIGEST_BYTES = 16
_MENTIONS_ARROW_SCHEMA = pa.schema(
    {
        "id_key": pa.int64(),
        "text_key": pa.int64(),
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "instance": pa.binary(),
        "patterns": pa.list_(pa.string()),
    }
)
_MENTIONS_SCHEMA = """id_key long, text_key long, kind string, start int, end int, instance binary,
    patterns array<string>"""


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for bootstrapping from the seeds.

    A pattern's confidence is the summed confidence of its known instances, divided by its total
    instance count plus the smoothing term ``doubt``. With the defaults, a pattern needs at least
    nine distinct seeds before it can label new instances. Duplicate texts add no weight.

    A pattern is considered only if its share of all instances is at least ``min_lift`` times the
    share expected by chance from its words' corpus frequencies. Bootstrapping runs until no new
    instances are found, or for at most ``iterations`` rounds if set.
    """

    iterations: int | None = None
    min_confidence: float = 0.75
    doubt: float = 2.0
    min_lift: float = 10.0


def find_personal_data(
    docs: DataFrame,
    rules: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id and PII ``spans`` for each input row, with spans sorted by start, then kind.

    Each span has a kind, start and exclusive end offsets in code points, the kind it ``resembles``
    and a confidence. Rule-based matches are always included; bootstrapped spans have the kind
    ``identifier``. ``seeds`` can supply extra (instance, kind) rows, such as customer numbers. Like
    candidates, they may be any length but must contain a digit or an @. Null or empty text has no
    spans. Rows with null or duplicate ids each get the spans for their own text. Other columns are
    not read, and empty input yields no rows.
    """
    rows = select_id_and_text(docs, id_col, text_col).select("doc_id", *key_columns())
    spans = _spans_by_document(docs, rules, seeds, id_col, text_col)
    return lookup_join(rows, spans, DOC_KEY).selectExpr(
        "doc_id", "coalesce(spans, array()) AS spans"
    )


def redact_personal_data(
    docs: DataFrame,
    rules: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Return all rows with each PII span replaced by a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. ``length_col`` is updated for redacted rows. All other
    values, including null texts and texts without PII, are unchanged.
    """
    spans = stored(_spans_by_document(docs, rules, seeds, id_col, text_col), "spans")
    candidates, unmatched = split_by_key_bitmap(
        docs.select(*key_columns(id_col, text_col), row_struct()), spans
    )
    candidates = lookup_join(candidates, spans, DOC_KEY)
    has_no_pii = F.col("spans").isNull()
    row = F.col("row")
    candidates = candidates.withColumn("text", row[text_col])
    candidates = candidates.withColumn(
        "text", F.when(has_no_pii, F.col("text")).otherwise(_redacted_text())
    )
    updated_row = row.withField(f"`{text_col}`", F.col("text"))
    if length_col is not None:
        length = F.length("text").cast(docs.schema[length_col].dataType)
        length = F.when(has_no_pii, row[length_col]).otherwise(length)
        updated_row = updated_row.withField(f"`{length_col}`", length)
    return (
        candidates.select(updated_row.alias("row"))
        .union(unmatched.select("row"))
        .select("row.*")
    )


def mentions(
    docs: DataFrame, salt: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Extract rule-based matches and candidates, each with its instance hash and context patterns."""
    batches.limit_arrow_batch_size(docs.sparkSession)
    # Pre-filter: a text without a digit or an @ cannot contain a mention.
    texts = select_id_and_text(docs, id_col, text_col).filter(
        F.col("text").rlike("[0-9@]")
    )
    keyed = texts.select(*key_columns(), F.col("text").cast("binary"))
    return keyed.mapInArrow(partial(_extract_mentions, salt), _MENTIONS_SCHEMA)


def relative_word_frequencies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return each ``word``, normalized as in patterns, with its relative corpus frequency ``share``."""
    normalize_expr = (
        r"regexp_replace(lower(make_valid_utf8(string(word))), r'\p{Nd}+', '0')"
    )
    tokenize_expr = rf"explode(regexp_extract_all({normalize_expr}, r'[\p{{L}}\p{{Nl}}\p{{No}}]+|[0:=#]', 0))"
    tokens = word_counts(docs, text_col).selectExpr(f"{tokenize_expr} AS word", "n")
    counts = stored(tokens.groupBy("word").agg(F.sum("n").alias("n")), "context-words")
    return counts.select(
        "word", (F.col("n") / counts.agg(F.sum("n")).scalar()).alias("share")
    )


def pattern_graph(
    mentions_df: DataFrame, word_frequencies: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    """Build (pattern, instance, degree) edges for patterns with sufficient degree and lift."""
    edges = mentions_df.select(
        F.explode("patterns").alias("pattern"), "instance"
    ).distinct()
    degrees = edges.groupBy("pattern").agg(F.count("*").alias("degree"))
    # Prune patterns that could not reach min_confidence even if all their instances were seeds.
    eligible_patterns = degrees.filter(
        F.expr(f"degree / (degree + {rules.doubt}D)") >= rules.min_confidence
    )
    words = eligible_patterns.selectExpr(
        "*", "explode(array_remove(split(pattern, ' '), '_')) AS word"
    )
    expected_shares = lookup_join(words, word_frequencies, ["word"]).groupBy(
        "pattern", "degree"
    )
    expected_shares = expected_shares.agg(
        *exprs("exp(sum(ln(coalesce(share, 1)))) AS share")
    )
    num_instances = mentions_df.select("instance").distinct().count()
    high_lift_patterns = expected_shares.filter(
        f"degree >= {rules.min_lift * num_instances}D * share"
    ).drop("share")
    return lookup_join(edges, high_lift_patterns, ["pattern"], "inner")


def score_patterns(
    edges: DataFrame, known: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    """Score the patterns in ``edges`` by their known instances, keeping those at ``min_confidence`` or above."""
    matched_edges = lookup_join(edges, known, ["instance"], "inner").groupBy(
        "pattern", "degree", "resembles"
    )
    # Cast to decimal so the sum, and therefore the threshold check, is independent of row order.
    support_by_kind = matched_edges.agg(
        F.sum(F.col("confidence").cast("decimal(12, 9)")).alias("support")
    )
    scores = support_by_kind.groupBy("pattern").agg(
        (F.sum("support").cast("double") / (F.max("degree") + rules.doubt)).alias(
            "confidence"
        ),
        F.max(F.struct("support", "resembles"))["resembles"].alias("resembles"),
    )
    return scores.filter(F.col("confidence") >= rules.min_confidence)


def known_instances(
    edges: DataFrame, seeds: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    """Expand the (instance, kind) seed set over the graph, returning instance, confidence, resembles."""
    scored_seeds = seeds.selectExpr("instance", "kind AS resembles", "1D AS confidence")
    known = stored(_best_match_per_instance(scored_seeds), "known-instances")
    iteration = 0
    while iteration != rules.iterations:
        matches = lookup_join(
            edges, score_patterns(edges, known, rules), ["pattern"], "inner"
        )
        new_instances = _best_match_per_instance(matches).join(
            known, "instance", "left_anti"
        )
        new_instances = stored(new_instances, "known-instances")
        if new_instances.isEmpty():
            break
        known = known.unionByName(new_instances)
        iteration = iteration + 1
    return known


def _best_match_per_instance(matches: DataFrame) -> DataFrame:
    best = F.max(F.struct("confidence", "resembles")).alias("best")
    return matches.groupBy("instance").agg(best).select("instance", "best.*")


def _spans_by_document(
    docs: DataFrame,
    rules: BootstrapConfig,
    seeds: DataFrame | None,
    id_col: str,
    text_col: str,
) -> DataFrame:
    salt = secrets.token_hex()
    mentions_df = stored(mentions(docs, salt, id_col, text_col), "mentions")
    seed_instances = mentions_df.filter("kind IS NOT NULL").select("instance", "kind")
    if seeds is not None:
        instance_hash = F.unhex(F.sha2(F.concat(F.lit(salt), F.lower("instance")), 256))
        seed_instances = seed_instances.union(
            seeds.select(instance_hash.substr(1, _DIGEST_BYTES), "kind").dropna()
        )
    edges = stored(
        pattern_graph(mentions_df, relative_word_frequencies(docs, text_col), rules),
        "pattern-graph",
    )
    pii_mentions = lookup_join(
        mentions_df,
        known_instances(edges, seed_instances, rules),
        ["instance"],
        "inner",
    )
    kinds = F.array(*map(F.lit, (*RULE_BASED_KINDS, SECRET_KIND, DISCOVERED_KIND)))
    kind = F.coalesce("kind", F.lit(DISCOVERED_KIND))
    resembles = F.coalesce("kind", "resembles").alias("resembles")
    span = F.struct(kind.alias("kind"), "start", "end", resembles, "confidence").alias(
        "span"
    )
    sortable_span = F.struct("start", F.array_position(kinds, kind), span)
    spans = F.sort_array(F.collect_set(sortable_span))["span"]
    return pii_mentions.groupBy(*DOC_KEY).agg(spans.alias("spans"))


def _redacted_text() -> Column:
    """Return an expression that replaces the ``spans`` in ``text`` with placeholders."""

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    # Pass null for texts without PII to avoid serializing them to the Python worker.
    text = F.when(F.col("spans").isNotNull(), F.col("text").cast("binary"))
    return F.arrow_udf(redact_batch, "string")(text, "spans")


def _replace_spans(raw: bytes | None, spans: list[dict] | None) -> str | None:
    if raw is None:
        return None
    text = raw.decode(errors="replace")
    parts = []
    cursor = 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _extract_mentions(
    salt: str, docs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def hash_instance(instance: str) -> bytes:
        return sha256((salt + instance).encode()).digest()[:_DIGEST_BYTES]

    for batch in docs:
        rows = [
            (
                id_key,
                text_key,
                *mention._replace(instance=hash_instance(mention.instance)),
            )
            for id_key, text_key, text in zip(
                *(column.to_pylist() for column in batch.columns)
            )
            for mention in find_mentions(text.decode(errors="replace"))
        ]
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_MENTIONS_ARROW_SCHEMA)
