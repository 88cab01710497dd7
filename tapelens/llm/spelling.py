"""Group spelling variants using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

A word's letter multiset is a binary vector with one dimension per occurrence of each letter. An
insertion or deletion flips one dimension and a substitution flips two, so words one edit apart have
a Hamming distance of at most two. The dimensions are partitioned, and a word's signatures are the
projections obtained by omitting each combination of parts that could differ. Words one edit apart
therefore share a signature; an equi-join finds the candidates and edit distance verifies them.

Anagrams share all signatures, so two lossless optimizations limit bucket size. A single edit leaves
either the prefix or the suffix of a word unchanged, so that half is added to the join key. Buckets
that are still skewed are split into blocks and joined across multiple tasks.
"""

from dataclasses import dataclass
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.functions import exprs
from tapelens.llm.corpus import select_id_and_text
from tapelens.operators.joins import lookup_join
from tapelens.session import stored

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
HAMMING_DISTANCE = 2


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme parameters. They affect shuffle and verification cost, not the result.

    Attributes:
        groups: Number of first-level groups of dimensions. Two words that differ in two
            dimensions differ in at most ``2 // groups`` dimensions of some group.
        parts: Number of parts per group. More parts produce more signatures per word, each
            of them more selective.
        block_words: Approximate number of words per block when a larger bucket is split.
    """

    groups: int = 1
    parts: int = 4
    block_words: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.groups, self.block_words) < 1
            or self.parts <= HAMMING_DISTANCE // self.groups
        ):
            raise ValueError(
                "a group needs more parts than can differ, and a block needs a word"
            )

    def projections(self) -> list[tuple[int, ...]]:
        """Return the indices of the parts included in each signature."""
        projection_size = self.parts - HAMMING_DISTANCE // self.groups
        group_starts = range(0, self.groups * self.parts, self.parts)
        return [
            parts
            for n in group_starts
            for parts in combinations(range(n, n + self.parts), projection_size)
        ]


def word_occurrences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return a (doc_id, ``word``) row for each run of Latin letters, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    words_col = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    return select_id_and_text(docs, id_col, text_col).select(
        "doc_id", F.explode(words_col).alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    word_col: str = "word",
    min_length: int = 5,
    min_count: int = 3,
    min_frequency_ratio: int = 2,
    scheme: PartEnum = PartEnum(),
) -> DataFrame:
    """Map each distinct word meeting ``min_length`` and ``min_count`` to its preferred spelling.

    ``n`` is the word's count and ``n_near`` is the number of words one edit away. ``form`` is the
    most frequent of those (lowest in code-point order on ties) and ``form_n`` is its count; both
    are null unless ``form_n >= min_frequency_ratio * n``. ``root`` is the last word in the chain of
    forms. Null words are dropped, other columns are not read, and empty input returns no rows.
    """
    if min_frequency_ratio < 2:
        raise ValueError(
            "a form must be at least twice as frequent, or chains might not end"
        )
    words_df = occurrences.select(F.col(word_col).alias("word"))
    counts_df = (
        words_df.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(*exprs("count(*) n"))
    )
    vocab_df = stored(counts_df.filter(F.col("n") >= min_count), "vocabulary")

    symmetric_pairs_df = single_edit_pairs(vocab_df, scheme).selectExpr(
        "stack(2, a, b, b, a) AS (variant, word)"
    )
    neighbours_df = (
        lookup_join(symmetric_pairs_df, _with_shuffle_hint(vocab_df), ["word"], "inner")
        .groupBy("variant")
        .agg(*exprs("count(*) AS n_near", "min(struct(-n AS rarity, word)) AS best"))
        .withColumnRenamed("variant", "word")
    )
    meets_ratio = f"-best.rarity >= {min_frequency_ratio} * n"
    forms_df = vocab_df.join(
        _with_shuffle_hint(neighbours_df), "word", "left"
    ).selectExpr(
        "word",
        f"IF({meets_ratio}, best.word, NULL) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"IF({meets_ratio}, -best.rarity, NULL) AS form_n",
    )
    forms_df = stored(forms_df, "word-forms")
    return forms_df.join(
        _with_shuffle_hint(_resolve_roots(forms_df)), "word", "left"
    ).selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def single_edit_pairs(vocab_df: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Return the unique pairs ``(a, b)`` of distinct ``word`` values with edit distance 1."""
    verified_df = candidate_pairs(vocab_df, scheme).filter("levenshtein(a, b, 1) = 1")
    return verified_df.distinct()


def candidate_pairs(vocab_df: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Return a word pair per shared bucket; ``b`` is the longer word, or the greater on ties."""
    # The vocabulary is small but compute-heavy, so repartition it to use all cores.
    parallelism = vocab_df.sparkSession.sparkContext.defaultParallelism
    entries_df = _bucket_signatures(
        compute_signatures(vocab_df.repartition(4 * parallelism, "word"), scheme)
    )
    block_counts_df = entries_df.groupBy("bucket").agg(
        *exprs(f"ceil(count(*) / {scheme.block_words}) blocks")
    )
    blocked_df = lookup_join(
        entries_df,
        stored(block_counts_df.filter("blocks > 1"), "crowded-buckets"),
        ["bucket"],
    )
    block_id_sql = "pmod(xxhash64(word), coalesce(blocks, 1))"
    all_blocks_sql = "explode(sequence(0L, coalesce(blocks, 1) - 1))"
    left_df = blocked_df.filter("NOT is_longer").selectExpr(
        "bucket",
        f"{block_id_sql} AS a_block",
        f"{all_blocks_sql} AS b_block",
        "word AS a",
    )
    right_df = blocked_df.selectExpr(
        "bucket",
        f"{all_blocks_sql} AS a_block",
        f"{block_id_sql} AS b_block",
        "word AS b",
        "is_longer",
    )
    pairs_df = left_df.join(
        _with_shuffle_hint(right_df), ["bucket", "a_block", "b_block"]
    )
    return pairs_df.filter("is_longer OR a < b").select("a", "b")


def compute_signatures(vocab_df: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Return each ``word`` with the hashes of its projections as ``signatures``.

    All dimensions of a letter belong to the same part, so the projection onto a part can be
    represented by the word's sorted letters in that part.
    """
    num_parts = scheme.groups * scheme.parts
    letters_df = vocab_df.selectExpr("word", "sort_array(split(word, '')) AS letters")
    projected_df = letters_df.selectExpr(
        "word",
        *(
            f"array_join(filter(letters, letter -> ascii(letter) % {num_parts} = {n}), '') AS part_{n}"
            for n in range(num_parts)
        ),
    )
    hash_exprs = (
        f"xxhash64({signature_idx}, {', '.join(f'part_{n}' for n in projection)})"
        for signature_idx, projection in enumerate(scheme.projections())
    )
    return projected_df.selectExpr(
        "word", f"array({', '.join(hash_exprs)}) AS signatures"
    )


def _with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast through the driver.

    Spark estimates size from the compressed source files, even after each word is exploded by its
    signatures, and would otherwise broadcast millions of rows.
    """
    return df.hint("merge")


def _bucket_signatures(signatures_df: DataFrame) -> DataFrame:
    """Bucket words by signature, length of the pair's shorter word, and unedited prefix or suffix.

    A word can be on either side of a pair, so it is emitted for both its length and its length - 1.
    """
    sides_df = signatures_df.selectExpr(
        "*", "explode(array(false, true)) AS is_longer"
    ).selectExpr("*", "length(word) - int(is_longer) AS size")
    prefix = "left(word, size DIV 2)"
    suffix = "right(word, size - size DIV 2)"
    half_hashes = (
        f"array(xxhash64(size, 'start', {prefix}), xxhash64(size, 'end', {suffix}))"
    )
    return (
        sides_df.selectExpr("*", f"explode({half_hashes}) AS half")
        .selectExpr("*", "explode(signatures) AS signature")
        .selectExpr("xxhash64(signature, half) AS bucket", "word", "is_longer")
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word with a non-null ``form`` using pointer jumping.

    Counts at least double along a chain and each iteration halves it, so six iterations suffice.
    """
    links_df = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_links_df = links_df.selectExpr("word AS root", "root AS next")
        joined_df = lookup_join(links_df, _with_shuffle_hint(next_links_df), ["root"])
        materialized_df = stored(joined_df, "word-roots")
        links_df = materialized_df.selectExpr("word", "coalesce(next, root) AS root")
        if materialized_df.filter("next IS NOT NULL").isEmpty():
            return links_df
