"""Multiset hash fingerprints of a text's paragraphs, using only built-in Spark SQL functions.

Each paragraph (a non-empty line) is hashed to a vector of 32-bit lanes. A fingerprint is the sum
of those vectors modulo 2^32, encoded as eight hex digits per lane (Bellare and Micciancio, 1997).
It depends on how often each paragraph occurs but not on their order, and can be updated
incrementally for inserted or deleted paragraphs without the rest of the text.

The equality lanes (the first 512 bits) sum full hash values and determine equality. Those sums
carry no similarity information, so in the similarity lanes each paragraph adds 1 or -1, and the
inner product of two such vectors estimates the number of shared paragraphs. The hash resists
accidental collisions but is not cryptographically secure. No text is long enough to repeat a
paragraph until its lanes wrap around to zero.

Apart from the DataFrame helpers, all functions take and return SQL expressions. Null and empty
texts have no paragraphs, and their fingerprint is all zeros.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EQUALITY_LANES = 16
SIMILARITY_LANES = 96
LANES = EQUALITY_LANES + SIMILARITY_LANES
MODULUS = 1 << 32

_HEX_DIGITS_PER_LANE = 8
_SIGN_BIT = MODULUS // 2


def fingerprint(text: str) -> str:
    """Return the fingerprint of a whole text."""
    return _encode_lanes(_lane_sums(text))


def inserted(base: str, text: str) -> str:
    """Return the fingerprint ``base`` with the paragraphs of ``text`` added."""
    return _encode_lanes(
        f"zip_with({_decode_lanes(base)}, {_lane_sums(text)}, (_a, _b) -> _a + _b)"
    )


def subtract_text(base: str, text: str) -> str:
    """Return the fingerprint ``base`` with the paragraphs of ``text`` removed."""
    return _encode_lanes(
        f"zip_with({_decode_lanes(base)}, {_lane_sums(text)}, (_a, _b) -> _a - _b)"
    )


def estimate_similarity(left: str, right: str) -> str:
    """Estimate two fingerprints' Dice similarity (2 * shared / total paragraphs), from 0 to 1.

    It is exactly 1 for equal fingerprints. Otherwise its standard error is at most about 0.1.
    Only whole paragraphs match, so an edited one-line text scores like an unrelated text.
    """
    signed_lanes = [
        f"transform({_decode_lanes(side, EQUALITY_LANES)}, _sum -> double((_sum ^ {_SIGN_BIT}) - {_SIGN_BIT}))"
        for side in (left, right)
    ]
    estimate = f"""aggregate(
        zip_with({signed_lanes[0]}, {signed_lanes[1]}, (_a, _b) -> array(2 * _a * _b, _a * _a + _b * _b)),
        array(0D, 0D),
        (_sums, _terms) -> array(_sums[0] + _terms[0], _sums[1] + _terms[1]),
        _sums -> greatest(0D, try_divide(_sums[0], _sums[1])))"""
    return f"IF({left} = {right}, 1D, {estimate})"


def with_fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace the ``fingerprint`` column. Equal texts get equal fingerprints."""
    return docs.withColumn("fingerprint", F.expr(fingerprint(f"`{text_col}`")))


def compare_texts(
    docs: DataFrame, other_cols: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, plus ``X_fingerprint`` and ``near_X`` for each X in ``other_cols``."""
    fingerprinted = with_fingerprints(docs, text_col).withColumns(
        {f"{col}_fingerprint": F.expr(fingerprint(f"`{col}`")) for col in other_cols}
    )
    similarities = {
        col: estimate_similarity("fingerprint", f"`{col}_fingerprint`")
        for col in other_cols
    }
    return fingerprinted.withColumns(
        {f"near_{col}": F.expr(expr) for col, expr in similarities.items()}
    )


def aggregate_fingerprints(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the combined ``fingerprint`` of each group's texts. Empty input produces no rows.

    Use it to compare two copies of a corpus regardless of row order or document boundaries.
    Lanes are summed before the shuffle, so each task emits one vector per group, whatever its size.
    """
    keys = [f"`{key}`" for key in group_cols]
    lanes = df.selectExpr(
        *keys, f"posexplode({_decode_lanes('fingerprint')}) AS (_lane, _value)"
    )
    total = f"bigint(sum(CAST(_value AS DECIMAL(20, 0))) % {MODULUS})"
    sums = lanes.groupBy(*keys, "_lane").agg(F.expr(total).alias("_total"))
    vector = "array_sort(collect_list(struct(_lane, _total)))._total"
    combined = sums.groupBy(*keys).agg(
        F.expr(_encode_lanes(vector)).alias("fingerprint")
    )
    return combined.filter("fingerprint != ''")


def _lane_sums(text: str) -> str:
    paragraphs = rf"array_remove(split(coalesce({text}, ''), '\r?\n'), '')"
    digests = f"transform({paragraphs}, _paragraph -> unhex(sha2(_paragraph, 256)))"

    def sum_over_digests(term: str) -> str:
        return f"aggregate(_digests, 0L, (_sum, _digest) -> _sum + {term})"

    equality_sum = sum_over_digests(f"(xxhash64(_lane, _digest) & {MODULUS - 1})")
    similarity_sum = (
        f"{sum_over_digests('(xxhash64(_lane, _digest) & 2)')} - size(_digests)"
    )
    # The outer transform only binds the digests to a name, so they are computed once for all lanes.
    return f"""transform(array({digests}), _digests -> transform(sequence(0, {LANES - 1}),
        _lane -> IF(_lane < {EQUALITY_LANES}, {equality_sum}, {similarity_sum})))[0]"""


def _encode_lanes(sums: str) -> str:
    hex_lanes = f"transform({sums}, _sum -> lpad(hex(_sum & {MODULUS - 1}), {_HEX_DIGITS_PER_LANE}, '0'))"
    return f"lower(array_join({hex_lanes}, ''))"


def _decode_lanes(encoded: str, start_lane: int = 0) -> str:
    return f"""transform(array(binary({encoded})), _digits -> transform(
        sequence({start_lane}, {LANES - 1}),
        _lane -> bigint(conv(
            string(substring(_digits, {_HEX_DIGITS_PER_LANE} * _lane + 1, {_HEX_DIGITS_PER_LANE})), 16, 10))))[0]"""
