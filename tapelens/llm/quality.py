"""A quality classifier based on learned embeddings of words and their character n-grams.

Words, word bigrams and character n-grams are hashed into a shared embedding table. A document is
represented by the mean of its feature embeddings, and a softmax layer maps that to the probability
of high quality (Joulin et al., 2017). Scores depend only on the text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapelens.llm import batches
from tapelens.llm.corpus import select_id_and_text

QUALITY_THRESHOLD = 0.3

# Occurs once per document, so empty texts have an embedding and the model can detect short ones.
_END_OF_TEXT_BUCKET = 0
# Clip updates, or conflicting labels on very short texts would make the weights diverge.
_MAX_STEP_SIZE = 32.0
_WINDOW_CHARACTERS = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training limits.

    Training uses the full text of at most ``max_documents`` labelled rows, sampled by id hash, or
    fewer if their distinct feature counts add up to more than ``max_features``.
    Small samples run for more than ``epochs`` epochs if needed to reach ``min_steps``.
    """

    buckets: int = 1 << 18
    dimensions: int = 8
    gram_sizes: tuple[int, ...] = (2, 3, 4)
    max_documents: int = 4_000
    max_features: int = 12_000_000
    epochs: int = 4
    min_steps: int = 12_000
    learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket, and the softmax weights for labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    gram_sizes: tuple[int, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null is treated as empty text."""
        # Mean pooling and the output layer are both linear, so one scalar per bucket is enough.
        log_odds = self.vectors.astype(np.float64) @ (self.output[1] - self.output[0])
        # Multiples of 2**-24 sum exactly, so scores do not depend on where a window splits a word.
        log_odds = np.round(log_odds * 2**24) / 2**24
        log_odds_bc = SparkSession.active().sparkContext.broadcast(log_odds)
        gram_sizes = self.gram_sizes
        return batches.map_texts(
            text,
            lambda texts: _score_texts(log_odds_bc.value, gram_sizes, texts),
            "double",
        )


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample examples (label, buckets, relative frequencies) within the ``training`` limits."""
    texts = select_id_and_text(docs, id_col, text_col)
    typed_labels = labels.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(label_col).cast("int").alias("label"),
    )
    mean_labels = (
        typed_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    valid_labels = mean_labels.filter("label IN (0, 1)").join(
        texts, "doc_id", "left_semi"
    )
    candidates = valid_labels.withColumn(
        "lot", F.xxhash64(F.lit(training.seed), "doc_id")
    )
    sample = F.broadcast(candidates.orderBy("lot").limit(training.max_documents))

    feature_bag = batches.map_texts(
        "text",
        partial(_build_feature_bags, training.buckets, training.gram_sizes),
        "struct<buckets: array<int>, shares: array<float>>",
        batches.MIB // 4,
    )
    examples = texts.join(sample, "doc_id").select(
        "lot", "label", feature_bag.alias("bag")
    )
    running_window = Window.orderBy("lot", F.hash("bag")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    within_limits = (F.count("*").over(running_window) <= training.max_documents) & (
        F.sum(F.size("bag.buckets")).over(running_window) <= training.max_features
    )
    bounded = examples.withColumn("within", within_limits).filter("within")
    return bounded.selectExpr("int(label) AS label", "bag.*")


def train(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a model by stochastic gradient descent on the documents labelled 0 or 1 in ``labels``.

    Null ids, other label values and ids with conflicting labels are ignored, and duplicate labels
    count once. Other columns are never read. With no examples the model scores every text 0.5, and
    with examples of a single class it predicts that class.
    """
    sample = training_sample(docs, labels, training, label_col, id_col, text_col)
    weights_df = sample.coalesce(1).mapInArrow(
        partial(_fit, training), "vectors binary, output binary"
    )
    if not (rows := weights_df.collect()):
        return _run_sgd([], training)
    weights = (
        np.frombuffer(blob, np.float32).reshape(-1, training.dimensions)
        for blob in rows[0]
    )
    return QualityModel(*weights, training.gram_sizes)


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = QUALITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return rows scoring at least ``threshold``, with all columns. Duplicates score the same."""
    return docs.filter(model.score(text_col) >= threshold)


def _fit(
    training: TrainingConfig, sample: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train in the single task that holds the bounded sample, so only the model is collected."""
    examples = [
        (label.as_py(), buckets.values.to_numpy(), frequencies.values.to_numpy())
        for batch in sample
        for label, buckets, frequencies in zip(*batch.columns)
    ]
    model = _run_sgd(examples, training)
    yield pa.record_batch(
        {"vectors": [model.vectors.tobytes()], "output": [model.output.tobytes()]}
    )


def _run_sgd(examples: list[tuple], training: TrainingConfig) -> QualityModel:
    rng = np.random.default_rng(training.seed)
    shape = (training.buckets, training.dimensions)
    vectors = (rng.uniform(-1, 1, shape) / training.dimensions).astype(np.float32)
    output = np.zeros((2, training.dimensions), np.float32)
    if examples:
        epochs = max(training.epochs, -(-training.min_steps // len(examples)))
        order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
        learning_rates = np.linspace(
            training.learning_rate, 0, len(order), False, dtype=np.float32
        )
        for example_idx, lr in zip(order, learning_rates):
            label, buckets, frequencies = examples[example_idx]
            feature_vectors = vectors.take(buckets, axis=0)
            doc_vector = frequencies @ feature_vectors
            logits = output @ doc_vector
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            step = (lr * error @ output).clip(-_MAX_STEP_SIZE, _MAX_STEP_SIZE)
            vectors[buckets] = feature_vectors - np.outer(frequencies, step)
            output -= np.outer(lr * error, doc_vector).clip(
                -_MAX_STEP_SIZE, _MAX_STEP_SIZE
            )
    return QualityModel(vectors, output, training.gram_sizes)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(32)


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map hashes to buckets, excluding the reserved end-of-text bucket."""
    return ((hashes >> np.uint64(32)).view(np.int64) * (buckets - 1) >> 32) + 1


def _word_features(
    words: pa.Array,
    gram_sizes: tuple[int, ...],
    emit: Callable[[np.ndarray, np.ndarray], None],
) -> np.ndarray:
    """Call ``emit`` with the hashes and word indices of words and their space-padded n-grams.

    N-grams are emitted one window at a time, in word order, so their memory use is bounded
    regardless of text or word length. The word hashes are also returned.
    """
    data, offsets = batches.flat(words)
    padded_text = np.insert(data, offsets, ord(" ")).tobytes().decode(errors="replace")
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    space_offsets = np.flatnonzero(code_points == ord(" "))
    max_gram_size = max(gram_sizes, default=0)
    word_hashes = np.zeros(len(words), np.uint64)
    for start, end in pairwise(
        [*range(0, space_offsets[-1], _WINDOW_CHARACTERS), space_offsets[-1]]
    ):
        extended_window = code_points[start : end + max_gram_size].astype(np.uint64)
        window = extended_window[: end - start]
        word_idx = (
            np.searchsorted(space_offsets, start) - 1 + np.cumsum(window == ord(" "))
        )
        pos_in_word = np.arange(start, end) - space_offsets[word_idx]
        remaining = space_offsets[word_idx + 1] - np.arange(start, end) + 1
        run_starts = np.flatnonzero(batches.run_start_mask(word_idx))
        char_hashes = _mix_hash(
            _mix_hash(window | pos_in_word.astype(np.uint64) << np.uint64(32))
        )
        word_hashes[word_idx[run_starts]] += np.add.reduceat(char_hashes, run_starts)
        gram_hashes = np.zeros(len(window), np.uint64)
        for size in range(1, max_gram_size + 1):
            gram_hashes = _mix_hash(
                gram_hashes + np.roll(extended_window, 1 - size)[: len(window)]
            )
            if size in gram_sizes:
                emit(gram_hashes[remaining >= size], word_idx[remaining >= size])
    emit(word_hashes, np.arange(len(words)))
    return word_hashes


def _bigram_features(word_hashes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Hash each word together with the previous word in the same text.

    Uses the difference of the two hashes, so all bigrams of a repeated word share one embedding.
    """
    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[text_offsets[text_offsets < len(prev_hashes)]] = 0
    return _mix_hash(word_hashes - prev_hashes)


def _build_feature_bags(
    buckets: int, gram_sizes: tuple[int, ...], texts: pa.Array
) -> pa.Array:
    """Return each text's distinct feature buckets and their relative frequencies."""
    words, text_offsets = batches.split_words(texts)
    base_keys = batches.expand_segments(np.diff(text_offsets))[0] * buckets
    keys, counts = np.arange(len(texts)) * buckets + _END_OF_TEXT_BUCKET, np.ones(
        len(texts)
    )

    def accumulate(hashes: np.ndarray, word_idx: np.ndarray | slice) -> None:
        nonlocal keys, counts
        new_keys, new_counts = np.unique(
            base_keys[word_idx] + _hash_to_bucket(hashes, buckets), return_counts=True
        )
        order = np.argsort(all_keys := np.concatenate([keys, new_keys]), kind="stable")
        run_starts = np.flatnonzero(batches.run_start_mask(all_keys[order]))
        keys = all_keys[order[run_starts]]
        counts = np.add.reduceat(
            np.concatenate([counts, new_counts])[order], run_starts
        )

    accumulate(
        _bigram_features(_word_features(words, gram_sizes, accumulate), text_offsets),
        slice(None),
    )
    text_idx, bucket_idx = np.divmod(keys, buckets)
    offsets = batches.lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    frequencies = counts / batches.sums(counts, offsets)[text_idx]
    columns = [bucket_idx.astype(np.int32), frequencies.astype(np.float32)]
    list_arrays = [batches.list_array(column, offsets) for column in columns]
    return pa.StructArray.from_arrays(list_arrays, ["buckets", "shares"])


def _score_texts(
    log_odds: np.ndarray, gram_sizes: tuple[int, ...], texts: pa.Array
) -> pa.Array:
    """Score texts as if averaging over ``_build_feature_bags``, but sum each distinct word once."""
    words, text_offsets = batches.split_words(texts)
    encoded = words.dictionary_encode()
    dict_indices = encoded.indices.to_numpy()
    word_log_odds, feature_counts = np.zeros((2, len(encoded.dictionary)))

    def accumulate(hashes: np.ndarray, word_idx: np.ndarray) -> None:
        run_starts = np.flatnonzero(batches.run_start_mask(word_idx))
        word_log_odds[word_idx[run_starts]] += np.add.reduceat(
            log_odds[_hash_to_bucket(hashes, len(log_odds))], run_starts
        )
        feature_counts[word_idx[run_starts]] += np.diff(
            run_starts, append=len(word_idx)
        )

    hashes = _word_features(encoded.dictionary, gram_sizes, accumulate)
    bigram_log_odds = log_odds[
        _hash_to_bucket(
            _bigram_features(hashes[dict_indices], text_offsets), len(log_odds)
        )
    ]
    total = (
        batches.sums(word_log_odds[dict_indices] + bigram_log_odds, text_offsets)
        + log_odds[_END_OF_TEXT_BUCKET]
    )
    count = batches.sums(feature_counts[dict_indices] + 1, text_offsets) + 1
    return pa.array(np.exp(-np.logaddexp(0, -total / count)))
