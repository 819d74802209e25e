"""Document scoring by masked pseudo-likelihood (based on Salazar et al., 2020).

A window network predicts each token from its left and right context, and a document's score is the sum of those
conditional log-probabilities. The prediction is factored: the network predicts the token's class, and corpus counts
give its probability within that class. The most frequent tokens have dedicated classes; the rest are grouped by suffix.

Both parts are trained on the whole corpus. Token counts come from an aggregation. The network uses parameter
averaging: the corpus is hash-partitioned into shards, tasks train on their shards from the same weights, Spark averages
the updates, and the next split of the corpus continues from that average.

Every token is scored with its exact count. Tasks receive the counts for a bounded vocabulary; the counts of rarer
tokens stay in a DataFrame that is joined to each document's out-of-vocabulary (OOV) tokens.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    exp,
    floor,
    inline,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    right,
    rint,
    struct,
    try_divide,
    xxhash64,
)

from ledgerlake.llm.frames import (
    document_key,
    unique_column_name,
    with_struct_fields,
    work_tables,
)
from ledgerlake.llm.tasks import (
    chunk_texts,
    decode_lowercase,
    apply_text_udf,
    text_as_bytes,
)
from ledgerlake.llm.window_network import Adam, WindowNetwork
from ledgerlake.toolkit.scratch import (
    truncate_lineage,
    new_scratch_path,
    materialize_to_path,
)

_PUNCTUATION = '.,;:!?"()'
_SUFFIX_LENGTH = 2
_SUFFIX_BUCKETS = 1024
_DEDICATED_INPUTS = 2048
_DEDICATED_CLASSES = 48
_SHARED_CLASSES = 48
_BOUNDARY_INPUT_ID = _DEDICATED_INPUTS + _SUFFIX_BUCKETS

_CHUNKS_PER_COUNT_BATCH = 32
_BATCH_TOKENS = 1024

# Weight updates are summed as integer multiples of this unit, so the average is independent of summation order.
_WEIGHT_UNIT = 2.0**-24
# Fixed-point unit for log counts, for the same reason.
_LOG_UNIT = 2.0**-24

_PARTIAL_SCORE_SCHEMA = "n_tokens long, log_likelihood double, rare array<struct<token: string, times: long>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Every document is used regardless of these settings.

    vocabulary_size: maximum number of tokens whose counts are sent to tasks; rarer tokens are looked up by a join.
    merges: number of corpus splits per epoch, with the weights averaged after each split.
    shard_tokens, max_shards: target tokens per shard and maximum shards per split; at the maximum, shards grow instead.
    """

    vocabulary_size: int = 2**17
    epochs: int = 1
    merges: int = 3
    shard_tokens: int = 1_000_000
    max_shards: int = 8192
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class ExecutorModel:
    """Executor-side model. The arrays map each token id to its network input, class and within-class log-probability.

    A suffix bucket's id represents a token with a count of 1, which is also how unseen tokens are scored.
    """

    vocabulary: pa.Array
    input_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    network: WindowNetwork
    weights: np.ndarray

    def numbers(self, tokens: pa.Array) -> np.ndarray:
        """Map tokens to ids ranked by frequency. An OOV token gets the id of its suffix bucket."""
        encoded = tokens.dictionary_encode()
        # This argument order builds the hash table from the few input tokens instead of the whole vocabulary.
        positions = pc.index_in(self.vocabulary, encoded.dictionary)
        token_ids = np.full(len(encoded.dictionary), -1)
        token_ids[positions.drop_null().to_numpy()] = np.flatnonzero(
            positions.is_valid()
        )
        suffixes = pc.utf8_slice_codeunits(
            encoded.dictionary.filter(token_ids < 0), -_SUFFIX_LENGTH
        ).dictionary_encode()
        buckets = np.fromiter(
            map(_suffix_bucket, suffixes.dictionary.to_numpy(zero_copy_only=False)),
            np.int32,
        )
        token_ids[token_ids < 0] = (
            len(self.vocabulary) + buckets[suffixes.indices.to_numpy()]
        )
        return token_ids.take(encoded.indices.to_numpy())

    def windows(
        self, tokenized: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's text index in `tokenized`, its id and its context inputs, excluding the token itself."""
        token_ids = self.numbers(tokenized.flatten())
        radius = self.network.reach
        text_indices = tokenized.value_parent_indices().to_numpy()
        positions = np.arange(len(token_ids)) + radius * (text_indices + 1)
        inputs = np.full(
            len(token_ids) + radius * (len(tokenized) + 1), _BOUNDARY_INPUT_ID
        )
        inputs[positions] = self.input_of[token_ids]
        return (
            text_indices,
            token_ids,
            inputs.take(
                positions[:, None]
                + [offset for offset in range(-radius, radius + 1) if offset]
            ),
        )

    def partial_score(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return each text's token count, its score assuming a count of 1 for OOV tokens, and those OOV tokens."""
        tokenized = tokenize(texts)
        text_indices, token_ids, contexts = self.windows(tokenized)
        classes = self.class_of[token_ids]
        log_probs = self.log_share[token_ids]
        for start in range(0, len(token_ids), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            log_probs[batch] += self.network.log_probs(
                self.weights, contexts[batch], classes[batch]
            )
        is_rare = token_ids >= len(self.vocabulary)
        rare_frequencies = _term_frequencies(
            tokenized.flatten().filter(is_rare), text_indices[is_rare], len(texts)
        )
        return (
            np.bincount(text_indices, minlength=len(texts)),
            np.bincount(text_indices, log_probs, len(texts)),
            rare_frequencies,
        )


@dataclass(frozen=True)
class MaskedLanguageModel(ExecutorModel):
    """The full model. `rare_counts` holds (token, count) for every OOV token that occurs more than once."""

    rare_counts: DataFrame

    def for_tasks(self) -> ExecutorModel:
        """Return the bounded-size part of the model, which can be serialised and sent to tasks."""
        return ExecutorModel(
            self.vocabulary,
            self.input_of,
            self.class_of,
            self.log_share,
            self.network,
            self.weights,
        )

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and the sum of its tokens' conditional log-probabilities."""
        docs = self.rare_counts.sparkSession.createDataFrame(
            list(enumerate(texts)), "doc_id long, text binary"
        )
        scores = score_likelihood(docs, self).drop("text").toArrow().sort_by("doc_id")
        return scores["n_tokens"].to_numpy(), scores["log_likelihood"].to_numpy()


def tokenize(texts: list[bytes]) -> pa.ListArray:
    """Lowercase each text and split it on ASCII whitespace, treating sentence punctuation as separate tokens."""

    def normalise(text: bytes) -> bytes | None:
        text = decode_lowercase(text).encode()
        for mark in map(str.encode, _PUNCTUATION):
            text = text.replace(mark, b" %b " % mark)
        return text.strip() or None

    return pc.ascii_split_whitespace(pa.array(map(normalise, texts), pa.string()))


def fit_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedLanguageModel:
    """Train on every token of every row. Null and empty texts are ignored; with no tokens, the model is uniform."""
    texts = docs.select(
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
        text_as_bytes().alias("text"),
    )
    counts = texts.select("text").mapInArrow(_count_tokens, "token string, count long")
    model, n_tokens = _build_unigram_model(
        truncate_lineage(counts.groupBy("token").agg(F.sum("count").alias("count"))),
        config,
    )
    n_shards = min(
        math.ceil(n_tokens / config.merges / config.shard_tokens), config.max_shards
    )
    n_steps = config.epochs * config.merges if n_tokens else 0
    for step in range(n_steps):
        split = texts.where(pmod("draw", lit(config.merges)) == step % config.merges)
        shards = split.repartition(n_shards, "draw").sortWithinPartitions(
            xxhash64("draw", lit(step))
        )
        learning_rate = config.learning_rate * (1 - step / n_steps)
        model.weights[:] += _mean_weight_update(
            shards, model.for_tasks(), learning_rate, config.seed + step
        )
    return model


def score_likelihood(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Add or replace the columns n_tokens, log_likelihood and pseudo_perplexity (lower is more typical).

    Each row is scored independently on its full text, so duplicate rows are preserved and ids may be null or
    duplicated. A null, empty or blank text has no tokens, a log-likelihood of 0 and a null perplexity.
    """
    key_col = unique_column_name(docs, "key")
    score_col = unique_column_name(docs, "score")
    scores = _scores(docs, model).toDF(key_col, score_col)
    scored = with_struct_fields(
        docs.join(scores, document_key() == col(key_col), "left"), col(score_col)
    ).drop(key_col, score_col)
    return scored.withColumn(
        "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )


def _scores(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return one score per document key: the partial score plus the log counts of the document's OOV tokens."""
    keyed = docs.select(
        document_key().alias("key"), monotonically_increasing_id().alias("row"), "text"
    )
    log_counts = model.rare_counts.select(
        "token", rint(log("count") / _LOG_UNIT).cast("long").alias("units")
    )
    with work_tables(docs.sparkSession) as materialize:
        # Materialize to keep the row ids stable and run inference only once.
        partial_scores = materialize(
            with_struct_fields(
                keyed,
                apply_text_udf(model.for_tasks().partial_score, _PARTIAL_SCORE_SCHEMA),
            ).drop("text")
        )
        rare_tokens = partial_scores.select("row", inline("rare")).join(
            log_counts, "token"
        )
        corrections = rare_tokens.groupBy("row").agg(
            (F.sum(col("times") * col("units")) * _LOG_UNIT).alias("gain")
        )
        log_likelihood = (col("log_likelihood") + coalesce("gain", lit(0.0))).alias(
            "log_likelihood"
        )
        scores = (
            partial_scores.join(corrections, "row", "left")
            .select("key", "n_tokens", log_likelihood)
            .dropDuplicates(["key"])
        )
        records = scores.select(
            "key", struct("n_tokens", "log_likelihood").alias("score")
        )
        return materialize_to_path(
            records, new_scratch_path(docs.sparkSession, "likelihoods")
        )


def _term_frequencies(
    tokens: pa.Array, text_indices: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Return each text's distinct tokens with their occurrence counts."""
    encoded = tokens.dictionary_encode()
    stride = max(len(encoded.dictionary), 1)
    pair_keys, counts = np.unique(
        text_indices.astype(np.int64) * stride + encoded.indices.to_numpy(),
        return_counts=True,
    )
    entries = pa.StructArray.from_arrays(
        [encoded.dictionary.take(pair_keys % stride), counts], ["token", "times"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(pair_keys // stride, np.arange(n_texts + 1)), entries
    )


def _suffix_bucket(token: str) -> int:
    return zlib.crc32(token[-_SUFFIX_LENGTH:].encode()) % _SUFFIX_BUCKETS


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_arrays = (
        tokenize(chunk).flatten()
        for batch in batches
        for chunk in chunk_texts(batch["text"])
    )
    while chunks := list(islice(token_arrays, _CHUNKS_PER_COUNT_BATCH)):
        yield pa.record_batch(
            pa.chunked_array(chunks).value_counts().flatten(), ["token", "count"]
        )


def _build_unigram_model(
    counts: DataFrame, config: TrainingConfig
) -> tuple[MaskedLanguageModel, int]:
    """Return a model initialised from token frequencies alone, and the total token count of the corpus."""
    frequency_bin = floor(log2("count") * 8)
    min_bin = 1
    remaining_slots = config.vocabulary_size
    for index, bin_size in sorted(
        counts.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (remaining_slots := remaining_slots - bin_size) < 0:
            min_bin = index + 1
            break
    vocab_counts = (
        counts.where(frequency_bin >= min_bin)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    suffix_bucket = crc32(right("token", lit(_SUFFIX_LENGTH))) % _SUFFIX_BUCKETS
    bucket_counts = (
        counts.where(frequency_bin < min_bin)
        .groupBy(suffix_bucket)
        .agg(F.sum("count"))
        .collect()
    )
    rare_counts = counts.where((frequency_bin < min_bin) & (col("count") > 1))

    # Each suffix bucket gets a pseudocount of 1 to cover unseen tokens.
    vocab_tokens = vocab_counts["token"].to_pylist()
    token_counts = np.concatenate(
        [vocab_counts["count"].to_numpy(), np.ones(_SUFFIX_BUCKETS)]
    )
    mass = token_counts.copy()
    for index, occurrences in bucket_counts:
        mass[len(vocab_tokens) + index] += occurrences
    token_ids = np.arange(len(mass))
    buckets = np.array([*map(_suffix_bucket, vocab_tokens), *range(_SUFFIX_BUCKETS)])
    input_ids = np.where(
        token_ids < min(len(vocab_tokens), _DEDICATED_INPUTS),
        token_ids,
        _DEDICATED_INPUTS + buckets,
    )
    class_ids = np.where(
        token_ids < min(len(vocab_tokens), _DEDICATED_CLASSES),
        token_ids,
        _DEDICATED_CLASSES + buckets % _SHARED_CLASSES,
    )

    network = WindowNetwork(
        inputs=_BOUNDARY_INPUT_ID + 1, classes=_DEDICATED_CLASSES + _SHARED_CLASSES
    )
    class_mass = np.bincount(class_ids, mass, network.classes)
    weights = network.initial_weights(
        np.log(np.maximum(class_mass / mass.sum(), 1e-15)), config.seed
    )
    vocabulary = pa.array(vocab_tokens, pa.string())
    within_class_log_probs = np.log(token_counts / class_mass[class_ids])
    model = MaskedLanguageModel(
        vocabulary,
        input_ids,
        class_ids,
        within_class_log_probs,
        network,
        weights,
        rare_counts,
    )
    return model, int(mass.sum()) - _SUFFIX_BUCKETS


def _mean_weight_update(
    shards: DataFrame, model: ExecutorModel, learning_rate: float, seed: int
) -> np.ndarray:
    """Train on each partition starting from the model's weights, and return the mean weight update."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimiser = Adam(model.weights, learning_rate)
        rng = np.random.default_rng(seed)
        for chunk in (
            chunk for batch in batches for chunk in chunk_texts(batch["text"])
        ):
            _, token_ids, contexts = model.windows(tokenize(chunk))
            order = rng.permutation(len(token_ids))
            classes = model.class_of[token_ids[order]]
            contexts = contexts.take(order, axis=0)
            for start in range(0, len(order), _BATCH_TOKENS):
                batch = slice(start, start + _BATCH_TOKENS)
                optimiser.step(
                    model.network.gradient(
                        optimiser.weights, contexts[batch], classes[batch]
                    )
                )
        update = np.round((optimiser.weights - model.weights) / _WEIGHT_UNIT).astype(
            np.int64
        )
        if update.any():
            yield pa.record_batch(
                {"weight": np.arange(len(update), dtype=np.int32), "change": update}
            )

    updates = shards.select("text").mapInArrow(
        train_partition, "weight int, change long"
    )
    means = updates.groupBy("weight").agg(F.sum("change") / count("*")).toArrow()
    return (
        np.bincount(means[0].to_numpy(), means[1].to_numpy(), len(model.weights))
        * _WEIGHT_UNIT
    )
