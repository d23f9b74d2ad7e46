"""Word-based language identification with n-gram backoff (Jauhiainen et al., 2016).

In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary words
get the mean score of their longest known character n-grams. Word scores are summed per text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.corpus import text_or_empty
from basketlens.llm.offsets import with_offsets
from basketlens.llm.workers import slice_by_size, release_memory
from basketlens.sources.scratch import materialize

UNDETERMINED = "und"
# Training sample size. Texts are not truncated, so each language may overshoot by up to one text.
SAMPLE_BYTES = 16 * 2**20
MAX_LANGUAGES = 500
MAX_NGRAM_LENGTH = 5
# Smoothing frequency for a feature that was observed only in other languages.
UNSEEN_FREQUENCY = 1e-8

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
# Maximum score matrix size (words x languages) per batch, unless a single text exceeds it.
_CELLS_AT_ONCE = 2_000_000
# Maximum n-grams per lookup batch, regardless of word length.
_GRAMS_AT_ONCE = 500_000


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and a table with one row per ``feature`` and ``length`` (0 for words).

    Each row lists the indices of the ``languages`` in which the feature was observed, and the
    corresponding ``gains``: its log frequency minus the log frequency of an unseen feature.
    """

    languages: tuple[str, ...]
    features: pa.Table


def train(labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with no label or no letters.

    ``sample_bytes`` is split equally across languages, and each quota is filled with whole texts in
    hash order. Duplicate texts count once. The model stores every word and n-gram in the sample,
    so its size is bounded by ``sample_bytes`` regardless of corpus size.
    """
    valid_rows = labelled.filter(F.col("lang").isNotNull() & _has_letter())
    texts = valid_rows.select("lang", "text", F.xxhash64("text").alias("draw"))
    sizes = materialize(
        texts.selectExpr("lang", "draw", "octet_length(text) AS size").distinct()
    )
    languages = sorted(
        row.lang for row in sizes.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")

    offsets = with_offsets(sizes, "size", ["draw"], by=["lang"])
    within_quota = offsets.filter(F.col("offset") * len(languages) < sample_bytes)
    hash_cutoffs = F.broadcast(
        within_quota.groupBy("lang").agg(F.max("draw").alias("last_draw"))
    )
    sample = texts.join(hash_cutoffs, "lang").filter("draw <= last_draw").distinct()

    counts = materialize(_count_features(sample))
    totals = F.broadcast(
        counts.groupBy("lang", "length").agg(F.sum("uses").alias("all_uses"))
    )
    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    gain = F.log(F.col("uses") / F.col("all_uses") / UNSEEN_FREQUENCY)
    entry = F.struct(
        language_index.cast("short").alias("language"), gain.cast("float").alias("gain")
    )
    by_feature = counts.join(totals, ["lang", "length"]).groupBy("length", "feature")
    features = by_feature.agg(F.collect_list(entry).alias("seen")).selectExpr(
        "length", "feature", "seen.language AS languages", "seen.gain AS gains"
    )
    return LanguageModel(tuple(languages), features.toArrow())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each text's language, returning ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1].

    The score is the language's normalized likelihood, damped by text length, multiplied by the
    fraction of words with at least one known feature. Ties resolve to the first language. Null
    texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    Texts are scored in full, with no shuffle. The output has exactly one row per input row, even
    with null ids, duplicate rows or empty input. Other columns are ignored.
    """
    predictions = docs.select(
        "doc_id", _prediction_column(docs.sparkSession, model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows, unchanged, whose :func:`identify_language` score is at least ``min_score``.

    Texts without letters are always dropped. An empty model cannot score, so it keeps all others.
    """
    docs_with_letters = docs.filter(_has_letter())
    if not model.languages:
        return docs_with_letters
    return docs_with_letters.filter(
        _prediction_column(docs.sparkSession, model)["score"] >= min_score
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _count_features(sample: DataFrame) -> DataFrame:
    """Count word and n-gram occurrences as ``uses``, extracting n-grams once per distinct word."""

    def extract_ngrams(length: int) -> Column:
        padded_word = F.concat(
            F.lit(_boundary_marker(length)), "word", F.lit(_boundary_marker(length))
        )
        return F.regexp_extract_all(padded_word, F.lit(f"(?=(.{{{length}}}))."), 1)

    word_counts = (
        sample.select("lang", F.explode(_words()).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    by_length = F.array(
        F.array("word"), *map(extract_ngrams, range(1, MAX_NGRAM_LENGTH + 1))
    )
    feature_lists = word_counts.select(
        "lang", "count", F.posexplode(by_length).alias("length", "features")
    )
    features = feature_lists.withColumn("feature", F.explode("features"))
    return features.groupBy("lang", "length", "feature").agg(
        F.sum("count").alias("uses")
    )


def _boundary_marker(length: int) -> str:
    """Return the word boundary padding; unigrams get none, as padding alone is uninformative."""
    return " " if length > 1 else ""


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    labels = np.array([*model.languages, UNDETERMINED])
    num_languages = max(len(model.languages), 1)
    tables = (
        model.features.filter(pc.field("length") == n)
        for n in range(MAX_NGRAM_LENGTH + 1)
    )
    broadcast_tables = spark.sparkContext.broadcast(
        [table.combine_chunks() for table in tables]
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = slice_by_size(texts.value_lengths(), _CELLS_AT_ONCE // num_languages)
        label_indices, scores = zip(
            *(
                _classify_texts(texts[batch], broadcast_tables.value, num_languages)
                for batch in batches
            )
        )
        release_memory()
        columns = [labels[np.concatenate(label_indices)], np.concatenate(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(_words())


def _classify_texts(
    texts: pa.ListArray, tables: list[pa.Table], num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language index (-1 if there are no words) and score of each tokenized text."""
    encoded = texts.flatten().dictionary_encode()
    gains, is_known = _word_gains(encoded.dictionary, tables, num_languages)
    word_indices = encoded.indices.to_numpy()
    text_indices = pc.list_parent_indices(texts).to_numpy()

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values[word_indices], len(texts))

    lengths = texts.value_lengths().to_numpy()
    divisor = np.maximum(lengths, 1)
    # Words in a text are highly correlated, so use sqrt(n) as the effective sample size.
    logits = np.stack([sum_by_text(column) for column in gains.T]) / np.sqrt(divisor)
    top_probability = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    return np.where(lengths > 0, logits.argmax(axis=0), -1), top_probability * (
        sum_by_text(is_known) / divisor
    )


def _word_gains(
    words: pa.StringArray, tables: list[pa.Table], num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's gain per language, and a mask of words with any known feature."""
    gains, is_known = _mean_gains(
        [words], np.ones(len(words), np.int64), tables[0], num_languages
    )
    for length in range(MAX_NGRAM_LENGTH, 0, -1):
        unseen = np.flatnonzero(~is_known)
        if not unseen.size:
            break
        marker = _boundary_marker(length)
        padded_words = [
            marker + word + marker for word in words.take(unseen).to_pylist()
        ]
        counts = np.array([max(len(word) - length + 1, 0) for word in padded_words])
        ngram_blocks = _iter_ngram_blocks(padded_words, length)
        gains[unseen], is_known[unseen] = _mean_gains(
            ngram_blocks, counts, tables[length], num_languages
        )
    return gains, is_known


def _iter_ngram_blocks(words: list[str], length: int) -> Iterator[pa.StringArray]:
    """Yield the words' n-grams in order, in bounded blocks; one word may span several blocks."""
    ngrams = (
        word[i : i + length] for word in words for i in range(len(word) - length + 1)
    )
    while block := list(islice(ngrams, _GRAMS_AT_ONCE)):
        yield pa.array(block, pa.string())


def _mean_gains(
    blocks: Iterable[pa.StringArray],
    counts: np.ndarray,
    table: pa.Table,
    num_languages: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's mean gains over its known features, and whether it has any.

    ``counts`` gives the number of consecutive features in ``blocks`` that belong to each word.
    """
    sums = np.zeros(len(counts) * num_languages)
    match_counts = np.zeros(len(counts), np.int64)
    word_ends, offset = np.cumsum(counts), 0
    for features in blocks:
        row_indices = pc.index_in(features, table["feature"])
        word_indices = np.searchsorted(
            word_ends, offset + np.flatnonzero(row_indices.is_valid()), side="right"
        )
        matches = table.select(["languages", "gains"]).take(row_indices.drop_null())
        flat_indices = (
            np.repeat(
                word_indices, pc.list_value_length(matches["languages"]).to_numpy()
            )
            * num_languages
        )
        flat_indices += pc.list_flatten(matches["languages"]).to_numpy()
        sums += np.bincount(
            flat_indices, pc.list_flatten(matches["gains"]).to_numpy(), len(sums)
        )
        match_counts += np.bincount(word_indices, minlength=len(counts))
        offset += len(features)
    return (
        sums.reshape(-1, num_languages) / np.maximum(match_counts, 1)[:, None],
        match_counts > 0,
    )
