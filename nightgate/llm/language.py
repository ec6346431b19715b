"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random +/-1 vector derived from its code point, so any script works without a stored
alphabet. A trigram's vector binds its three letters: the elementwise product of their vectors, each rotated by
its position. A text's profile bundles (sums) its trigram vectors, and a language's prototype bundles the
profiles of its texts. The predicted language is that of the nearest prototype by cosine similarity.

Texts are lower-cased, and each run of non-letters is collapsed to one space. Trigrams are weighted by the
square root of their count, so that a heavily repeated word doesn't dominate the profile.

Cosine similarity alone can't distinguish a short text in a known language from a long text in another language with
the same alphabet. A text with n distinct trigrams has an expected cosine of about sqrt(n / (n + breadth)) with its own
language, so a breadth parameter is also fitted per language. A text's fit is the ratio of observed to expected cosine.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, isnotnull

from nightgate.llm.arrays import splitmix64_hash, iter_text_slices
from nightgate.llm.characters import CharacterLookupTable, to_code_points
from nightgate.llm.frames import (
    unique_column_name,
    repartition_small_input,
    sanitized_text,
)
from nightgate.llm.saved import save_model_fields, load_model_fields
from nightgate.llm.vectors import sum_vectors_by_key
from nightgate.session import ship_library

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000
# Unrelated profiles have cosines of about 1 / sqrt(DIMENSIONS). This threshold is over four times that.
MIN_SCORE = 0.1
# Texts in the prototype's language have a fit of about 1. For other languages it is about the two prototypes' cosine.
MIN_FIT = 0.4

# The lower bound guards against overfitting: a prototype trained on only a few texts trivially resembles them.
_BREADTH_GRID = np.geomspace(100, 1e8, 200)
# Sampling noise can lower the cosine of a text with n distinct trigrams by this value divided by sqrt(n).
_SCATTER = 0.5
_SIZE_BUCKETS = 2 ** (np.arange(128) / 4)
_NGRAM_SIZE = 3
_LETTER_BITS = 21
_SLICE_BYTES = 128 << 10
_TEXT_BATCH_SIZE = 256
_NGRAM_BATCH_SIZE = 1024
_SPACE = 0

_is_letter = CharacterLookupTable(str.isalpha)
_folded = CharacterLookupTable(
    lambda char: (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
    )
)


@dataclass(frozen=True)
class Prototypes:
    """A trained language identifier: languages in alphabetical order, each with a unit vector and a breadth."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    breadths: np.ndarray | float = _BREADTH_GRID[0]

    @classmethod
    def learn(cls, docs: DataFrame, dimensions: int = DIMENSIONS) -> Prototypes:
        """Train one prototype per `lang` on the full `text` of `docs`, weighting all rows equally, duplicates included.

        Rows with a null language or no letters are ignored. `dimensions` must be a multiple of 64.
        """
        ship_library(docs.sparkSession)
        labelled = docs.filter(isnotnull("lang")).select(
            col("lang").cast("string"), sanitized_text().alias("text")
        )
        if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(
                f"The column lang has over {MAX_LANGUAGES} values, which cannot all be languages."
            )

        def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = defaultdict(lambda: np.zeros(dimensions + len(_SIZE_BUCKETS)))
            for batch in batches:
                labels = batch["lang"].to_numpy(zero_copy_only=False)
                for trigrams, weights in _iter_trigram_weights(batch["text"]):
                    languages, label_indices = np.unique(
                        labels[: len(weights)], return_inverse=True
                    )
                    label_mask = label_indices == np.arange(len(languages))[:, None]
                    profiles = _bundle_trigram_vectors(
                        trigrams, label_mask @ weights, dimensions
                    )
                    size_counts = label_mask @ _one_hot_size_buckets(weights)
                    for language, partial_sum in zip(
                        languages, np.hstack([profiles, size_counts])
                    ):
                        sums[language] += partial_sum
                    labels = labels[len(weights) :]
            if sums:
                yield pa.record_batch({"key": list(sums), "sum": list(sums.values())})

        totals = sum_vectors_by_key(
            repartition_small_input(labelled).mapInArrow(
                sum_profiles, "key string, sum array<double>"
            )
        )
        nonzero_totals = {
            language: total
            for language, total in totals.items()
            if total[:dimensions].any()
        }
        stacked = np.array(list(nonzero_totals.values())).reshape(
            -1, dimensions + len(_SIZE_BUCKETS)
        )
        profile_sums, texts_by_size = np.hsplit(stacked, [dimensions])
        norms = np.linalg.norm(profile_sums, axis=1)
        # Each profile's norm is about sqrt(dimensions), so the norm of their sum gives the total of their cosines with it.
        breadths = np.array(
            list(map(_fit_breadth, texts_by_size, norms / np.sqrt(dimensions)))
        )
        return cls(tuple(nonzero_totals), profile_sums / norms[:, None], breadths)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Prototypes:
        fields = load_model_fields(spark, path)
        return cls(
            tuple(fields["languages"]),
            np.array(fields["vectors"]),
            np.array(fields["breadths"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the prototypes to the new directory `path`, for use on unlabelled corpora."""
        save_model_fields(spark, path, vars(self))

    def nearest(self, texts: pa.Array, min_fit: float = 0.0) -> pa.Array:
        """Return each text's nearest language as `lang_pred` and its cosine similarity, clipped to [0, 1], as `score`.

        A text whose fit with that language is below `min_fit` is labelled `und`; shorter texts get a wider tolerance.
        """
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        offset = 0
        for trigrams, weights in _iter_trigram_weights(texts) if self.languages else ():
            valid_rows = np.flatnonzero(weights.any(axis=1))
            profiles = _bundle_trigram_vectors(
                trigrams, weights[valid_rows], self.vectors.shape[1]
            )
            cosines = (
                profiles
                @ self.vectors.T
                / np.linalg.norm(profiles, axis=1, keepdims=True)
            )
            best_indices = cosines.argmax(axis=1)
            best_scores = cosines.max(axis=1).clip(0, 1)
            num_trigrams = np.count_nonzero(weights[valid_rows], axis=1)
            expected = _expected_cosine(
                num_trigrams,
                np.broadcast_to(self.breadths, len(self.languages))[best_indices],
            )
            meets_min_fit = (
                best_scores + _SCATTER / np.sqrt(num_trigrams) >= min_fit * expected
            )
            predictions[offset + valid_rows[meets_min_fit]] = np.array(
                self.languages, object
            )[best_indices[meets_min_fit]]
            scores[offset + valid_rows] = best_scores
            offset += len(weights)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add `lang_pred` and `score` to each row of `docs`, based only on its full `text`.

    A text that is null or has no letters gets `und` and a score of 0, as do all texts if `prototypes` is empty.
    Ties are broken alphabetically. Existing `lang_pred` and `score` columns are overwritten.
    """
    prediction_col = unique_column_name(docs, "found")
    output_cols = {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    return (
        _with_nearest_language(docs, prototypes, prediction_col)
        .withColumns(output_cols)
        .drop(prediction_col)
    )


def filter_by_language(
    docs: DataFrame,
    prototypes: Prototypes,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Filter `docs` to rows that meet `min_score` and `min_fit` in a known language, limited to `languages` if given.

    Texts that are null or have no letters are always dropped. If `prototypes` is empty, all other rows are kept.
    """
    if not prototypes.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    prediction_col = unique_column_name(docs, "found")
    allowed_languages = set(
        prototypes.languages if languages is None else languages
    ) - {UNDETERMINED}
    is_kept = col(prediction_col)["lang_pred"].isin(sorted(allowed_languages)) & (
        col(prediction_col)["score"] >= min_score
    )
    return (
        _with_nearest_language(docs, prototypes, prediction_col, min_fit)
        .filter(is_kept)
        .drop(prediction_col)
    )


def _with_nearest_language(
    docs: DataFrame, prototypes: Prototypes, output_col: str, min_fit: float = 0.0
) -> DataFrame:
    ship_library(docs.sparkSession)

    @arrow_udf("lang_pred string, score double")
    def nearest_language(texts: pa.Array) -> pa.Array:
        return prototypes.nearest(texts, min_fit)

    # Mark the UDF nondeterministic so that predicate pushdown doesn't duplicate this expensive call.
    return repartition_small_input(docs).withColumn(
        output_col, nearest_language.asNondeterministic()(sanitized_text())
    )


def _expected_cosine(distinct_trigrams: np.ndarray, breadth: np.ndarray) -> np.ndarray:
    return np.sqrt(distinct_trigrams / (distinct_trigrams + breadth))


def _one_hot_size_buckets(weights: np.ndarray) -> np.ndarray:
    """One-hot encode each text's bucketed count of distinct trigrams. A text with no trigrams gets all zeros."""
    buckets = (
        np.searchsorted(_SIZE_BUCKETS, np.count_nonzero(weights, axis=1), side="right")
        - 1
    )
    return (buckets[:, None] == np.arange(len(_SIZE_BUCKETS))).astype(np.float64)


def _fit_breadth(texts_by_size: np.ndarray, cosine_sum: float) -> float:
    """Grid-search for the breadth whose expected cosine sum over a language's texts is closest to `cosine_sum`."""
    expected_sums = (
        _expected_cosine(_SIZE_BUCKETS, _BREADTH_GRID[:, None]) @ texts_by_size
    )
    return _BREADTH_GRID[np.abs(expected_sums - cosine_sum).argmin()]


def _iter_trigram_weights(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's distinct trigrams and a weight matrix with one L2-normalised or all-zero row per text."""
    for text_slice in iter_text_slices(texts, _SLICE_BYTES):
        for start in range(0, len(text_slice), _TEXT_BATCH_SIZE):
            trigrams, counts = _count_trigrams(
                text_slice[start : start + _TEXT_BATCH_SIZE]
            )
            yield trigrams, np.sqrt(
                counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            )


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points, offsets = to_code_points(texts)
    letters = np.insert(_folded(code_points), offsets, _SPACE)
    boundaries = offsets + np.arange(len(offsets))
    keep_mask = np.ones(len(letters), bool)
    keep_mask[1:] = (letters[1:] != _SPACE) | (letters[:-1] != _SPACE)
    boundaries -= np.searchsorted(np.flatnonzero(~keep_mask), boundaries, side="right")
    letters = np.concatenate([letters[keep_mask], [_SPACE]], dtype=np.int64)

    # Texts are now delimited by single spaces. Drop each text's last trigram, which would cross into the next text.
    packed = (
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    )
    sizes = np.diff(boundaries)
    encoded = pa.array(
        np.delete(packed, boundaries[1:][sizes > 0] - 1)
    ).dictionary_encode()
    trigrams = encoded.dictionary.to_numpy()
    flat_indices = (
        np.repeat(np.arange(len(texts)) * len(trigrams), np.maximum(sizes - 1, 0))
        + encoded.indices.to_numpy()
    )
    counts = (
        np.bincount(flat_indices, minlength=len(texts) * len(trigrams))
        .reshape(len(texts), -1)
        .astype(np.float32)
    )
    has_letter = counts @ _is_letter(_letter_at(trigrams, 1)).astype(np.float32) > 0
    return trigrams, counts * has_letter[:, None]


def _letter_at(trigrams: np.ndarray, position: int) -> np.ndarray:
    return trigrams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1


def _bundle_trigram_vectors(
    trigrams: np.ndarray, weights: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of the trigram vectors for each row of `weights`.

    Vectors are bit-packed, with a set bit representing -1, so binding is an XOR. Each rotation step is 64 bits.
    """
    num_words = dimensions // 64
    negative_weights = np.zeros((len(weights), dimensions), np.float32)
    for start in range(0, len(trigrams), _NGRAM_BATCH_SIZE):
        batch = slice(start, start + _NGRAM_BATCH_SIZE)
        trigram_bits = np.zeros((len(trigrams[batch]), num_words), np.uint64)
        for position in range(_NGRAM_SIZE):
            alphabet, letter_indices = np.unique(
                _letter_at(trigrams[batch], position), return_inverse=True
            )
            trigram_bits ^= np.roll(
                letter_vectors(alphabet, num_words), position, axis=1
            )[letter_indices]
        negative_weights += weights[:, batch] @ np.unpackbits(
            trigram_bits.view(np.uint8), axis=1
        ).astype(np.float32)
    return weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2 * negative_weights


def letter_vectors(letters: np.ndarray, num_words: int) -> np.ndarray:
    """Return a pseudorandom bit vector for each code point in `letters`, packed into `num_words` 64-bit integers."""
    return splitmix64_hash(
        splitmix64_hash(
            (letters[:, None] * num_words + np.arange(1, num_words + 1)).astype(
                np.uint64
            )
        )
    )
