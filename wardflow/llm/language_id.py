"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters are stored bit-sliced: a slot holds one
bit per language, so ANDing an n-gram's slots gives the bitmask of all languages that contain it.
A language's score for a text is its n-gram hit rate, corrected for the filter's false positive
rate. The language with the highest score is predicted.

In a large corpus, documents often quote other languages. An n-gram is therefore added to a
language's filter only if its frequency there is close to its maximum frequency in any language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit

from wardflow.llm.arrays import (
    Batches,
    lengths_to_offsets,
    partial_sum_by_key,
    ranges,
    mix64,
    segment_ids,
    segment_sums,
)
from wardflow.llm.corpus import sanitized_text
from wardflow.llm.text import (
    Tokens,
    iter_chunk_slices,
    iter_text_chunks,
    get_utf8_buffers,
)
from wardflow.storage.scratch import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 5
_NUM_HASHES = 3
# Cap the total filter size, since the filters are collected to the driver and sent to every task.
_MAX_FILTER_BYTES = 256 << 20


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. ``masks`` has one row per slot; bit ``i`` is ``languages[i]``."""

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self) -> Column:
        """Return a struct column of the predicted ``lang`` and ``score``, based only on ``text``.

        The score, from 0 to 1, is the fraction of the text's n-grams found in the language. Ties
        are broken by language name in code point order. Null texts and texts without letters get
        ``und`` with score 0, as do all texts if the model has no languages.
        Long texts are not truncated, and duplicate rows get the same prediction.
        """

        @arrow_udf("lang string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._identify(texts[chunk]) for chunk in iter_chunk_slices(texts)]
            )

        return identify_language(sanitized_text())

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        scores = np.where(has_letter[:, None], self._shares(texts), -np.inf)
        scores = np.column_stack([np.full(len(texts), -np.inf), scores])
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=1).clip(0, 1)], ["lang", "score"]
        )

    def _shares(self, texts: pa.Array) -> np.ndarray:
        words = Tokens.words(texts)
        # One column per distinct word: hits per language, with the n-gram count in the last row.
        word_stats = np.zeros(
            (len(self.languages) + 1, len(words.vocabulary)), np.int32
        )
        for hashes, counts in _hash_ngrams(words.vocabulary):
            masks = self._languages_with(hashes)
            offsets = lengths_to_offsets(counts)
            for lang_idx in range(len(self.languages)):
                word_stats[lang_idx] += segment_sums(
                    masks[:, lang_idx // 8] >> (lang_idx % 8) & 1, offsets
                )
            word_stats[-1] += counts
        sums = np.column_stack(
            [segment_sums(row.take(words.codes), words.offsets) for row in word_stats]
        )
        hit_rates = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
        fp_rates = self.false_positive_rates
        return (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)

    def _languages_with(self, hashes: np.ndarray) -> np.ndarray:
        slots = _hash_to_slots(hashes, len(self.masks))
        return np.bitwise_and.reduce([self.masks.take(slot, axis=0) for slot in slots])


def train_language_filters(
    docs: DataFrame,
    slot_bits: int = 23,
    min_relative_rate: float = 0.25,
    min_rate: float = 2e-7,
) -> LanguageFilters:
    """Train filters on the ``text`` of all rows with a non-null ``lang``, including duplicates.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    ``min_rate`` and at least ``min_relative_rate`` times its maximum across languages. Each filter
    has ``2 ** slot_bits`` bits. Languages whose texts contain no letters are skipped.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    counts_df = materialize(
        labelled_df.mapInArrow(_count_ngrams, "lang string, ngram long, count long")
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    max_languages = 8 * _MAX_FILTER_BYTES >> slot_bits
    totals = sorted(
        counts_df.groupBy("lang").sum("count").limit(max_languages + 1).collect()
    )
    if len(totals) > max_languages:
        raise ValueError(
            f"filters of {slot_bits} slot bits allow {max_languages} languages at most"
        )
    masks = np.zeros((1 << slot_bits, (len(totals) + 7) // 8), np.uint8)
    if not totals:
        return LanguageFilters([], masks, np.empty(0))

    languages, ngram_totals = map(list, zip(*totals))
    max_rate = F.max("rate").over(Window.partitionBy("ngram"))
    frequent_ngrams_df = (
        counts_df.withColumn("number", array_position(lit(languages), col("lang")) - 1)
        .withColumn("rate", col("count") / lit(ngram_totals)[col("number")])
        .where(col("rate") >= min_rate)
        .withColumn("threshold", max_rate * min_relative_rate)
        .where(col("rate") >= col("threshold"))
    )
    # At most 1 / min_rate n-grams remain per language.
    filters_df = _build_bloom_filters(
        frequent_ngrams_df.select("number", "ngram"), len(masks)
    )

    fill_ratios = np.zeros(len(languages))
    for lang_idx, packed in filters_df.collect():
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        masks[:, lang_idx // 8] |= bits << (lang_idx % 8)
        fill_ratios[lang_idx] = bits.mean()
    return LanguageFilters(languages, masks, fill_ratios**_NUM_HASHES)


def _hash_to_slots(hashes: np.ndarray, num_slots: int) -> list[np.ndarray]:
    """Map hashes to filter slots using double hashing. ``num_slots`` must be a power of two."""
    low, high = hashes & 0xFFFFFFFF, hashes >> 32 | 1
    return [(low + probe * high) & (num_slots - 1) for probe in range(_NUM_HASHES)]


def _build_bloom_filters(ngrams_df: DataFrame, num_slots: int) -> DataFrame:
    """Build one Bloom filter per language index (``number``), stored as packed ``bits``."""

    def build_filter(group: pa.Table) -> pa.Table:
        bits = np.zeros(num_slots, bool)
        for slots in _hash_to_slots(group["ngram"].to_numpy(), num_slots):
            bits[slots] = True
        packed = np.packbits(bits).tobytes()
        return pa.table({"number": group["number"][:1], "bits": [packed]})

    return ngrams_df.groupBy("number").applyInArrow(
        build_filter, "number long, bits binary"
    )


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and per-word n-gram counts for each n-gram length.

    Words are lowercased and padded with spaces, and each run of non-letters becomes one space.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words), r"[^\p{L}\p{M}]+", " "
    )
    normalized = pc.ascii_trim_whitespace(normalized).cast(pa.string())
    padded = pc.binary_join_element_wise(" ", normalized, " ", "")
    lengths = pc.utf8_length(padded).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    code_points = np.frombuffer(
        get_utf8_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )

    hashes = mix64(code_points.astype(np.uint64))
    yield hashes.take(ranges(starts + 1, lengths - 2)).view(np.int64), lengths - 2
    for n in range(2, _MAX_NGRAM_LENGTH + 1):
        hashes = mix64(hashes[:-1] + code_points[n - 1 :])
        counts = np.where(lengths > 2, np.maximum(lengths - n + 1, 0), 0)
        yield hashes.take(ranges(starts, counts)).view(np.int64), counts


def _count_ngrams(batches: Batches) -> Batches:
    """Count n-grams per language, pre-aggregating words so each is expanded about once per task."""
    word_counts = partial_sum_by_key(
        map(_word_counts, iter_text_chunks(batches)), ["lang", "word"]
    )
    ngram_counts = (table for batch in word_counts for table in _ngram_counts(batch))
    return partial_sum_by_key(ngram_counts, ["lang", "ngram"])


def _word_counts(piece: pa.RecordBatch) -> pa.Table:
    words = Tokens.words(piece["text"])
    languages = piece["lang"].dictionary_encode()
    lang_indices = np.repeat(
        languages.indices.to_numpy().astype(np.int64), words.lengths
    )
    packed_keys, counts = np.unique(
        lang_indices << 32 | words.codes, return_counts=True
    )
    return pa.table(
        {
            "lang": languages.dictionary.take(packed_keys >> 32),
            "word": words.vocabulary.take(packed_keys & 0xFFFFFFFF),
            "count": counts,
        }
    )


def _ngram_counts(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    for hashes, counts in _hash_ngrams(batch["word"]):
        word_ids = segment_ids(counts)
        yield pa.table(
            {
                "lang": batch["lang"].take(word_ids),
                "ngram": hashes,
                "count": batch["count"].take(word_ids),
            }
        )
