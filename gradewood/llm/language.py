"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewood.llm.columns import text_or_empty, with_struct_fields
from gradewood.llm.words import lengths_to_offsets, iter_text_slices

UNDETERMINED = "und"

LONGEST_NGRAM = 4
BUCKET_BITS = 18
BUCKETS = 2**BUCKET_BITS

# Each language takes 1 MiB of the matrix, so this bounds the collect and broadcast size.
MAX_LANGUAGES = 256

_LANGUAGES_HELD_IN_A_TASK = 32
_BLOCK_CHARACTERS = 2**17


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted naive Bayes language classifier.

    Attributes:
        log_priors: log prior probability of each language.
        log_likelihoods: language-by-bucket matrix, with a final column of zeros for padding.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, smoothing: float = 0.1) -> "LanguageIdentifier":
        """Fit the classifier by counting the n-grams of each full text by ``lang`` in one pass.

        Rows with a null language or no letters in the text are ignored, and duplicate rows are all
        counted. If no rows remain, the model has no languages.

        Raises:
            ValueError: if there are more than ``MAX_LANGUAGES`` languages.
        """
        labelled = docs.filter(F.col("lang").isNotNull())
        if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"At most {MAX_LANGUAGES} languages can be learned.")
        totals = (
            labelled.select("lang", F.make_valid_utf8(text_or_empty()).alias("text"))
            .mapInArrow(_count_ngrams, "lang string, bucket bigint, uses bigint")
            .groupBy("lang", "bucket")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        languages = sorted(totals["lang"].unique().to_pylist())
        lang_idx = pc.index_in(
            totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts = np.zeros((len(languages), BUCKETS + 1), np.float32)
        counts[lang_idx, totals["bucket"].to_numpy()] = totals["uses"].to_numpy()
        n_docs = counts[:, BUCKETS]
        ngram_counts = counts[:, :BUCKETS] + smoothing
        matrix = np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True))
        return cls(
            languages, np.log(n_docs / n_docs.sum()), np.pad(matrix, [(0, 0), (0, 1)])
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the full ``text``, and its ``score``.

        The score is the posterior probability, and ties go to the first language in sorted order.
        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the
        model has no languages. Existing columns with these two names are overwritten; all others
        pass through unread. Preserves all rows and requires no shuffle.
        """
        labels = [*self.languages, UNDETERMINED]
        log_priors = self.log_priors
        matrix = docs.sparkSession.sparkContext.broadcast(self.log_likelihoods)

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            best = np.full(len(texts), len(labels) - 1)
            score = np.zeros(len(texts))
            if len(log_priors):
                joint = log_priors + np.vstack(
                    [
                        _log_likelihoods(texts[part], matrix.value)
                        for part in iter_text_slices(texts)
                    ]
                )
                valid = _has_letter(texts).to_numpy(zero_copy_only=False)
                odds = np.exp(joint - joint.max(axis=1, keepdims=True))
                best[valid], score[valid] = (
                    joint.argmax(axis=1)[valid],
                    1 / odds.sum(axis=1)[valid],
                )
            columns = [pa.array(labels).take(best), pa.array(score)]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return with_struct_fields(
            docs, predict_language(F.make_valid_utf8(text_or_empty()))
        )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _iter_sparse_blocks(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the hashed n-grams of the texts as sparse rows, in bounded-size blocks.

    Each block holds the slice of texts it overlaps, their start offsets within the block, and the
    bucket of the n-gram ending at each position for each n. Padding between texts maps to bucket
    ``BUCKETS``.
    """
    pad_width = LONGEST_NGRAM - 1
    padded = [f"{' ' * pad_width}{text} " for text in pc.utf8_lower(texts).to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    # Treat line feeds, tabs and other control characters as spaces.
    characters = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), 32
    )
    padding = (offsets[:-1, None] + np.arange(pad_width)).ravel()
    for start in range(pad_width, len(characters), _BLOCK_CHARACTERS):
        end = min(start + _BLOCK_CHARACTERS, len(characters))
        hashes = np.zeros(end - start, np.uint32)
        buckets = np.empty((LONGEST_NGRAM, end - start), np.intp)
        for lag in range(LONGEST_NGRAM):
            hashes = (
                hashes ^ (hashes >> 15) ^ characters[start - lag : end - lag]
            ) * 0x9E3779B1
            buckets[lag] = hashes >> (32 - BUCKET_BITS)
        buckets[:, padding[(padding >= start) & (padding < end)] - start] = BUCKETS
        rows = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        )
        yield rows, np.maximum(offsets[rows] - start, 0), buckets


def _log_likelihoods(texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
    """Multiply the texts' sparse n-gram counts by the log-likelihood matrix."""
    sums = np.zeros((len(texts), len(matrix)))
    for rows, starts, buckets in _iter_sparse_blocks(texts):
        for lang_idx, weights in enumerate(matrix):
            position_scores = weights.take(buckets).sum(axis=0)
            sums[rows, lang_idx] += np.add.reduceat(
                position_scores, starts, dtype=np.float64
            )
    return sums


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by language and bucket. Bucket ``BUCKETS`` holds the document count."""
    ngram_counts = defaultdict(lambda: np.zeros(BUCKETS + 1, np.int64))
    doc_counts = Counter()

    def flush() -> Iterator[pa.RecordBatch]:
        while ngram_counts:
            lang, counts = ngram_counts.popitem()
            counts[BUCKETS] = doc_counts.pop(lang)
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(nonzero)),
                    "bucket": nonzero,
                    "uses": counts[nonzero],
                }
            )

    for batch in batches:
        batch = batch.filter(_has_letter(batch["text"]))
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            doc_counts[lang] += len(texts)
            for part in iter_text_slices(texts):
                for _, _, buckets in _iter_sparse_blocks(texts[part]):
                    ngram_counts[lang] += np.bincount(
                        buckets.ravel(), minlength=BUCKETS + 1
                    )
            if len(ngram_counts) >= _LANGUAGES_HELD_IN_A_TASK:
                yield from flush()
    yield from flush()
