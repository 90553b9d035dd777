"""Corpus queries that run each operator with its production settings on a full input table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewood.llm.chat import build_speaker_examples
from gradewood.llm.columns import text_or_empty
from gradewood.llm.contamination import flag_contamination
from gradewood.llm.digest_index import DigestIndex
from gradewood.llm.katz import KatzModel
from gradewood.llm.language import LanguageIdentifier
from gradewood.llm.line_runs import LineFrequencyIndex
from gradewood.llm.main_text import BlockLabeller
from gradewood.llm.mixing import MixLevel, MixConfig, mix_sources
from gradewood.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from gradewood.llm.repeated_spans import remove_repeated_spans
from gradewood.llm.tables import read_corpus
from gradewood.sources.folders import make_unique_path

CHAT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Sources for each curated domain. All other sources default to the web domain.
DOMAIN_SOURCES = {
    "wiki": [f"src{number}" for number in range(10, 15)],
    "books": [f"src{number}" for number in range(15, 20)],
}

# The mix matches the corpus size. Sources are weighted equally within each domain and language.
STANDARD_RECIPE = MixConfig(
    [
        MixLevel("domain", {"web": 0.5, "wiki": 0.3, "books": 0.2}),
        MixLevel("lang", {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}, default=0.05),
        MixLevel("source"),
    ],
    max_epochs=3,
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans and return each document's word counts and cleaned text hash."""
    deduped = remove_repeated_spans(
        read_corpus(spark, data_dir, "documents"), window=35
    )
    # The pattern skips single spaces, which account for nearly all whitespace.
    normalized = F.trim(F.regexp_replace(text_or_empty(), r"\s{2,}|[\x09-\x0D]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model fit on 6/7 of the corpus."""
    docs = read_corpus(spark, data_dir, "documents")
    model = KatzModel.fit(
        docs.filter(~_is_held_out(7)), make_unique_path(spark, "katz-model"), order=3
    )
    return model.score(docs).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.counts.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page, removing boilerplate."""
    pages = read_corpus(spark, data_dir, "pages")
    articles = BlockLabeller.fit_unlabelled(pages).extract(pages)
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over five-word shingles."""
    groups = group_near_duplicates(
        read_corpus(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def chat_formatting(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each conversation and build loss masks, producing one example per participant."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {CHAT_VOCABULARY}."
        )
    turns = read_corpus(spark, data_dir, "conversations")
    return build_speaker_examples(turns, os.path.join(tokenizer_dir, CHAT_VOCABULARY))


def exact_dedup(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace.

    Pass the ``index_dir`` of previous runs to also deduplicate against their documents.
    """
    index = DigestIndex(spark, index_dir or make_unique_path(spark, "digest-index"))
    return index.add(read_corpus(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark 13-gram, allowing up to two changed words."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "overlap_words", "item_ids")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fit on 3/4 of the corpus."""
    docs = read_corpus(spark, data_dir, "documents")
    predictions = LanguageIdentifier.fit(docs.filter(~_is_held_out(4))).predict(docs)
    return predictions.select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents and epochs sampled for the standard mix."""
    mixed = standard_mix(read_corpus(spark, data_dir, "documents"))
    level_cols = [level.column for level in STANDARD_RECIPE.levels]
    return mixed.select("doc_id", *level_cols, "epoch", "draw", "n_tokens", "n_taken")


def line_dedup(
    spark: SparkSession, data_dir: str, runs_dir: str | None = None, batch: int = 0
) -> DataFrame:
    """Deduplicate long lines that appear in three or more documents.

    Returns each document's line counts and cleaned text hash. Pass the ``runs_dir`` of previous
    runs to process the table incrementally as the next ``batch``.
    """
    index = LineFrequencyIndex(
        spark,
        runs_dir or make_unique_path(spark, "line-runs"),
        min_length=20,
        min_docs=3,
    )
    cleaned = index.add(read_corpus(spark, data_dir, "documents"), batch)
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Derive each document's ``domain`` from its source and mix using ``STANDARD_RECIPE``."""
    domain_cases = [
        F.when(F.col("source").isin(sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    ]
    domain = F.coalesce(*domain_cases, F.lit("web"))
    return mix_sources(docs.withColumn("domain", domain), STANDARD_RECIPE)


def _is_held_out(folds: int) -> Column:
    """Return a predicate that selects one fold by ``doc_id`` hash. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
