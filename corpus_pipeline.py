"""Five-stage pipeline from raw documents to a training mix, persisting each stage's output.

Each stage takes a session, the previous stage's output and the input table directory. All but the
last return only the columns of ``documents``. Every column is nullable, exact duplicate rows are
kept or dropped together, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewood.llm.columns import WORD_PATTERN
from gradewood.llm.contamination import flag_contamination
from gradewood.llm.language import UNDETERMINED, LanguageIdentifier
from gradewood.llm.line_runs import LineFrequencyIndex
from gradewood.llm.near_duplicates import group_near_duplicates
from gradewood.llm.queries import standard_mix
from gradewood.llm.scratch import write_table
from gradewood.llm.tables import read_corpus
from gradewood.sources.folders import make_unique_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

MIN_LANGUAGE_SCORE = 0.65


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a confident language prediction and set ``lang`` to that language.

    The classifier is trained on documents with a language label; without any, the result is empty.
    Documents whose text is null or contains no letters are dropped.
    """
    predictions_df = LanguageIdentifier.fit(docs).predict(docs)
    # Filter with a generator to prevent predicate pushdown, which would rerun the classifier.
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    language = F.explode(F.when(is_confident, F.array("lang_pred")))
    return predictions_df.withColumn("lang", language).select(DOCUMENT_COLUMNS)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines found in three or more documents, then drop documents with no words."""
    cleaned_df = LineFrequencyIndex(spark, make_unique_path(spark, "line-runs")).add(
        docs
    )
    cleaned_df = cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))
    return cleaned_df.filter(F.col("text").rlike(WORD_PATTERN)).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts sharing 80% of their five-word shingles, keeping each group's lowest id."""
    return group_near_duplicates(docs).filter("kept").select(DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table."""
    flagged_df = flag_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    return flagged_df.filter("NOT contaminated").select(DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mix: one row per document and epoch, with its token allocation."""
    return standard_mix(docs.select(DOCUMENT_COLUMNS))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared directory as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    output_dir = make_unique_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
