"""Build packed training sequences from raw documents: filter by language and toxicity, deduplicate, and pack.

Each stage takes the Spark session, the previous stage's output and the table directory. Every stage except the last
preserves its input columns, regardless of their names. Text is never truncated, and empty input produces empty
output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from revtrail.llm.execution import materialize
from revtrail.llm.language import filter_by_language_confidence, train_language_model
from revtrail.llm.minhash import drop_near_duplicates
from revtrail.llm.packing import pack_documents
from revtrail.llm.queries import PACKING_VOCABULARY, with_ids_checksum
from revtrail.llm.substrings import remove_repeated_passages
from revtrail.llm.tokens import resolve_tokenizer_path
from revtrail.llm.toxicity import drop_toxic, train_toxicity
from revtrail.operators.combine import repartition_if_few_splits
from revtrail.sources.tables import open_tables
from revtrail.sources.workspace import (
    list_names,
    new_staging_path,
    resolve_output_folder,
    temporary_staging,
)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the corpus's ``lang`` column.

    Rows with null or empty text are dropped. A row's own ``doc_id`` and ``lang`` are not used to classify it, so they
    may be null, and duplicate rows get the same result. Texts of only a few words are filtered leniently.
    """
    docs = repartition_if_few_splits(docs)
    return filter_by_language_confidence(docs, train_language_model(docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a neural network trained on the documents listed in ``labels``.

    A score of exactly 0.5 counts as toxic. Rows with null or empty text are kept, and null labels are ignored in
    training. Rows with a null ``doc_id`` are scored normally, and duplicate rows get the same result.
    """
    return drop_toxic(
        repartition_if_few_splits(docs),
        train_toxicity(docs, open_tables(spark, sf_dir)["labels"]),
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles are at least 80% similar.

    Each cluster keeps the document with the smallest ``doc_id``, and duplicate rows collapse to one. Rows with a null
    ``doc_id`` or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(repartition_if_few_splits(docs))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, dropping documents that lose all their words.

    Earlier means a smaller ``doc_id``, so rows with the same ID are not deduplicated against each other, and rows with
    a null ID are excluded from matching. Null or empty text passes through unchanged.
    """
    metadata = struct("*").withField("text", lit(""))
    cleaned_df = remove_repeated_passages(
        repartition_if_few_splits(docs).select("doc_id", "text", metadata.alias("row"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(col("n_removed") > 0, length("text")).otherwise(row["n_chars"]),
        )
    all_words_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    return cleaned_df.where(~all_words_removed).select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into cost-balanced sequences of 2,048 tokens.

    Every row is packed, including duplicates and rows with a null ``doc_id``. Null or empty text yields only the EOS
    token. Documents of equal length are packed in ID order.
    """
    return with_ids_checksum(
        pack_documents(docs, resolve_tokenizer_path(PACKING_VOCABULARY))
    )


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("minhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's result as Parquet for the next stage to read.

    By default, results go to the shared staging directory and each is deleted once the next is written. If ``output``
    is set, they are kept there under their stage names, and an interrupted run resumes after the last completed stage.
    A different input therefore requires a different ``output``.
    """

    def run_stages(stages: list[tuple[str, Callable]]) -> DataFrame:
        if not stages:
            return open_tables(spark, sf_dir)["documents"]
        *upstream_stages, (name, stage) = stages
        path = (
            resolve_output_folder(spark, output, name)
            if output
            else new_staging_path(spark)
        )
        if "_SUCCESS" in list_names(spark, path):
            return spark.read.parquet(path)
        with temporary_staging(spark):
            return materialize(stage(spark, run_stages(upstream_stages), sf_dir), path)

    return run_stages(STAGES)
