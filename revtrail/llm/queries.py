"""Queries that run each corpus operator on a full table with production settings and return easily compared results."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    lower,
    regexp_replace,
    sha2,
    size,
    trim,
)

from revtrail.llm.chat import format_conversations, parse_headed_turns, unescape
from revtrail.llm.chunk_reuse import encode_documents
from revtrail.llm.execution import (
    materialize,
    prepare_workers,
    read_table,
    split_batches,
)
from revtrail.llm.hard_negatives import mine_hard_negatives
from revtrail.llm.language import identify_languages, train_language_model
from revtrail.llm.minhash import MinHashConfig, near_duplicate_components
from revtrail.llm.neighbours import nearest_neighbours
from revtrail.llm.packing import pack_documents
from revtrail.llm.quantization import compress_vectors, train_codebooks
from revtrail.llm.simhash import SimHashConfig, simhash_components
from revtrail.llm.spot_signatures import SpotSigsConfig, common_words, match_documents
from revtrail.llm.substrings import remove_repeated_passages
from revtrail.llm.tokens import TOKEN_ID, resolve_tokenizer_path
from revtrail.llm.toxicity import score_toxicity, train_toxicity
from revtrail.llm.urls import ALLOW, BLOCK, UrlRule, classify_pages, build_rule_table
from revtrail.operators.combine import join_group_aggregate
from revtrail.sources.tables import Source, open_tables

PACKING_VOCABULARY = "byte_bpe_50k.json"
ROUND_TRIP_VOCABULARY = "word_bpe_49k.json"

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, count the removed words, and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, source, "documents"))
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding and count the distance computations per query."""
    embeddings = read_table(spark, source, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 100 == 0), with_effort=True
    )


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Train a language classifier with one of four folds held out, then predict the language of every document."""
    docs = read_table(spark, source, "documents").select(
        "doc_id", "text", "lang", _in_fold(2, of=4)
    )
    predictions = identify_languages(
        docs, train_language_model(docs.where(~col("held_out")))
    )
    n_spans = size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", n_spans, "familiarity"
    )


def document_toxicity(spark: SparkSession, source: Source) -> DataFrame:
    """Train a toxicity classifier with one of five folds held out, then score every document."""
    tables = open_tables(spark, source)
    held_out = _in_fold(0, of=5)
    model = train_toxicity(tables["documents"], tables["labels"].where(~held_out))
    scored = score_toxicity(read_table(spark, source, "documents"), model)
    return scored.select(
        "doc_id",
        held_out,
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicate_components(
        read_table(spark, source, "documents"),
        MinHashConfig(shingle_words=3, threshold=0.85),
    )


def fingerprint_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster documents with spot signature similarity of at least 0.8, ignoring boilerplate like menus and tables."""
    docs = read_table(spark, source, "documents")
    return match_documents(docs, SpotSigsConfig(common_words(docs)))


def packed_pieces(
    spark: SparkSession, source: Source, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the pieces with a checksum of their token IDs."""
    tokenizer_path = resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_folder)
    return with_ids_checksum(
        pack_documents(open_tables(spark, source)["documents"], tokenizer_path)
    ).drop("token_ids")


def page_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES`` and the aliases declared in its markup."""
    return classify_pages(
        open_tables(spark, source)["pages"], build_rule_table(spark, URL_RULES)
    )


def token_round_trip(
    spark: SparkSession, source: Source, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode every document, then hash its token IDs and decoded text."""
    tokenizer_path = resolve_tokenizer_path(ROUND_TRIP_VOCABULARY, tokenizer_folder)
    decoded = encode_documents(
        read_table(spark, source, "documents"), tokenizer_path, decode=True
    )
    return decoded.select(
        "doc_id",
        (length("token_ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def hard_negatives(spark: SparkSession, source: Source) -> DataFrame:
    """Mine five hard negatives for each of the top five positives of every hundredth embedding."""
    embeddings = open_tables(spark, source)["embeddings"]
    return mine_hard_negatives(embeddings, embeddings.where(col("vec_id") % 100 == 0))


def simhash_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster documents whose SimHash fingerprints over three-word shingles are within a Hamming distance of two."""
    components = simhash_components(
        read_table(spark, source, "documents"), SimHashConfig(shingle_words=3, radius=2)
    )
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def embedding_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Compress every embedding to four bytes and report the quantization error per embedding and per label."""
    embeddings = read_table(spark, source, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    codebooks = train_codebooks(embeddings)
    encoded = materialize(compress_vectors(embeddings, codebooks).drop("embedding"))
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_group_aggregate(encoded, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.digest).alias("codebooks_sha256"),
    )


def with_ids_checksum(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token IDs so that readers can verify them."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss spans parsed back from the formatted text.

    SHA-256 is sequential, so a single task streams all parts of a conversation, processing one part at a time.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    arrow_schema = prepare_workers(turns.sparkSession, schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in split_batches(batches) for part in batch.to_pylist())
        digests = (
            _digest_conversation(conv_id, group)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sorted_parts = (
        format_conversations(turns)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return sorted_parts.mapInArrow(digest_partition, schema)


def _digest_conversation(
    conv_id: int | None, parts: Iterator[dict]
) -> dict[str, object]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        parsed_turns = parse_headed_turns(part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in parsed_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        counts["n_turns"] += len(parsed_turns)
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(part["text"])
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")
