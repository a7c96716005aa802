"""Queries that apply each corpus operator to a full table, given a Spark session and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matside.llm import pii
from matside.llm.byte_pairs import load_byte_pairs
from matside.llm.decontamination import find_contamination
from matside.llm.embedding_dedup import LshConfig, find_similar_embedding_groups
from matside.llm.kneser_ney import train_kneser_ney
from matside.llm.language import fit_language_identifier
from matside.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from matside.llm.pieces import PieceModel, encode_documents
from matside.llm.sharding import ShardedCorpus, record_size
from matside.llm.substring_dedup import remove_repeated_passages
from matside.llm.token_counts import count_tokens
from matside.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from matside.sources.scratch import new_scratch_path
from matside.sources.tables import ensure_min_parallelism

# Vocabulary files, located in the directory set by the TOKENIZER_DIR environment variable.
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_PAIR_FILE = "byte_bpe_50k.json"

# URL allow and block rules, as (verdict, host, path prefix).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_path(filename: str) -> str:
    """Return the path of a vocabulary file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at ``path``, defaulting to ``PIECE_MODEL_FILE``."""
    return PieceModel.load(path or vocabulary_path(PIECE_MODEL_FILE))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold`` of a deterministic hash split on ``doc_id``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on 75% of them and marking the rest ``held_out``."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(4, 2)
    prediction = fit_language_identifier(docs.filter(~held_out)).predict(F.col("text"))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors linked by a cosine similarity of at least 0.93, and flag one per cluster to keep."""
    return find_similar_embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), LshConfig(threshold=0.93)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier 20-word window, and hash the remaining words."""
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir), window=20)
    normalised = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalised), 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, the terms that could reveal it, and the sanitised text."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    entities = F.filter("spans", lambda span: span["kind"] != pii.TERM)
    return pii.sanitise(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "row.doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in pii.DETECTORS
        ),
        F.sha2(format_spans(entities), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.col("text").alias("sanitised_text"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by a word-bigram Jaccard similarity of at least 0.8, and flag one per cluster to keep."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=2, threshold=0.8),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the best-matching item."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 16 shards balanced by byte size, and list each shard's records, numbered by ``slot``."""
    corpus = ShardedCorpus(spark, new_scratch_path(spark, "shards"))
    corpus.write(
        read_corpus_table(spark, data_dir, "documents"), shards=16, max_shards=16
    )
    text = F.col("record.text")
    digests = record_size(text).alias("size"), F.crc32(
        F.coalesce(text, F.lit(""))
    ).alias("text_crc32")
    return corpus.read_numbered("record.doc_id", *digests).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four best segmentations of every document, and whether the best one round-trips to the text."""
    return encode_documents(
        _read_documents(spark, data_dir), load_piece_model(), n_best=4
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, training on 80% of them and marking the rest ``held_out``."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(5, 1)
    model = train_kneser_ney(
        docs.filter(~held_out), new_scratch_path(spark, "trigrams"), order=3
    )
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and byte-level BPE tokens in every document, and flag those that exceed 1,024 tokens."""
    return count_tokens(
        _read_documents(spark, data_dir),
        load_byte_pairs(vocabulary_path(BYTE_PAIR_FILE)),
        limit=1_024,
    )
