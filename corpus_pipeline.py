"""Training corpus pipeline: language identification, deduplication, decontamination, PII removal and tokenisation.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All but
the last preserve their input columns. The stages share long-lived Python workers, so those that use them configure
the session for small batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matside.llm.corpus import use_small_batches
from matside.llm.decontamination import drop_contaminated
from matside.llm.language import fit_language_identifier, filter_by_language
from matside.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from matside.llm.pieces import encode_documents
from matside.llm.pii import sanitise_texts
from matside.llm.queries import load_piece_model, read_corpus_table
from matside.sources.scratch import scratch_scope
from matside.sources.tables import ensure_min_parallelism


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts that match no known language.

    Null texts and texts without letters are also dropped. Long texts are not truncated, duplicates get the same
    result, other columns pass through, and empty input gives empty output.
    """
    use_small_batches(spark)
    docs = ensure_min_parallelism(docs, "doc_id")
    return filter_by_language(docs, fit_language_identifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each group that shares 80% of its five-word shingles.

    Null and empty texts are kept once per id, and exact duplicate rows are kept once. Long texts are not truncated,
    other columns pass through, and empty input gives empty output.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, even with different numbers, names or units.

    Null and empty texts are kept. Long texts are not truncated, duplicates get the same result, other columns pass
    through, and empty input gives empty output.
    """
    use_small_batches(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove PII and the terms that reveal it from each text, and recompute ``n_chars`` if present.

    All rows are kept, and null and empty texts are unchanged. Long texts are not truncated, duplicates get the same
    result, other columns pass through, and empty input gives empty output.
    """
    sanitised_df = sanitise_texts(docs)
    if "n_chars" not in docs.columns:
        return sanitised_df
    return sanitised_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document, returning its ``doc_id``, its best piece id sequence and three alternatives.

    Null texts give nulls and empty texts give no ids. Long texts are not truncated, duplicates are kept, other columns
    are dropped, and empty input gives empty output.
    """
    use_small_batches(spark)
    return encode_documents(docs, load_piece_model(), n_best=4)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", sanitise),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark) as materialize_result:
            docs = materialize_result(stage(spark, docs, sf_dir), name)
    return docs
