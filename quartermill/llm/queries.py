"""Queries that run each operator on its full input table in a data folder, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.llm import (
    chat,
    language,
    mixing,
    permutation_index,
    pii,
    quality,
    sentence_pieces,
    token_counts,
)
from quartermill.llm.minhash import Similarity
from quartermill.llm.near_duplicates import near_duplicate_groups
from quartermill.llm.piece_model import PieceModel, read_piece_model
from quartermill.llm.pii_examples import generate_synthetic_examples
from quartermill.llm.pii_patterns import KINDS
from quartermill.sources.inputs import DataFolder, repartition_small_scan
from quartermill.sources.scratch import materialize

TOKEN_LIMIT = 1024
NEIGHBOURS = 20
QUERY_ID_DIVISOR = 20


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed ``TOKEN_LIMIT``."""
    counts = token_counts.count_tokens(
        _texts(spark, data_dir),
        _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag documents held out from training for evaluation."""
    scored = quality.score_quality(
        _texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page and document, using a text model fitted on all documents.

    Each row has either a ``page_id`` or a ``doc_id``. Documents have no markup, and their source is used as the host. A
    document's own label is not used as a feature, so the result reveals missing or incorrect labels.
    """
    data = DataFolder(spark, data_dir)
    documents = data.read("documents")
    text_docs = documents.select("doc_id", F.col("source").alias("url"), "text")
    corpus = (
        data.read("pages")
        .select("page_id", "url", "html")
        .unionByName(text_docs, allowMissingColumns=True)
    )
    keyed = corpus.withColumn("ids", F.struct("page_id", "doc_id"))
    predictions = language.identify_languages(
        keyed, language.fit_language_model(documents), "ids", text_col="text"
    )
    return predictions.select("ids.*", *predictions.columns[1:])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the production mix, including repeated copies."""
    documents = DataFolder(spark, data_dir).read("documents")
    sizes = materialize(
        documents.select("doc_id", "source", mixing.word_count().alias("size")),
        "word-counts",
    )
    num_words = (F.col("copies") * F.col("size")).alias("taken")
    return build_production_mix(sizes, F.col("size")).select(
        "doc_id", "size", "source_size", "target", num_words, "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the inner-product nearest neighbours of each vector whose id is a multiple of 20."""
    vectors = DataFolder(spark, data_dir).read("embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_DIVISOR == 0)
    return permutation_index.search(
        permutation_index.build_index(vectors), queries, NEIGHBOURS
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the regex matches, plus all spans as ``kind:start:end``."""
    detections = pii.find_personal_data(
        _texts(spark, data_dir), personal_data_model(spark, data_dir)
    )

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_matches, KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on three-word shingles."""
    return near_duplicate_groups(
        _texts(spark, data_dir), Similarity(shingle_words=3, percent=85)
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text from each participant's perspective."""
    return chat.render_per_participant(
        DataFolder(spark, data_dir).read("conversations")
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to the original text."""
    encoded = sentence_pieces.encode_and_verify(
        _texts(spark, data_dir), load_piece_model(tokenizer_dir)
    )
    return encoded.select("doc_id", "n_pieces", "piece_ids", "round_trip")


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the two thirds of the folder's labels that are not held out."""
    data = DataFolder(spark, data_dir)
    return quality.fit_quality_model(
        data.read("documents"), data.read("labels").filter(~_is_held_out())
    )


def personal_data_model(spark: SparkSession, data_dir: str) -> pii.SpanModel:
    """Train the PII tagger on synthetic spans injected into excerpts of the folder's documents."""
    return pii.fit_span_model(
        generate_synthetic_examples(DataFolder(spark, data_dir).read("documents"))
    )


def build_production_mix(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Mix sources with round-robin weights 3, 1 and 2, targeting 150% of the corpus with at most two copies of each."""
    return mixing.mix_sources(
        docs,
        mixing.round_robin_weights([3, 1, 2]),
        total_share=1.5,
        max_copies=2,
        size=size,
    )


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return read_piece_model(
        _resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        DataFolder(spark, data_dir).read("documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    if folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR"):
        return os.path.join(folder, name)
    raise ValueError(
        f"pass tokenizer_dir, or set TOKENIZER_DIR, to name the folder that holds {name}"
    )
