"""Pipeline from raw documents to training token ids: filter by quality, deduplicate, mask PII, mix and encode.

Every stage takes the session, the previous stage's output, and the data folder used to train models. All stages except
the last preserve their input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.llm import mixing, pii, quality, queries, sentence_pieces
from quartermill.llm.columns import column, limit_arrow_batch_size
from quartermill.llm.near_duplicates import drop_near_duplicates
from quartermill.sources.inputs import DataFolder, repartition_small_scan
from quartermill.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    limit_arrow_batch_size(spark)
    scored = quality.score_quality(
        _pack_unused_columns(repartition_small_scan(docs), "text"),
        queries.train_quality_model(spark, sf_dir),
    )
    return scored.filter("predicted = 1").select(_unpack_columns(docs, "text"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, keeping each group's smallest id."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. Documents without PII are left unchanged."""
    limit_arrow_batch_size(spark)
    masked = pii.mask_personal_data(
        _pack_unused_columns(docs, "text", "n_chars"),
        queries.personal_data_model(spark, sf_dir),
    )
    has_pii = F.col("n_masked") > 0
    text = F.when(has_pii, F.col("masked")).otherwise(F.col("text"))
    length = F.when(has_pii, F.length("masked")).otherwise(F.col("n_chars"))
    return masked.withColumns({"text": text, "n_chars": length}).select(
        _unpack_columns(docs, "text", "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their id."""
    used_cols = ("doc_id", "source", "text")
    return mixing.explode_copies(
        queries.build_production_mix(_pack_unused_columns(docs, *used_cols))
    ).select(_unpack_columns(docs, *used_cols))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and flag whether it round-trips through decoding."""
    limit_arrow_batch_size(spark)
    encoded = sentence_pieces.encode_and_verify(docs, queries.load_piece_model())
    return encoded.select(
        "doc_id", "lang", "source", "n_pieces", "piece_ids", "round_trip"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a folder's documents, materializing each result as Parquet for the next stage."""
    docs = DataFolder(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_unused_columns(docs: DataFrame, *used_cols: str) -> DataFrame:
    """Select ``used_cols`` and pack the rest into a struct so that operator outputs cannot overwrite them."""
    return docs.select(
        *used_cols,
        F.struct(
            *(column(name) for name in docs.columns if name not in used_cols)
        ).alias("others")
    )


def _unpack_columns(docs: DataFrame, *used_cols: str) -> list[Column]:
    return [
        F.col(name) if name in used_cols else F.col("others")[name].alias(name)
        for name in docs.columns
    ]
