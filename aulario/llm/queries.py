"""Query entry points that apply the corpus preparation operators to a directory of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.llm import (
    chat,
    language,
    licenses,
    minhash,
    mixing,
    neighbours,
    packing,
    passages,
)
from aulario.llm.divergence import audit_sources
from aulario.llm.shards import ShardLayout
from aulario.llm.structure import repair_structure
from aulario.llm.token_files import read_token_files, write_token_files
from aulario.llm.tokens import WordEncoder, tokenize_into_pieces
from aulario.llm.winnowing import fingerprint_documents
from aulario.sources.folders import create_scratch_folder, materialize
from aulario.sources.tables import ensure_min_partitions

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
# End-of-document token ID for token files. Every ID in the vocabulary fits in two bytes.
STORED_END_ID = 1
STORED_LAYOUT = ShardLayout(id_bytes=2)

# Sample half of all tokens. Smoothing downweights large sources most and large topics least.
MIXTURE_FRACTION = 0.5
MIXTURE = (
    mixing.Margin("topic", smoothing=0.9),
    mixing.Margin("lang", smoothing=0.7),
    mixing.Margin("source", smoothing=0.5),
)
# Keywords for classifying documents when no topic is provided. The fallback is "general".
TOPIC_KEYWORDS = {
    "legal": ("License", "license", "Copyright", "rights reserved"),
    "technical": (" = ", "```", "://"),
    "contact": ("@",),
    "tabular": (" | ",),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_input(spark, data_dir, "documents"))


def mixture_columns(topic_column: str | None = None) -> list[Column]:
    """Return the columns ``MIXTURE`` needs, inferring the topic if no topic column is given."""
    inferred_topic = mixing.keyword_topic("text", TOPIC_KEYWORDS, "general")
    topic = F.col(topic_column).cast("string") if topic_column else inferred_topic
    base_columns = map(F.col, ("doc_id", "source", "lang"))
    return [
        *base_columns,
        topic.alias("topic"),
        mixing.word_count("text").alias("n_tokens"),
    ]


def _load_encoder(tokenizer_dir: str | None) -> WordEncoder:
    return WordEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences and its token IDs' CRC-32.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    pieces = tokenize_into_pieces(docs, _load_encoder(tokenizer_dir), SEQUENCE_TOKENS)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def source_mixture(
    spark: SparkSession, data_dir: str, topic_column: str | None = None
) -> DataFrame:
    """Return each document's sampling probability and whether it is in the training mixture."""
    doc_metadata = read_input(spark, data_dir, "documents").select(
        *mixture_columns(topic_column)
    )
    docs = materialize(doc_metadata, "mixture")
    return mixing.draw_sample(
        docs, MIXTURE, mixing.calibrate(docs, MIXTURE, MIXTURE_FRACTION)
    )


def mixture_residuals(
    spark: SparkSession, data_dir: str, topic_column: str | None = None
) -> DataFrame:
    """Return the mixture's deviation from its token target per topic, language and source."""
    docs = read_input(spark, data_dir, "documents").select(
        *mixture_columns(topic_column)
    )
    return mixing.compute_residuals(
        mixing.calibrate(docs, MIXTURE, MIXTURE_FRACTION), MIXTURE
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 85% similarity threshold on three-word shingles."""
    config = minhash.MinHashConfig(shingle_words=3, threshold=0.85)
    return minhash.near_duplicate_groups(_read_documents(spark, data_dir), config)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprints and their start positions."""
    return fingerprint_documents(_read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and marking the rest ``held_out``."""
    docs = _read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = language.fit_language_model(docs.filter(~held_out))
    prediction = language.predict_language("text", model)
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    ).selectExpr("doc_id", "held_out", "verdict.lang AS lang_pred", "verdict.score")


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML and report the repairs that made its role order valid."""
    return chat.format_conversations(read_input(spark, data_dir, "conversations"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that share a label and have a cosine similarity of at least 0.93."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return neighbours.find_near_duplicate_vectors(
        embeddings, neighbours.NNDescentConfig(threshold=0.93)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions, with the position and text of each notice."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that occur earlier in the corpus."""
    return passages.remove_repeated_passages(_read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning one row per piece."""
    return pack_documents(_read_documents(spark, data_dir))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to ``token_ids``, then read back each one's location and checksum."""
    output_path = f"{output_dir or create_scratch_folder(spark, 'tokens')}/token_ids"
    docs = read_input(spark, data_dir, "documents")
    write_token_files(
        docs, _load_encoder(tokenizer_dir), output_path, STORED_END_ID, STORED_LAYOUT
    )
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from others in its language and its 50 most typical terms."""
    return audit_sources(_read_documents(spark, data_dir))


def restructured_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles, drop blank and duplicate turns, and report the edits."""
    return repair_structure(read_input(spark, data_dir, "conversations"))
