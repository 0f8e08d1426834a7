"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table folder. All but
the last preserve their input columns, including any extra ones. Every stage returns empty output
for empty input, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.llm import language, minhash, mixing, passages, queries
from aulario.llm.batches import limit_batch_size
from aulario.sources.folders import materialize, workspace
from aulario.sources.tables import ensure_min_partitions


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents with no prediction.

    The classifier is trained on rows that already have a ``lang``. Texts that are null, empty,
    contain no letters or match no trained language are dropped. Duplicate rows are classified
    independently.
    """
    docs = ensure_min_partitions(docs)
    with limit_batch_size(spark):
        model = language.fit_language_model(docs)
    return language.filter_by_language_score(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates (80% five-word shingle overlap).

    One row is kept per ``doc_id``. Rows with null or blank text, or with no id, are not clustered.
    """
    config = minhash.MinHashConfig(shingle_words=5, threshold=0.8)
    with limit_batch_size(spark):
        return minhash.drop_near_duplicates(ensure_min_partitions(docs), config)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus and recompute ``n_chars``.

    A document is dropped only if no text remains. Null and short texts are left unchanged.
    """
    with limit_batch_size(spark):
        deduplicated_df = passages.deduplicate_passages(ensure_min_partitions(docs))
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens to match the target source, language and topic proportions.

    A null source or language is its own category. Null and empty texts have zero tokens, and
    duplicate rows are kept or dropped together.
    """
    features_df = docs.select(
        *queries.mixture_columns(), F.struct("*").alias("document")
    )
    strata = mixing.calibrate(features_df, queries.MIXTURE, queries.MIXTURE_FRACTION)
    flagged_df = mixing.draw_sample(features_df, queries.MIXTURE, strata)
    return flagged_df.filter("sampled").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every document into 2,048-token sequences, treating null text as empty."""
    with limit_batch_size(spark):
        return queries.pack_documents(ensure_min_partitions(docs))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each as Parquet on shared storage."""
    docs = queries.read_input(spark, sf_dir, "documents")
    *filter_stages, (final_stage_name, final_stage) = STAGES
    with workspace(spark, "corpus") as materialize_temp:
        for _, stage in filter_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)
