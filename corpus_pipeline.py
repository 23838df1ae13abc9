"""Turn raw documents into packed training sequences: filter, deduplicate in three passes, and pack.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from starload.llm.exact_dedup import deduplicate_exact
from starload.llm.frames import workspace
from starload.llm.jaccard_join import JaccardJoin
from starload.llm.jobs import pack_documents, rank_by_labels, read_table
from starload.llm.repeated_passages import RepeatedPassageFinder
from starload.storage.scratch import materialize

# 50 words at 5 bytes each (four letters and a space), so any longer prose passage is detected.
PASSAGE_BYTES = 250


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality ranker trained on the `labels` table in `sf_dir`.

    Null text is treated as empty, and identical texts get the same result. All documents are kept
    unless the labels include both classes.
    """
    ranking, quantile = rank_by_labels(docs, sf_dir)
    return ranking.drop_weakest(quantile)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest `doc_id`.

    Null text is treated as empty and null IDs rank last. One of any tied or duplicate rows is kept.
    """
    return deduplicate_exact(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest `doc_id` in each cluster.

    Texts are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Texts with no
    words form one cluster and null IDs rank last. One of any tied or duplicate rows is kept.
    """
    return JaccardJoin().drop_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of at least `PASSAGE_BYTES` bytes and update `n_chars`.

    Documents with no remaining text are dropped. Null and empty input texts pass through unchanged.
    """
    deduped_df = RepeatedPassageFinder(PASSAGE_BYTES).remove(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 2,048-token bins, with at most one document per source in each bin.

    Longer documents are split into chunks, and null or empty ones yield a zero-token chunk. A null
    source never conflicts, and duplicate rows are assigned to different bins.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet.

    Every stage reads texts without truncation, tolerates extra columns, and returns an empty result
    for empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with workspace(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), "packed")
