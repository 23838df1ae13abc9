"""Jobs that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    lower,
    sha2,
    size,
    xxhash64,
)

from starload.llm.bpe import BpeCodec, decode, encode
from starload.llm.exact_dedup import find_exact_duplicates
from starload.llm.frames import map_arrow_column, to_valid_text
from starload.llm.jaccard_join import JaccardJoin
from starload.llm.nearest_neighbours import build_index, search, tune_relaxation
from starload.llm.packing import BestFitPacker
from starload.llm.quality import (
    QUALITY_THRESHOLD,
    Ranking,
    fit_weights,
    preferences_from_labels,
    rank_documents,
)
from starload.llm.repeated_passages import RepeatedPassageFinder
from starload.llm.token_counts import count_tokens
from starload.llm.vocabulary import load_vocabulary
from starload.session import estimated_bytes

TOKEN_LIMIT = 1024
NUM_NEIGHBOURS = 5
QUERY_ID_STRIDE = 50
NUM_FOLDS = 5

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning if it fills at least one split but not one per core."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    if _MIN_SPLIT_BYTES <= estimated_bytes(df) < cores * _MIN_SPLIT_BYTES:
        return df.repartition(cores)
    return df


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    ranking, quantile = rank_by_labels(
        read_table(spark, data_dir, "documents"), data_dir
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return ranking.scores(quantile).select("doc_id", _is_held_out(), "score", predicted)


def rank_by_labels(docs: DataFrame, data_dir: str) -> tuple[Ranking, float]:
    """Rank `docs` and choose the cutoff quantile from the `labels` table, with a 20% holdout."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    ranking = rank_documents(docs, fit_weights(docs, preferences_from_labels(labels)))
    return ranking, ranking.best_quantile(labels)


def _is_held_out() -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % NUM_FOLDS)
        .eqNullSafe(0)
        .alias("held_out")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose `vec_id` is divisible by 50.

    All embeddings are indexed. Pruning is tuned for a recall of 0.98 on a sample of the queries.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    index = build_index(vectors)
    return search(
        index, queries, NUM_NEIGHBOURS, tune_relaxation(index, queries, NUM_NEIGHBOURS)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, with the largest `doc_id` as the one to keep."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at Jaccard >= 0.8 on five-word shingles."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in repeated passages of 400+ bytes, and a digest of the rest."""
    passages = RepeatedPassageFinder().find(read_table(spark, data_dir, "documents"))
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return passages.select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how much of the document fits in 1,024 tokens."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), load_vocabulary(), TOKEN_LIMIT
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded text."""
    vocabulary = load_vocabulary()
    encoded = encode(read_table(spark, data_dir, "documents"), vocabulary).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        }
    )
    passthrough_cols = ["doc_id", "n_tokens", "ids_sha256"]
    decoded = decode(encoded, vocabulary, passthrough_cols)
    return decoded.select(*passthrough_cols, sha2("text", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in 2,048-token sequences; see `pack_documents`."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents by BPE token count, with no repeated source or duplicate text in a sequence.

    Duplicates are matched case-insensitively.
    """
    codec = BpeCodec(load_vocabulary())
    cluster = xxhash64(lower(to_valid_text())).alias("cluster")
    passthrough_cols = ["doc_id", "source", cluster]
    doc_lengths = map_arrow_column(
        docs,
        passthrough_cols,
        to_valid_text(),
        lambda texts: [codec.count(texts)],
        "n_tokens long",
    )
    return BestFitPacker().pack(doc_lengths)
