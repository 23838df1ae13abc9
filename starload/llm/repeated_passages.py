"""Exact substring deduplication: remove all repeated passages using a distributed suffix array.

A byte-level suffix array would be many times the size of the corpus, so texts are first encoded as
roughly one symbol per quarter window (`anchors.py`). This encoding preserves every repeat.

1. Deduplicate identical texts into one string. A symbol whose gram is unique terminates a suffix.
2. Sort the suffixes with the difference-cover algorithm (`suffix_array.py`).
3. Compare adjacent suffixes. A common prefix of at least one window is a repeat.
4. Resolve the exact boundaries of repeats, which fall between anchors. Where suffixes share a
   prefix but then diverge, or differ in their preceding context, fetch and compare their bytes.

The result matches a byte-level suffix array unless 54-bit hashes collide in adjacent suffixes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from starload.llm.anchors import ANCHOR_SCHEMA, SPAN_SCHEMA, Winnowing
from starload.llm.frames import (
    Materializer,
    text_to_bytes,
    map_arrow_column,
    get_shuffle_partitions,
    workspace,
)
from starload.llm.prefixes import COMPARISON_SCHEMA, PrefixMatcher
from starload.llm.suffix_array import map_suffix_array
from starload.operators.merging import union_by_name
from starload.storage.scratch import materialize

# A gram's contexts are compared in a single task unless their count exceeds the average rows per
# partition, which makes the gram a hot key. That threshold is clamped to this (min, max) range.
_GROUP_LIMITS = (2_000, 50_000)


@dataclass(frozen=True)
class RepeatedPassageFinder:
    """Finds all bytes covered by a `window`-byte substring that occurs more than once.

    Texts of any length are processed as UTF-8 bytes, and null is treated as empty. Matches never
    cross document boundaries, but may occur within one document and may overlap. Every occurrence
    is marked, including the first, based on the original input. Each row is a separate document,
    even if it is a duplicate or has a null `doc_id`, so a duplicate row counts as repeated text.
    Empty input produces no rows.

    Suffixes are sorted by their first `depth` symbols. Increasing `depth` adds recursion levels and
    reduces byte comparisons without changing the result.
    """

    window: int = 400
    depth: int = 9

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_bytes`, maximal repeated `spans` as [`start`, `end`) byte
        offsets, and the `kept` bytes outside those spans. Extra columns are ignored."""
        annotated_df = self._with_spans(docs, col("doc_id"))
        remaining_bytes = _with_cached_bytes(
            lambda data: _remove_spans(data, col("spans"))
        ).cast("binary")
        num_bytes = F.length("bytes").cast("long")
        return annotated_df.select(
            "doc_id", num_bytes.alias("n_bytes"), "spans", remaining_bytes.alias("kept")
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove repeated passages from `text`, preserving all columns of `docs`.

        A character is removed if any of its bytes is in a repeat. Documents that become empty are
        dropped. Documents without repeats, including null and empty ones, are unchanged.
        """

        def remove_repeats(data: Column) -> Column:
            return _evaluate_once(
                _align_spans_to_characters(data),
                lambda spans: _remove_spans(data, spans),
            )

        annotated_df = self._with_spans(docs, struct("*").alias("row"))
        cleaned_df = annotated_df.select(
            "row",
            when(size("spans") > 0, _with_cached_bytes(remove_repeats)).alias("rest"),
        )
        updated_row = col("row").withField("text", coalesce("rest", "row.text"))
        filtered_df = cleaned_df.filter(~col("rest").eqNullSafe(""))
        return filtered_df.select(updated_row.alias("row")).select("row.*")

    @cached_property
    def _winnowing(self) -> Winnowing:
        return Winnowing(self.window)

    def _with_spans(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        texts = docs.select(passthrough_col, text_to_bytes().alias("bytes"))
        texts = texts.withColumn("digest", unhex(sha2("bytes", 256)))
        joined_df = texts.join(
            self._spans(texts.select("digest", "bytes")), "digest", "left"
        )
        return joined_df.withColumn("spans", coalesce("spans", array()))

    def _spans(self, texts: DataFrame) -> DataFrame:
        """Return the repeated `spans` for each `digest`, omitting texts without repeats."""
        spark = texts.sparkSession
        texts = texts.filter(F.length("bytes") >= self.window)
        with workspace(spark) as materializer:
            with workspace(spark) as sort_materializer:
                parsed_df = sort_materializer(self._strings(texts))
                strings = materializer(parsed_df.drop("anchors"))
                symbols = self._repeated_symbols(parsed_df, sort_materializer)
                compare = PrefixMatcher(self._winnowing).compare_adjacent
                comparisons = materializer(
                    map_suffix_array(
                        symbols,
                        self.depth,
                        compare,
                        COMPARISON_SCHEMA,
                        sort_materializer,
                    )
                )
            span_dfs = [
                strings.select("string", inline("spans")),
                comparisons.filter(col("start") < col("end")).select(
                    "string", "start", "end"
                ),
                self._settle(
                    comparisons.filter("unsettled"), strings, texts, materializer
                ),
            ]
            spans = _merge_spans(union_by_name(span_dfs))
            spans_by_digest = spans.join(strings.select("string", "digest"), "string")
            return materialize(spans_by_digest.select("digest", "spans"), "repeats")

    def _strings(self, texts: DataFrame) -> DataFrame:
        """Deduplicate texts and return a `string` ID, anchors and known repeated spans for each."""
        result_schema = f"anchors array<struct<{ANCHOR_SCHEMA}>>, spans array<struct<{SPAN_SCHEMA}>>"
        passthrough_cols = ["digest", F.length("bytes").alias("end")]
        parsed_df = map_arrow_column(
            texts, passthrough_cols, col("bytes"), self._winnowing.parse, result_schema
        )
        full_span = array(struct(lit(0).alias("start"), first("end").alias("end")))
        spans = when(count("*") > 1, full_span).otherwise(first("spans"))
        strings = parsed_df.groupBy("digest").agg(
            first("anchors").alias("anchors"), spans.alias("spans")
        )
        return strings.withColumn("string", monotonically_increasing_id())

    def _repeated_symbols(
        self, strings: DataFrame, materializer: Materializer
    ) -> DataFrame:
        gram = shiftright("symbol", self._winnowing.gap_bits).alias("gram")
        gram_counts = (
            strings.select(explode("anchors.symbol").alias("symbol"))
            .groupBy(gram)
            .count()
        )
        repeated_grams = materializer(
            gram_counts.filter(col("count") > 1).select("gram")
        )
        anchors = strings.select("string", inline("anchors")).select("*", gram)
        return anchors.join(repeated_grams, "gram", "left_semi")

    def _settle(
        self,
        anchors: DataFrame,
        strings: DataFrame,
        texts: DataFrame,
        materializer: Materializer,
    ) -> DataFrame:
        """Compare context bytes and return each anchor's repeated windows as a single span."""
        rows_per_partition = anchors.count() // get_shuffle_partitions(
            anchors.sparkSession
        )
        is_hot_key = col("count") > min(
            max(rows_per_partition, _GROUP_LIMITS[0]), _GROUP_LIMITS[1]
        )
        gram_counts = anchors.groupBy("gram").count().filter(col("count") > 1)
        anchor_struct = struct("gram", "hot", "offset", "context_start", "context_end")
        anchors_by_text = (
            anchors.join(
                materializer(gram_counts.select("gram", is_hot_key.alias("hot"))),
                "gram",
            )
            .groupBy("string")
            .agg(collect_list(anchor_struct).alias("wanted"))
            .join(strings.select("string", "digest"), "string")
        )
        joined_df = anchors_by_text.join(texts.dropDuplicates(["digest"]), "digest")
        contexts = materializer(
            joined_df.select("string", inline(_with_cached_bytes(_extract_contexts)))
        )
        partitioned_df = (
            contexts.filter(~col("hot"))
            .repartition("gram")
            .sortWithinPartitions("gram")
        )
        matches = partitioned_df.mapInArrow(
            PrefixMatcher(self._winnowing).match_bytes, f"string long, {SPAN_SCHEMA}"
        )
        return matches.union(self._match_windows(contexts.filter("hot"), materializer))

    def _match_windows(
        self, contexts: DataFrame, materializer: Materializer
    ) -> DataFrame:
        """Find repeated spans for grams too frequent for one task, using 128-bit window hashes."""
        starts = sequence("context_start", col("context_end") - self.window)
        window = substring(
            "bytes", col("start") - col("context_start") + 1, self.window
        )
        hashes = {"hash": xxhash64(window), "second_hash": xxhash64(lit(1), window)}
        windows = contexts.withColumn("start", explode(starts)).withColumns(hashes)
        repeated_hashes = materializer(
            windows.groupBy(*hashes).count().filter(col("count") > 1)
        )
        return (
            windows.join(repeated_hashes, list(hashes), "left_semi")
            .groupBy("string", "offset")
            .agg(
                F.min("start").alias("start"),
                (F.max("start") + self.window).alias("end"),
            )
            .drop("offset")
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array per string."""
    window_spec = Window.partitionBy("string").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    runs = spans.withColumn("opens", run_start).select(
        "string", F.max("opens").over(window_spec).alias("start"), "end"
    )
    runs = runs.groupBy("string", "start").agg(F.max("end").alias("end"))
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return runs.groupBy("string").agg(sorted_spans.alias("spans"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it."""
    return transform(array(value), func)[0]


def _with_cached_bytes(func: Callable[[Column], Column]) -> Column:
    """Apply `func` to the `bytes` column, reading it only once per row.

    Spark copies a binary column on every read, so repeated slicing would take quadratic time.
    """
    return _evaluate_once(col("bytes"), func)


def _extract_contexts(data: Column) -> Column:
    """Add the context `bytes` to each anchor in the `wanted` column."""

    def add_context(anchor: Column) -> Column:
        length = anchor.context_end - anchor.context_start
        return anchor.withField(
            "bytes", substring(data, anchor.context_start + 1, length)
        )

    return transform("wanted", add_context)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the sorted `spans`. The string cast leaves them unchanged."""

    def extract_gap(index: Column) -> Column:
        start = zeroifnull(get(spans, index - 1).end)
        end = coalesce(get(spans, index).start, F.length(data))
        return substring(data, start + 1, end - start).cast("string")

    return array_join(transform(sequence(lit(0), size(spans)), extract_gap), "")


def _align_spans_to_characters(data: Column) -> Column:
    """Expand `spans` to UTF-8 character boundaries."""

    def find_boundary(offset: Column, step: int) -> Column:
        *candidates, fallback = [offset + step * distance for distance in range(4)]
        is_continuation = [
            substring(data, pos + 1, 1).between(b"\x80", b"\xbf") for pos in candidates
        ]
        return coalesce(
            *[when(~flag, pos) for flag, pos in zip(is_continuation, candidates)],
            fallback,
        )

    def expand_span(span: Column) -> Column:
        return struct(
            find_boundary(span.start, -1).alias("start"),
            find_boundary(span.end, 1).alias("end"),
        )

    return transform("spans", expand_span)
