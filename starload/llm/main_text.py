"""Main text extraction for web pages, using a decision tree over flat text blocks.

The tree is trained with Spark ML on a small table of labelled pages. It is then applied as a column
expression to each page's array of blocks, so extraction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    inline,
    length,
    lit,
    when,
    xxhash64,
)

from starload.llm.frames import map_arrow_column, to_valid_text
from starload.llm.html_blocks import FEATURES, extract_text_blocks


@dataclass(frozen=True)
class TreeNode:
    """A decision tree split. Each child is another split or a boolean leaf (true for main text)."""

    feature: str
    threshold: float
    at_most: TreeNode | bool
    above: TreeNode | bool


def extract_page_blocks(
    pages: DataFrame, passthrough_cols: Sequence[Column | str]
) -> DataFrame:
    """Parse `html` into `blocks` (structs of `text` and `FEATURES`), keeping `passthrough_cols`."""
    block_type = pa.struct(
        [("text", pa.string()), *((name, pa.float64()) for name in FEATURES)]
    )

    def parse_blocks(htmls: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [extract_text_blocks(html) for html in htmls.to_pylist()],
                pa.list_(block_type),
            )
        ]

    fields = ", ".join(f"{name} double" for name in FEATURES)
    result_schema = f"blocks array<struct<text string, {fields}>>"
    return map_arrow_column(
        pages, passthrough_cols, to_valid_text("html"), parse_blocks, result_schema
    )


def fit_block_tree(
    labelled: DataFrame, max_depth: int = 7, max_pages: int = 2000
) -> TreeNode | bool:
    """Train a main text block classifier on at most `max_pages` distinct pages, sampled by hash.

    `labelled` holds each page's `html` and its main `text`, one block per line; nulls are treated
    as empty. Raises `ValueError` if the pages contain no text.
    """
    pages = labelled.select("html", "text").distinct()
    sample = pages.orderBy(xxhash64("html", "text")).limit(max_pages)
    lines = F.split(to_valid_text(), "\n").alias("lines")
    blocks = extract_page_blocks(sample, [lines]).select("lines", inline("blocks"))
    label = array_contains("lines", col("text")).cast("double").alias("label")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training_df = assembler.transform(blocks).select("features", label).cache()
    try:
        if training_df.isEmpty():
            raise ValueError("the labelled pages have no text to learn from")
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, maxBins=256, minInstancesPerNode=10, seed=0
        )
        return _convert_java_tree(classifier.fit(training_df)._java_obj.rootNode())
    finally:
        training_df.unpersist()


def extract_main_text(
    pages: DataFrame,
    tree: TreeNode | bool,
    passthrough_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return `passthrough_cols`, the main `text` extracted from `html`, and its `n_chars`.

    Blocks that `tree` classifies as main text are joined with newlines. A null or empty page, or
    one without main text, yields an empty string. Each input row yields one output row, with no
    deduplication or truncation. Nulls in `passthrough_cols` are preserved, and other columns are
    ignored.
    """
    main_blocks = F.filter("blocks", lambda block: _predict_is_main_text(tree, block))
    texts = extract_page_blocks(pages, passthrough_cols).select(
        *passthrough_cols, array_join(main_blocks.text, "\n").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def _convert_java_tree(node) -> TreeNode | bool:
    """Convert a JVM tree node to Python; Spark ML exposes tree nodes only on the JVM side."""
    if node.subtreeDepth() == 0:
        return node.prediction() == 1
    split = node.split()
    children = (node.leftChild(), node.rightChild())
    return TreeNode(
        FEATURES[split.featureIndex()],
        split.threshold(),
        *map(_convert_java_tree, children),
    )


def _predict_is_main_text(tree: TreeNode | bool, block: Column) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    at_most = _predict_is_main_text(tree.at_most, block)
    above = _predict_is_main_text(tree.above, block)
    return when(block[tree.feature] <= tree.threshold, at_most).otherwise(above)
