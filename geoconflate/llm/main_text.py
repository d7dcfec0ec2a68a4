"""Main text extraction: a decision tree classifies each HTML text block from its own and its neighbours' features."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    explode,
    inline,
    length,
    lit,
    replace,
    when,
)

from geoconflate.llm.frames import temp_column_name
from geoconflate.llm.html_blocks import extract_text_blocks, with_block_features

MAIN_BLOCK_MARKER = "¶"


def load_example_pages(spark: SparkSession) -> DataFrame:
    """Load the small hand-labelled dataset of pages (html) bundled with the library."""
    text = files(__package__).joinpath("labelled_pages.txt").read_text(encoding="utf-8")
    return spark.range(1, numPartitions=1).select(
        explode(lit(text.split("\n\n"))).alias("html")
    )


def extract_labelled_blocks(marked_pages: DataFrame) -> DataFrame:
    """Return (text, features, label) for each block of pages (html) whose main blocks start with `MAIN_BLOCK_MARKER`.

    Features are computed with the markers removed to prevent label leakage.
    """
    marked = extract_text_blocks(col("html"))
    plain = extract_text_blocks(replace("html", lit(MAIN_BLOCK_MARKER)))
    parsed = marked_pages.select(marked.alias("marked"), plain.alias("plain"))
    blocks = parsed.select(
        inline(arrays_zip("marked", with_block_features(col("plain")).alias("plain")))
    )
    return blocks.select(
        "plain.*",
        col("marked.text").startswith(MAIN_BLOCK_MARKER).cast("double").alias("label"),
    )


@dataclass(frozen=True)
class BlockClassifier:
    """A decision tree stored as a Spark ML debug string and evaluated as a column expression within each page."""

    tree: str

    @classmethod
    def fit(cls, blocks: DataFrame, max_depth: int = 7) -> "BlockClassifier":
        """Train on blocks with the schema returned by `extract_labelled_blocks`. Empty input raises ValueError."""
        examples = blocks.select(
            array_to_vector(col("features")).alias("features"), "label"
        )
        if examples.isEmpty():
            raise ValueError("There are no labelled blocks to learn from.")
        return cls(
            DecisionTreeClassifier(maxDepth=max_depth, maxBins=128, seed=0)
            .fit(examples)
            .toDebugString
        )

    def is_main(self, features: Column) -> Column:
        """Predict from a block's features whether it is main content."""
        return _tree_to_expression(iter(self.tree.splitlines()[1:]), features)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Replace `html` with the full page's main `text` and its length `n_chars`, overwriting existing columns.

        Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
        with newlines in page order. A null or empty page, or one without main blocks, gives an empty string.
        Malformed markup never raises an error, and an invalid character reference decodes to U+FFFD.
        Rows are processed independently with no shuffle, so duplicates are preserved and empty input stays empty.
        """
        blocks_col = temp_column_name()
        main_blocks = F.filter(
            with_block_features(col(blocks_col)),
            lambda block: self.is_main(block["features"]),
        )
        parsed = pages.withColumn(blocks_col, extract_text_blocks(col("html")))
        extracted = parsed.withColumn(
            "text", concat_ws("\n", main_blocks["text"])
        ).drop("html", blocks_col)
        return extracted.withColumn("n_chars", length("text").cast("long"))


def _tree_to_expression(lines: Iterator[str], features: Column) -> Column:
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return lit(line == "Predict: 1.0")
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_expr = _tree_to_expression(lines, features)
    next(lines)
    return when(features[int(feature)] <= float(threshold), left_expr).otherwise(
        _tree_to_expression(lines, features)
    )
