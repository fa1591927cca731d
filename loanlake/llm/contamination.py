"""Benchmark decontamination: detect and remove training documents that overlap with benchmark items."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from loanlake.llm.corpus import drop_rejected
from loanlake.llm.phrase_index import PhraseIndex
from loanlake.sources.storage import new_temp_path, materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

_DOCUMENT_KEY = ["segment", "ordinal"]


def build_temp_index(docs: DataFrame) -> PhraseIndex:
    """Index ``docs`` in the cluster's shared temporary directory, for a corpus that is only searched in one run."""
    index = PhraseIndex(
        docs.sparkSession, new_temp_path(docs.sparkSession, "phrase-index")
    )
    index.write(docs)
    return index


def compute_overlap(
    index: PhraseIndex,
    benchmark_items: DataFrame,
    window: int = WINDOW_WORDS,
    slack: int = 0,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Compute the benchmark overlap of each indexed document.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``contaminated``.

    A word counts as one hit if it lies in a passage found by :meth:`PhraseIndex.search`, however many items match it.
    A document is contaminated if it has at least one hit and hits cover at least ``percent`` percent of its words.
    Null or empty text has no words and is clean, as is every document if the benchmark is empty. Rows with null or
    duplicate ids are evaluated independently.
    """
    preceding_rows = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("first_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_covered_word = greatest(
        F.max("last_word").over(preceding_rows), col("first_word") - 1
    )
    new_word_count = greatest(col("last_word") - last_covered_word, lit(0))
    passages = index.search(benchmark_items, window, slack).withColumn(
        "new", new_word_count
    )
    hits = passages.groupBy(*_DOCUMENT_KEY).agg(
        F.sum("new").alias("n_hit"), collect_set("item_id").alias("item_ids")
    )

    n_hit = coalesce("n_hit", lit(0))
    return (
        index.documents()
        .join(hits, _DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            n_hit.alias("n_hit"),
            sort_array(coalesce("item_ids", array())).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark_items: DataFrame, **overlap_options
) -> DataFrame:
    """Drop the rows flagged by :func:`compute_overlap`, preserving all columns and any duplicates among clean rows."""
    contaminated = compute_overlap(
        build_temp_index(docs), benchmark_items, **overlap_options
    ).filter("contaminated")
    return drop_rejected(
        docs, materialize(contaminated.select("doc_id", "text_hash").distinct())
    )
