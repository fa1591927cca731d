"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008), using only DataFrame functions.

A spot signature is an anchor word, such as "the" or "is", followed by a chain of content words. Anchors are rare in
menus and adverts, so the signatures describe a page's prose. Similar sets must have similar sizes, so sets are
partitioned by size and compared only within the same or adjacent partitions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    conv,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    sha2,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from loanlake.llm import set_links
from loanlake.llm.corpus import select_texts_with_hash
from loanlake.llm.expressions import bind, find_indexes
from loanlake.llm.stop_words import ARTICLES_AND_AUXILIARIES, STOP_WORDS
from loanlake.sources.storage import materialize

SIMILARITY_PERCENT = 75
_SIGNATURE_BITS = 48


@dataclass(frozen=True)
class ChainConfig:
    """Chain settings: take ``length`` content words, starting right after an anchor, with a stride of ``distance``."""

    length: int = 3
    distance: int = 2
    anchors: frozenset[str] = ARTICLES_AND_AUXILIARIES
    stop_words: frozenset[str] = STOP_WORDS


def spot_signatures(text: Column, config: ChainConfig = ChainConfig()) -> Column:
    """Return the sorted, distinct 48-bit spot signatures of a text, ignoring case and punctuation.

    A chain truncated by the end of the text is kept if it has at least one word. The result is never empty: if there
    are no anchored chains, every content word starts one, and a text with no content words (including a null or empty
    text) is hashed into a single signature.
    """
    text = coalesce(text, lit(""))
    stop_words = sorted(config.stop_words | config.anchors)
    anchors = sorted(config.anchors)

    def hash_signature(*parts: Column) -> Column:
        return shiftrightunsigned(xxhash64(*parts), 64 - _SIGNATURE_BITS)

    def build_signatures(words: Column, content_words: Column) -> Column:
        def build_chain(start: Column) -> list[Column]:
            return [
                get(content_words, start + i * config.distance)
                for i in range(config.length)
            ]

        def build_anchored_signature(
            position: Column, num_prior_stop_words: Column
        ) -> Column:
            anchor = get(words, position)
            start = position - num_prior_stop_words
            return when(
                anchor.isin(anchors) & (start < F.size(content_words)),
                hash_signature(anchor, *build_chain(start)),
            )

        def apply_fallback(anchored: Column) -> Column:
            unanchored = transform(
                content_words, lambda _, start: hash_signature(*build_chain(start))
            )
            text_signature = array(hash_signature(text))
            return (
                when(F.size(anchored) > 0, anchored)
                .when(F.size(content_words) > 0, unanchored)
                .otherwise(text_signature)
            )

        stop_word_positions = find_indexes(words, lambda word, _: word.isin(stop_words))
        return bind(
            array_compact(transform(stop_word_positions, build_anchored_signature)),
            apply_fallback,
        )

    def extract_signatures(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~word.isin(stop_words))
        return bind(
            content_words, lambda bound_content: build_signatures(words, bound_content)
        )

    signatures = bind(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0), extract_signatures
    )
    return sort_array(array_distinct(signatures))


def format_fingerprint(signatures: Column) -> Column:
    """Format signatures as a string of space-separated hexadecimal numbers."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def parse_fingerprint(fingerprint: Column) -> Column:
    return transform(
        split(fingerprint, " "), lambda signature: conv(signature, 16, 10).cast("long")
    )


def size_partition(size: Column, percent: int) -> Column:
    """Map a set size to its partition. Sets that are ``percent`` similar fall in the same or adjacent partitions."""
    growth_factor = (
        1.001 * 100 / percent
    )  # Small margin for rounding errors at partition boundaries
    return floor(log(size) / math.log(growth_factor))


def jaccard_similarity(left: Column, right: Column, min_percent: int) -> Column:
    """Return the Jaccard similarity of two sets, short-circuiting to 0 if their sizes rule out ``min_percent``."""
    min_size = least(F.size(left), F.size(right))
    max_size = greatest(F.size(left), F.size(right))
    within_one_partition = (
        size_partition(max_size, min_percent) - size_partition(min_size, min_percent)
        <= 1
    )
    jaccard = bind(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return when(
        within_one_partition & (100.0 * min_size >= float(min_percent) * max_size),
        jaccard,
    ).otherwise(0.0)


def cluster_similar_documents(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    config: ChainConfig = ChainConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_signatures`` and ``component_id``, the smallest id in its cluster.

    Documents are linked, directly or transitively, if the Jaccard similarity of their signatures is at least
    ``percent``. There are no false negatives: each set is added to the inverted indexes of its own size partition and
    the next, so two similar sets share one of their rarest signatures in some index. Null and empty texts are treated
    as equal. Null ids sort last, and duplicate rows get identical results.
    """
    doc_signatures = select_texts_with_hash(docs).select(
        "doc_id", "text_hash", spot_signatures(col("text"), config).alias("members")
    )
    doc_signatures = materialize(
        doc_signatures.withColumn(
            "set_key", unhex(sha2(format_fingerprint(col("members")), 256))
        )
    )
    nodes = set_links.deduplicate_sets(doc_signatures, "members")

    postings = nodes.select(
        "node",
        F.size("members").cast("long").alias("size"),
        explode("members").alias("spot"),
    )
    node_window = Window.partitionBy("node")
    suffix_length = (
        row_number()
        .over(node_window.orderBy(desc("holders"), desc("spot")))
        .cast("long")
    )
    prefix_columns = {
        "in_prefix": 100 * suffix_length >= percent * col("size"),
        "weight": F.sum("holders").over(node_window),
    }
    prefixes = (
        set_links.filter_shared_keys(postings, "spot")
        .withColumns(prefix_columns)
        .filter("in_prefix")
    )
    partition = size_partition(col("size"), percent)
    bucket_key = explode(
        array(xxhash64(partition, "spot"), xxhash64(partition + 1, "spot"))
    )
    buckets = prefixes.select(bucket_key.alias("bucket"), "node", "weight")

    components = set_links.find_similarity_components(
        materialize(buckets),
        lambda node_ids: nodes.join(node_ids, "node").select("node", "members"),
        percent,
    )
    signature_counts = doc_signatures.withColumn(
        "n_signatures", F.size("members")
    ).drop("members")
    return set_links.assign_component_ids(signature_counts, nodes, components).select(
        "doc_id", "n_signatures", "component_id"
    )
