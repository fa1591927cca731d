"""Customer segmentation by k-means on each customer's mean clickstream activity.

Centroids are initialised from the best equal-frequency binning of a single measure, the baseline an analyst
would build manually. This needs no random seed and the result is never worse than that baseline. MLlib's k-means
does not accept initial centroids, so the iterations are implemented as DataFrame aggregations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
)

from loanlake.functions.numbers import array_sum
from loanlake.operators.running import with_running_totals
from loanlake.sources.feeds import CLICK_MEASURES
from loanlake.sources.storage import checkpoint

Point = list[float]


def segment_customers(
    clickstream: DataFrame, num_segments: int = 5, unsettled_share: float = 0.009
) -> DataFrame:
    """Return each customer's ``segment`` and squared distance to its mean, ignoring months with missing measures.

    Iteration stops when the fraction of customers closer to another segment's mean is at most ``unsettled_share``.
    """
    measures = CLICK_MEASURES.pick(clickstream.columns)
    profiles = checkpoint(
        clickstream.dropna(subset=["customer_id", *measures])
        .groupBy("customer_id")
        .agg(
            count("*").cast("int").alias("month_count"),
            array(*map(avg, measures)).alias("profile"),
        )
    )
    initial_centroids = _init_centroids(profiles, len(measures), num_segments) or [
        [0.0] * len(measures)
    ]
    centroids, means = _run_kmeans(profiles, initial_centroids, unsettled_share)
    return _assign_segments(profiles, centroids, means).drop("profile")


def _init_centroids(
    profiles: DataFrame, num_dims: int, num_segments: int
) -> list[Point]:
    """Return the bucket means of the single-measure ntile split with the lowest within-bucket variance."""
    exploded_df = profiles.select(
        "customer_id", "profile", posexplode("profile").alias("measure", "value")
    )
    ranked_df = with_running_totals(
        exploded_df.withColumn("rank", lit(1)),
        ["measure"],
        ["value", "customer_id"],
        ["rank"],
    )
    rank = col("rank_before")
    bucket_size = floor(col("rank_total") / num_segments)
    remainder = col("rank_total") % num_segments
    bucket = greatest(
        floor(rank / (bucket_size + 1)),
        floor(try_divide(rank - remainder, bucket_size)),
    )
    # The total sum of squares is fixed, so maximising the between-bucket term minimises the within-bucket term.
    between_ss = col("customers") * array_sum(
        transform("mean", lambda value: value * value)
    )
    best_split = (
        ranked_df.groupBy("measure", bucket)
        .agg(count("*").alias("customers"), _mean_profile(num_dims))
        .groupBy("measure")
        .agg(
            F.sum(between_ss).alias("between"),
            sort_array(collect_list("mean")).alias("centres"),
        )
        .orderBy(desc("between"), "measure")
        .first()
    )
    return best_split.centres if best_split else []


def _run_kmeans(
    profiles: DataFrame, centroids: list[Point], unsettled_share: float
) -> tuple[list[Point], list[Point]]:
    """Run Lloyd's algorithm and return the centroids used for assignment and the resulting segment means.

    Each iteration also counts reassigned customers to check whether the previous one converged. Inertia decreases
    with every iteration, so the loop converges unless rounding causes a cycle, which raises ``ArithmeticError``.
    """
    prev_centroids, visited = None, []
    while (prev_centroids, centroids) not in visited:
        visited.append((prev_centroids, centroids))
        is_reassigned = col("segment") != _nearest_centroid(prev_centroids or centroids)
        segment_stats = (
            profiles.withColumn("segment", _nearest_centroid(centroids))
            .groupBy("segment")
            .agg(
                count("*").alias("customers"),
                count_if(is_reassigned).alias("moved"),
                _mean_profile(len(centroids[0])),
            )
            .collect()
        )
        if prev_centroids and sum(
            row.moved for row in segment_stats
        ) <= unsettled_share * sum(row.customers for row in segment_stats):
            return prev_centroids, centroids

        means_by_segment = {row.segment: row.mean for row in segment_stats}
        means = [
            means_by_segment.get(segment, centroid)
            for segment, centroid in enumerate(centroids)
        ]
        empty_segments = [
            segment
            for segment in range(len(centroids))
            if segment not in means_by_segment
        ]
        if empty_segments and (
            outlier := _find_reseed_point(_assign_segments(profiles, centroids, means))
        ):
            prev_centroids, centroids = None, [
                outlier if segment == empty_segments[0] else mean
                for segment, mean in enumerate(means)
            ]
        else:
            prev_centroids, centroids = centroids, means
    raise ArithmeticError(
        f"the segments go round in a circle after {len(visited)} passes"
    )


def _find_reseed_point(assigned_df: DataFrame) -> Point | None:
    """Return the farthest profile to reseed an empty segment, or ``None`` if no segment has two distinct profiles."""
    farthest = (
        assigned_df.groupBy("segment")
        .agg(
            (F.min("profile") != F.max("profile")).alias("mixed"),
            F.max(struct("squared_distance", "profile")).alias("outlier"),
        )
        .filter("mixed")
        .orderBy(desc("outlier"))
        .first()
    )
    return farthest.outlier.profile if farthest else None


def _assign_segments(
    profiles: DataFrame, centroids: list[Point], means: list[Point]
) -> DataFrame:
    distance = array(*map(_squared_distance, means))[col("segment")]
    return profiles.withColumn("segment", _nearest_centroid(centroids)).withColumn(
        "squared_distance", distance
    )


def _mean_profile(num_dims: int) -> Column:
    return expr(
        "array("
        + ", ".join(f"avg(profile[{index}])" for index in range(num_dims))
        + ") AS mean"
    )


def _squared_distance(point: Point) -> Column:
    return expr(
        " + ".join(
            f"pow(profile[{index}] - {value!r}D, 2)"
            for index, value in enumerate(point)
        )
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    candidates = [
        struct(
            _squared_distance(centroid).alias("distance"), lit(segment).alias("segment")
        )
        for segment, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))["segment"]
