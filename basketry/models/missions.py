"""Topic model that identifies shopping missions, such as breakfast or cleaning, in baskets.

Baskets are too short to train a mixed-membership model well, so missions are fitted as a mixture
of multinomials with one topic per basket. Expectation-maximization (EM) needs dozens of iterations,
so baskets stay in their partitions and only the model and its sufficient statistics are
transferred. A final pass soft-assigns each product in a basket to the missions that best explain it.

Parameters for the best sellers (the *head*) are shipped with each task. Those for all other
products (the *tail*, ``rest``) stay in a DataFrame that is joined to the baskets. The head/tail
split does not affect the fitted model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.errors import NotConvergedError
from basketry.models.quality import HOLD_OUT_EVERY, report_quality
from basketry.operators.baskets import (
    build_baskets,
    explode_products,
    orders_per_product,
)
from basketry.session import estimate_partition_count
from basketry.sources.lake import read_lake_star
from basketry.sources.scratch import cached, discard, materialize, replace_materialized
from basketry.sources.warehouse import Warehouse, create_scratch_warehouse
from basketry.star import StarSchema

MISSION_PRODUCTS_TABLE = "mission_products"
MISSION_QUALITY_TABLE = "mission_quality"

# Maximum number of head products shipped with each task (40 MB for ten topics); the tail is joined.
MOST_PRODUCT_ROWS = 500_000
PRODUCT_COLUMNS = ["product_id", "share", "log_lifts"]
SUMS_PER_ROW = 4_096
# Stop once the mean improvement over this many consecutive iterations is within the tolerance.
STABLE_PASSES = 4
MAX_PASSES = 1_000
MOMENTUM = 0.85
# Initialize topics almost identically so that the data, not the initial noise, separates them.
INITIAL_LOG_LIFT = 0.3
# Smoothing weight that lets a product be assigned to a topic the rest of its basket rules out.
BACKGROUND_WEIGHT = 0.05
# Reassign a basket's products until no topic share changes by more than this.
SHARE_TOLERANCE = 1e-3


class MissionModel(NamedTuple):
    """Model parameters: topic mixture weights, and each product's sales share and per-topic lift.

    The last row of ``shares`` and ``log_lifts`` is the fallback for products unseen in training.
    """

    products: pa.Array
    shares: np.ndarray
    log_lifts: np.ndarray
    weights: np.ndarray


def find_missions(
    warehouse: Warehouse, star: StarSchema, topics: int = 10, tolerance: float = 1e-4
) -> DataFrame:
    """Return each basket's ``topic_mix``, which sums to 1, and its dominant ``topic``.

    Training stops when the log likelihood per item improves by less than ``tolerance`` per
    iteration. Each product's ``probability`` and ``lift`` per topic are written to the warehouse to
    help label the missions. The final model is trained on all baskets. An evaluation model is
    trained first, with every fifth basket held out, and its holdout log loss is written to the
    warehouse along with that of a popularity baseline.
    """
    spark = warehouse.spark
    held_out = F.col("order_id") % HOLD_OUT_EVERY == 0
    baskets = materialize(build_baskets(star.lines), "baskets")
    n_partitions = estimate_partition_count(spark, star.lines.count())
    with cached(
        baskets.filter(~held_out).repartition(n_partitions, "order_id")
    ) as train_baskets:
        initial_state = _initialize_model(train_baskets, np.full(topics, 1 / topics))
        eval_model, eval_rest, eval_iterations = _fit(
            train_baskets, *initial_state, tolerance
        )
    with cached(baskets.repartition(n_partitions, "order_id")) as train_baskets:
        initial_state = _initialize_model(
            train_baskets,
            eval_model.weights,
            _union_product_rows(spark, eval_model, eval_rest),
        )
        missions, rest, iterations = _fit(train_baskets, *initial_state, tolerance)
    mixtures = materialize(_infer_topic_mixtures(baskets, missions, rest), "mixes")
    metrics = _infer_topic_mixtures(
        baskets.filter(held_out), eval_model, eval_rest
    ).selectExpr(
        f"{eval_iterations + iterations} AS passes",
        "count(*) AS held_out_baskets",
        "-sum(log_popularity + log_gain) / sum(size) AS log_loss",
        "-sum(log_popularity) / sum(size) AS baseline_log_loss",
    )
    with warehouse.change() as draft:
        draft.replace(
            MISSION_PRODUCTS_TABLE,
            _describe_topics(_union_product_rows(spark, missions, rest)),
        )
        report_quality(draft, MISSION_QUALITY_TABLE, metrics)
    dominant_topic = F.array_position("topic_mix", F.array_max("topic_mix")) - 1
    return mixtures.select(
        "order_id", dominant_topic.cast("int").alias("topic"), "topic_mix"
    )


def _fit(
    baskets: DataFrame, missions: MissionModel, rest: DataFrame | None, tolerance: float
) -> tuple[MissionModel, DataFrame | None, int]:
    """Run EM to convergence and return the model, its tail and the iteration count.

    Momentum roughly halves the number of iterations.
    """
    n_rows = len(missions.shares) + (0 if rest is None else rest.count())
    estimate = missions.log_lifts
    stored_tail = rest
    gains = []
    while (
        len(gains) <= STABLE_PASSES
        or np.ptp(gains[-STABLE_PASSES - 1 :]) > STABLE_PASSES * tolerance
    ):
        if len(gains) == MAX_PASSES:
            raise NotConvergedError(
                f"the missions still changed after {MAX_PASSES} passes"
            )
        sales, tail_sales, basket_counts, gain = _compute_expected_counts(
            baskets, missions, rest
        )
        # Smooth each topic with as many pseudocounts as there are products, distributed by overall
        # sales share, so that rarely sold products have little influence on a basket's topic.
        totals = sales.sum(axis=0) + n_rows
        sales[-1] = 0
        previous = estimate
        estimate = np.log((sales / missions.shares[:, None] + n_rows) / totals)
        momentum = MOMENTUM if len(gains) > 1 and gain > gains[-1] else 0.0
        extrapolated = estimate + momentum * (estimate - previous)
        masses = missions.shares @ np.exp(extrapolated)
        if rest is not None:
            stored_tail = replace_materialized(
                stored_tail,
                _update_tail(rest, tail_sales, n_rows, totals, momentum),
                "rest",
            )
            discard(tail_sales)
            rest, masses = _normalize_tail(stored_tail, masses)
        weights = (basket_counts + 1) / (basket_counts + 1).sum()
        missions = missions._replace(
            log_lifts=extrapolated - np.log(masses), weights=weights
        )
        gains.append(gain)
    return missions, rest, len(gains)


def _update_tail(
    rest: DataFrame, sales: DataFrame, n_rows: int, totals: np.ndarray, momentum: float
) -> DataFrame:
    """Apply the same M-step update to the tail that :func:`_fit` applies to the head."""
    smoothed = F.transform("sums", lambda count: count / F.col("share") + n_rows)
    estimate = F.zip_with(
        smoothed, F.lit(totals.tolist()), lambda x, total: F.log(x / total)
    )
    extrapolated = F.zip_with(
        estimate, "estimate", lambda curr, prev: curr + momentum * (curr - prev)
    )
    updated = rest.join(sales, "product_id").withColumns(
        {"log_lifts": extrapolated, "estimate": estimate}
    )
    return updated.select(rest.columns)


def _normalize_tail(
    rest: DataFrame, head_masses: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Divide tail lifts by each topic's total probability mass; return the tail and the masses."""
    mass_exprs = (
        f"sum(share * exp(log_lifts[{topic}]))" for topic in range(len(head_masses))
    )
    masses = head_masses + np.array(rest.selectExpr(*mass_exprs).first())
    log_lifts = F.zip_with(
        "log_lifts", F.lit(np.log(masses).tolist()), lambda x, log_mass: x - log_mass
    )
    return rest.withColumn("log_lifts", log_lifts), masses


def _initialize_model(
    baskets: DataFrame, weights: np.ndarray, warm_start: DataFrame | None = None
) -> tuple[MissionModel, DataFrame | None]:
    """Initialize the head and any tail, using ``warm_start`` lifts if available or else noise."""
    sales = materialize(orders_per_product(baskets), "sales")
    topics = len(weights)
    n_products, total = sales.selectExpr("count(*)", "nvl(sum(orders), 0) + 1").first()
    noise = (
        F.xxhash64("product_id", F.lit(topic)) / 2.0**63 for topic in range(topics)
    )
    log_lifts = F.array(*(x * INITIAL_LOG_LIFT for x in noise))
    if warm_start is not None:
        sales = sales.join(warm_start, "product_id", "left")
        log_lifts = F.coalesce("log_lifts", log_lifts)
    rows = sales.select("product_id", F.col("orders") / total, log_lifts).toDF(
        *PRODUCT_COLUMNS
    )
    head = (
        rows.orderBy(F.desc("share"), "product_id").limit(MOST_PRODUCT_ROWS).toArrow()
    )
    products, shares, lifts = (column.combine_chunks() for column in head)
    lifts = np.append(lifts.flatten(), np.zeros(topics)).reshape(-1, topics)
    missions = MissionModel(products, np.append(shares, 1 / total), lifts, weights)
    if n_products == len(products):
        return missions, None
    share = F.col("share")
    cutoff_share = shares[-1].as_py()
    cutoff_id = products[-1].as_py()
    rest = rows.filter(
        (share < cutoff_share)
        | (share == cutoff_share) & (F.col("product_id") > cutoff_id)
    )
    return missions, materialize(
        rest.withColumn("estimate", F.col("log_lifts")), "rest"
    )


def _with_tail_rows(
    baskets: DataFrame, head_ids: pa.Array, rest: DataFrame | None
) -> DataFrame:
    """Attach the parameters of each basket's tail products, if the model has a tail."""
    if rest is None:
        return baskets

    def drop_head_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pc.invert(pc.is_in(batch["product_id"], head_ids)))

    # Filter out the best sellers first, because they would skew the join.
    items = baskets.select("order_id", explode_products())
    tail_rows = items.mapInArrow(drop_head_products, items.schema).join(
        rest, "product_id"
    )
    by_basket = tail_rows.groupBy("order_id").agg(
        F.collect_list(F.struct(*PRODUCT_COLUMNS)).alias("rest")
    )
    return baskets.join(by_basket, "order_id", "left")


def _make_batch_scorer(
    missions: MissionModel,
) -> Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]:
    """Build a function that scores an Arrow batch of baskets.

    It returns each item's model row index, basket index, share and log lifts, then each basket's
    topic posteriors and log-likelihood gain over the popularity baseline. Items outside the head
    map to the last row, but use their own share and lifts if the tail has them.
    """
    head_ids, head_shares, head_log_lifts, weights = missions

    def score_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        items = batch["products"].flatten()
        row_idx = pc.index_in(items, head_ids).fill_null(len(head_ids)).to_numpy()
        shares = head_shares[row_idx]
        log_lifts = head_log_lifts[row_idx]
        if "rest" in batch.schema.names:
            tail_rows = batch["rest"].flatten()
            tail_idx = pc.index_in(items, tail_rows.field("product_id"))
            in_tail = tail_idx.is_valid().to_numpy(zero_copy_only=False)
            _, tail_shares, tail_log_lifts = tail_rows.take(
                tail_idx.drop_null()
            ).flatten()
            shares[in_tail] = tail_shares.to_numpy()
            log_lifts[in_tail] = (
                tail_log_lifts.flatten().to_numpy().reshape(-1, len(weights))
            )
        basket_idx = batch["products"].value_parent_indices().to_numpy()
        scores = np.column_stack(
            [np.bincount(basket_idx, lifts) for lifts in log_lifts.T]
        )
        max_scores = scores.max(axis=1)
        unnormalized = weights * np.exp(scores - max_scores[:, None])
        normalizer = unnormalized.sum(axis=1)
        posteriors = unnormalized / normalizer[:, None]
        gains = max_scores + np.log(normalizer)
        return row_idx, basket_idx, shares, log_lifts, posteriors, gains

    return score_batch


def _compute_expected_counts(
    baskets: DataFrame, missions: MissionModel, rest: DataFrame | None
) -> tuple[np.ndarray, DataFrame | None, np.ndarray, float]:
    """Run the E-step.

    Return each topic's expected head sales, tail sales and basket count, and the log-likelihood
    gain per sale. The last row of the head sales holds the tail total; per-product tail sales
    stay in a DataFrame, in its ``sums`` column.
    """
    score_batch, (n_rows, topics) = (
        _make_batch_scorer(missions),
        missions.log_lifts.shape,
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sales = np.zeros((n_rows, topics))
        basket_counts = np.zeros(topics)
        gain = 0.0
        column_names = ["start", "product_id", "sums"]
        for batch in batches:
            row_idx, basket_idx, _, _, posteriors, gains = score_batch(batch)
            sales += np.column_stack(
                [
                    np.bincount(row_idx, probs[basket_idx], n_rows)
                    for probs in posteriors.T
                ]
            )
            basket_counts = basket_counts + posteriors.sum(axis=0)
            gain = gain + gains.sum()
            if len(tail_positions := np.flatnonzero(row_idx == n_rows - 1)):
                tail_ids = batch["products"].flatten().take(tail_positions)
                tail_counts = list(posteriors[basket_idx[tail_positions]])
                yield pa.record_batch(
                    [pa.nulls(len(tail_ids), pa.int64()), tail_ids, tail_counts],
                    column_names,
                )
        sums = np.concatenate([sales.ravel(), basket_counts, [gain]])
        offsets = np.arange(0, len(sums), SUMS_PER_ROW)
        null_ids = pa.nulls(len(offsets), pa.int64())
        yield pa.record_batch(
            [offsets, null_ids, np.split(sums, offsets[1:])], column_names
        )

    baskets = _with_tail_rows(baskets, missions.products, rest)
    partial_sums = baskets.mapInArrow(
        aggregate_partition, "start bigint, product_id bigint, sums array<double>"
    )
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    aggregated = partial_sums.groupBy("start", "product_id").agg(vector_sum)
    tail_sales = None
    if rest is not None:
        aggregated = tail_sales = materialize(aggregated, "expected_sales")
    head_chunks = aggregated.filter("start IS NOT NULL").select("start", "sums")
    sums = np.zeros((n_rows + 1) * topics + 1)
    for offset, chunk in zip(*(column.to_numpy() for column in head_chunks.toArrow())):
        sums[offset : offset + SUMS_PER_ROW] = chunk
    sales = sums[: n_rows * topics].reshape(n_rows, topics)
    return sales, tail_sales, sums[n_rows * topics : -1], sums[-1] / max(1, sales.sum())


def _infer_topic_mixtures(
    baskets: DataFrame, missions: MissionModel, rest: DataFrame | None
) -> DataFrame:
    """Return each basket's topic proportions and log-likelihood terms."""
    score_batch = _make_batch_scorer(missions)

    def refine_mixtures(
        mixtures: np.ndarray, item_lifts: np.ndarray, basket_idx: np.ndarray
    ) -> np.ndarray:
        basket_sizes = np.bincount(basket_idx)[:, None]
        while len(basket_idx):
            unnormalized = (mixtures[basket_idx] + BACKGROUND_WEIGHT) * item_lifts
            active, offsets = np.unique(basket_idx, return_index=True)
            previous = mixtures[active]
            assignments = unnormalized / unnormalized.sum(axis=1, keepdims=True)
            mixtures[active] = (
                np.add.reduceat(assignments, offsets) / basket_sizes[active]
            )
            unconverged = (
                np.abs(mixtures[active] - previous).max(axis=1) > SHARE_TOLERANCE
            )
            item_mask = unconverged.repeat(basket_sizes[active, 0])
            basket_idx = basket_idx[item_mask]
            item_lifts = item_lifts[item_mask]
        return mixtures

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, basket_idx, shares, log_lifts, posteriors, gains = score_batch(batch)
            yield pa.record_batch(
                {
                    "order_id": batch["order_id"],
                    "topic_mix": list(
                        refine_mixtures(posteriors, np.exp(log_lifts), basket_idx)
                    ),
                    "size": np.bincount(basket_idx),
                    "log_popularity": np.bincount(basket_idx, np.log(shares)),
                    "log_gain": gains,
                }
            )

    stats_schema = "size bigint, log_popularity double, log_gain double"
    baskets = _with_tail_rows(baskets, missions.products, rest)
    return baskets.mapInArrow(
        infer_partition, f"order_id bigint, topic_mix array<double>, {stats_schema}"
    )


def _union_product_rows(
    spark: SparkSession, missions: MissionModel, rest: DataFrame | None
) -> DataFrame:
    log_lifts = pa.array(list(missions.log_lifts[:-1]), pa.list_(pa.float64()))
    head = pa.table(
        [missions.products, missions.shares[:-1], log_lifts], PRODUCT_COLUMNS
    )
    rows = spark.createDataFrame(head)
    return rows if rest is None else rows.union(rest.select(PRODUCT_COLUMNS))


def _describe_topics(rows: DataFrame) -> DataFrame:
    by_topic = rows.selectExpr("*", "posexplode(log_lifts) AS (topic, log_lift)")
    lifts = by_topic.withColumn("lift", F.exp("log_lift"))
    return lifts.selectExpr(
        "topic", "product_id", "share * lift AS probability", "lift"
    )


def basket_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shopping missions in a data lake's baskets, storing the model in a scratch warehouse."""
    return find_missions(
        create_scratch_warehouse(spark), read_lake_star(spark, data_dir)
    )
