"""Every product gets its own topic lifts, including low-volume and holdout-only products."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from basketry.models import missions
from basketry.models.missions import (
    MISSION_PRODUCTS_TABLE,
    MISSION_QUALITY_TABLE,
    find_missions,
)
from basketry.sources.lake import read_lake_star
from basketry.sources.warehouse import create_scratch_warehouse
from tests.snapshots import write_snapshot


@pytest.fixture(scope="module")
def two_missions(spark, tmp_path_factory):
    """Build carts sampled from products 0-4 or 5-9. Only held-out carts also contain 10 or 11."""
    rng, lines = Random(7), []
    for order_id in range(100):
        cart = [order_id % 2 * 5 + product for product in rng.sample(range(5), 3)]
        cart += [10 + order_id % 2] * (order_id % 5 == 0)
        lines += [
            (order_id, product, position, 0)
            for position, product in enumerate(cart, start=1)
        ]
    folder = write_snapshot(
        tmp_path_factory.mktemp("missions"), order_products_prior=lines
    )
    return read_lake_star(spark, folder)


def fit_and_collect(star):
    warehouse = create_scratch_warehouse(star.lines.sparkSession)
    topic_mixtures = sorted(find_missions(warehouse, star, topics=2).collect())
    products = (
        warehouse.read(MISSION_PRODUCTS_TABLE).orderBy("product_id", "topic").toPandas()
    )
    return (
        [row.topic_mix for row in topic_mixtures],
        products,
        warehouse.read(MISSION_QUALITY_TABLE).first(),
    )


@pytest.fixture(scope="module")
def all_carried(two_missions):
    return fit_and_collect(two_missions)


def test_holdout_only_products_are_assigned_to_correct_topic(all_carried):
    _, products, _ = all_carried
    top_topics = products.pivot(
        index="product_id", columns="topic", values="lift"
    ).idxmax(axis=1)
    assert list(top_topics.index) == list(range(12))
    assert top_topics[10] == top_topics[0] != top_topics[5] == top_topics[11]


def test_fit_is_independent_of_per_task_product_limit(
    two_missions, all_carried, monkeypatch
):
    monkeypatch.setattr(missions, "MOST_PRODUCT_ROWS", 4)
    for actual, expected in zip(fit_and_collect(two_missions), all_carried):
        assert np.array(actual) == pytest.approx(np.array(expected))
