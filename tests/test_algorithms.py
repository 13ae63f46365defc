"""Compare the distributed algorithms with brute-force reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest

from caskline.audit.files import compute_content_digests
from caskline.operators.asof import with_next_timestamp
from caskline.operators.components import find_component_roots
from caskline.operators.cooccurrence import count_cooccurrences
from caskline.schema import LONG, STAGED_LINES_SCHEMA, TIMESTAMP, columns
from tests.support import NOW, make_df, values


def make_pairs_df(spark, left_col, right_col, pairs):
    return make_df(
        spark,
        columns(**{left_col: LONG, right_col: LONG}),
        ({left_col: a, right_col: b} for a, b in pairs),
    )


def reference_component_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return sorted((node, root) for node, root in roots.items() if node != root)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1999, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    assert values(
        find_component_roots(make_pairs_df(spark, "a", "b", edges))
    ) == reference_component_roots(edges)


def test_connected_components_of_empty_graph(spark):
    assert find_component_roots(make_pairs_df(spark, "a", "b", [])).isEmpty()


@pytest.mark.parametrize(
    "items_per_block, baskets_per_slice", [(512, 10**6), (7, 10**6), (7, 9)]
)
def test_cooccurrence_counts_are_independent_of_tile_size(
    spark, items_per_block, baskets_per_slice
):
    rng = random.Random(6)
    baskets = [{0, *rng.sample(range(40), rng.randint(0, 8))} for _ in range(120)] + [
        set(range(900))
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 3
    )

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = count_cooccurrences(
        make_pairs_df(spark, "basket", "item", basket_items),
        3,
        items_per_block,
        baskets_per_slice,
    )
    assert values(result_df) == expected


def test_cooccurrences_in_large_baskets_are_counted_in_batches(spark):
    basket_items_df = make_pairs_df(
        spark,
        "basket",
        "item",
        ((basket, item) for basket in range(30) for item in range(300)),
    )
    assert values(
        count_cooccurrences(basket_items_df, 3).groupBy("baskets_both").count()
    ) == [(30, 300 * 299 // 2)]


@pytest.mark.parametrize("runs", [0, 1, 25])
def test_forward_asof_join_across_days_and_years(spark, runs):
    rng = random.Random(runs)

    def generate_timestamp():
        return NOW + timedelta(
            days=rng.choice([0, 0, 1, 40, 400, 2000]), hours=rng.randint(-30, 30)
        )

    run_times = [generate_timestamp() for _ in range(runs)] * 2
    event_times = sorted(generate_timestamp() for _ in range(300))
    events_df = make_df(
        spark,
        columns(time=TIMESTAMP),
        ({"time": time} for time in [None, *event_times]),
    )
    timeline_df = make_df(
        spark, columns(run=TIMESTAMP), ({"run": run} for run in run_times)
    )
    expected = [
        (time, min((run for run in run_times if run >= time), default=None))
        for time in event_times
    ]
    assert values(with_next_timestamp(events_df, "time", timeline_df, "run")) == [
        (None, None),
        *expected,
    ]


def test_content_digests_depend_on_order_and_line_breaks_but_ignore_header(spark):
    body = [str(number) for number in range(40)]
    files = {
        "original": ["header", *body],
        "copy": ["other header", *body],
        "swapped": ["header", *body[:-2], body[-1], body[-2]],
        "rewrapped": ["header", "01", "", *body[2:]],
        "longer": ["header", *body, ""],
        "header only": ["header"],
    }
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    result_df = compute_content_digests(
        make_df(spark, STAGED_LINES_SCHEMA, rows).repartition(3), fan_in=3
    )
    digests = {
        name: bytes(digest) for name, digest in values(result_df, "file_name", "digest")
    }
    assert digests.pop("copy") == digests["original"]
    assert len(set(digests.values())) == len(digests) == 4
