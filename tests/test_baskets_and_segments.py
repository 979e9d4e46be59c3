"""Product sets, visitor segments and deliveries, checked by their definitions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from eventlens.plans import clickstream, orders, sensors
from eventlens.sinks.writers import RowSink


@pytest.mark.parametrize("one_in", [50, 7])
def test_product_sets_match_counting_all_subsets(spark, sf01, odd, one_in):
    for base in (sf01, odd):
        baskets = defaultdict(set)
        for r in orders.order_ingest(spark, base).collect():
            baskets[r.user, r.rowtime // 86_400_000].add(r["product"])
        want, size, level = {}, 1, True
        singles = Counter(p for b in baskets.values() for p in b)
        # No set holds a product that is too rare alone.
        common = {p for p, n in singles.items() if n * one_in >= len(baskets)}
        while level:
            counts = Counter(s for b in baskets.values() for s in combinations(sorted(b & common), size))
            level = {s: n for s, n in counts.items() if n * one_in >= len(baskets)}
            want |= level
            size += 1
        got = {tuple(r.products): r.baskets for r in orders.order_product_sets(spark, base, one_in).collect()}
        assert got == want and want


def test_visitors_are_in_the_segment_of_the_nearest_centre(spark, sf01):
    rows = clickstream.visitor_segments(spark, sf01).collect()
    point = lambda r: tuple(math.log1p(r[k]) for k in ("pv", "cart", "fav", "buy"))
    groups = defaultdict(list)
    for r in rows:
        groups[r.segment].append(point(r))
    centres = {s: [sum(x) / len(own) for x in zip(*own)] for s, own in groups.items()}
    assert sorted(centres) == [1, 2, 3, 4, 5]
    assert sorted(centres.values(), key=lambda c: c[0]) == [centres[s] for s in range(1, 6)]
    astray = sum(math.dist(point(r), centres[r.segment]) > min(math.dist(point(r), c) for c in centres.values()) + 1e-6 for r in rows)
    assert astray * 100 <= len(rows) == len({r.user_id for r in rows})


def test_few_different_visitors_are_a_segment_each(spark, scratch):
    """Made-up clicks of three kinds of visitors."""
    clicks = [(user, 1, 1, b, 1) for user in range(9) for b in ["pv"] * (user % 3) + ["buy"]]
    schema = "user_id long, item_id long, category_id int, behavior string, ts long"
    spark.createDataFrame(clicks, schema).write.parquet(f"{scratch}/user_behavior.parquet")
    assert {r.user_id: r.segment for r in clickstream.visitor_segments(spark, scratch).collect()} == {u: u % 3 + 1 for u in range(9)}


class Refusing(RowSink):
    """Takes every row but one."""

    def process(self, row) -> None:
        if row.line_no == self.refused:
            raise ValueError("refused")

    refused = -1


def test_sink_has_taken_what_the_query_returns(spark, sf01):
    want = sensors.readings(spark, sf01).select("line_no", "id", "timestamp", "temperature").collect()
    assert sorted(sensors.sensor_custom_sink(spark, sf01, Refusing()).collect()) == sorted(want)
    sink = Refusing()
    sink.refused = want[0].line_no
    with pytest.raises(Exception, match="refused"):
        sensors.sensor_custom_sink(spark, sf01, sink).collect()
