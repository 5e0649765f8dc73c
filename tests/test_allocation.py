"""Offers within limits: small cases against the best assignment, and the rules on every result."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import pytest

from promorank.operators.allocation import offers_within_limits, open_candidates
from promorank.sources.tables import Tables

FORM = "customer_id long, offer_id long, score double, room long"


def best_total(rows, n):
    """The greatest total score, found by trying every choice of every customer."""
    rooms = {o: room for _, o, _, room in rows}
    offers = sorted(rooms)
    lists = defaultdict(dict)
    for c, o, score, _ in rows:
        lists[c][o] = score
    customers = sorted(lists)

    @cache
    def best(k, left):
        if k == len(customers):
            return 0.0
        free = [o for o in lists[customers[k]] if left[offers.index(o)] > 0]
        return max(sum(lists[customers[k]][o] for o in some)
                   + best(k + 1, tuple(x - (o in some) for o, x in zip(offers, left)))
                   for size in range(min(n, len(free)) + 1) for some in combinations(free, size))

    return best(0, tuple(len(customers) if rooms[o] is None else rooms[o] for o in offers))


def check_rules(rows, found, n):
    """Limits hold, and a candidate is missing only where its offer is full or its customer has better ones."""
    given, own = Counter(r.offer_id for r in found), defaultdict(list)
    for r in found:
        own[r.customer_id].append(r)
    for mine in own.values():
        mine.sort(key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, len(mine) + 1)) and len(mine) <= n
        assert mine == sorted(mine, key=lambda r: (-r.score, r.offer_id))
    rooms = {o: room for _, o, _, room in rows}
    assert all(r.room_left == (None if rooms[r.offer_id] is None else rooms[r.offer_id] - given[r.offer_id])
               and (r.room_left is None or r.room_left >= 0) for r in found)
    got = {(r.customer_id, r.offer_id) for r in found}
    assert len(got) == len(found)
    for c, o, score, room in rows:
        full = room is not None and given[o] >= room
        assert (c, o) in got or full or (len(own[c]) == n and min(r.score for r in own[c]) >= score)


@pytest.mark.parametrize("seed,n", [(1, 1), (2, 2), (3, 2)])
def test_small_cases_match_the_best_assignment(spark, seed, n):
    draw = random.Random(seed)
    rooms = {o: draw.choice([0, 1, 1, 2, 3, None]) for o in range(5)}
    rows = [(c, o, draw.choice([0.0, 0.2, 0.5, 0.5, draw.random()]), room)
            for c in range(7) for o, room in rooms.items() if draw.random() < 0.8]
    found = offers_within_limits(spark.createDataFrame(rows, FORM), n).collect()
    check_rules(rows, found, n)
    assert sum(r.score for r in found) >= 0.99 * best_total(rows, n) - 1e-9


def test_customers_without_scarce_offers_get_their_best(spark):
    rows = [(1, 1, 0.5, None), (1, 2, 0.7, 5), (1, 3, 0.1, None), (2, 1, 0.0, None)]
    found = offers_within_limits(spark.createDataFrame(rows, FORM), 2).collect()
    assert {(r.customer_id, r.offer_id, r.room_left) for r in found} == {(1, 2, 4), (1, 1, None), (2, 1, None)}
    assert offers_within_limits(spark.createDataFrame([], FORM), 2).count() == 0


def test_limits_count_earlier_redemptions_once(spark):
    scores = spark.createDataFrame(
        [(1, 1, 0.5), (1, 1, 0.5), (2, 1, 0.4), (2, 2, 1.5), (3, 2, 0.2), (3, 9, 0.2), (4, 2, None)],
        "customer_id long, offer_id long, score double")
    offers = spark.createDataFrame([(1, 5, 2), (2, None, None)],
                                   "offer_id long, max_redemptions int, max_per_customer int")
    redeemed = spark.createDataFrame([(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 2)],
                                     "redemption_id long, offer_id long, customer_id long")
    found = open_candidates(scores, offers, redeemed).collect()
    assert {tuple(r) for r in found} == {(2, 1, 0.4, 2), (3, 2, 0.2, None)}
