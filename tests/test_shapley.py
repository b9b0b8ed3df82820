"""Shapley credit by hand and against its definition."""

import itertools
import math
import random

from touchline.operators.shapley import shapley_attribution

COLUMNS = "opportunity_id string, channel_name string, deal_amount double, is_won boolean"


def test_credit_of_two_deals(spark):
    touches = [("o1", "Email", 300.0, True), ("o1", "Email", 300.0, True), ("o1", "Direct", 300.0, True), ("o1", None, 300.0, True), ("o2", "Email", 50.0, False)]
    got = {r.channel_name: tuple(r)[1:] for r in shapley_attribution(spark.createDataFrame(touches, COLUMNS)).collect()}
    assert got == {"Email": (150.0, 150 / 350, 2, 1), "Direct": (100.0, 100 / 350, 1, 1), "(unknown)": (100.0, 100 / 350, 1, 1)}


def test_more_channels_than_coalitions_can_be_listed_for(spark):
    touches = [("o1", f"channel {k}", 400.0, True) for k in range(40)]
    assert {r.attributed_revenue for r in shapley_attribution(spark.createDataFrame(touches, COLUMNS)).collect()} == {10.0}


def test_credit_is_the_mean_marginal_contribution(spark):
    rng, names = random.Random(11), ["Direct", "Email", "Paid Search", "Referral"]
    deals = {f"o{k}": (set(rng.sample(names, rng.randint(1, 4))), float(rng.randint(1, 900))) for k in range(60)}
    touches = [(o, c, amount, True) for o, (channels, amount) in deals.items() for c in channels]
    got = {r.channel_name: r.attributed_revenue for r in shapley_attribution(spark.createDataFrame(touches, COLUMNS)).collect()}
    worth = lambda covered: sum(amount for channels, amount in deals.values() if channels <= set(covered))
    for name in names:
        gains = [worth(order[: order.index(name) + 1]) - worth(order[: order.index(name)]) for order in itertools.permutations(names)]
        assert math.isclose(got[name], sum(gains) / len(gains))
