"""Account histories, merged deliveries and the transaction store on small made-up rows."""

import datetime as dt
import math
import random

import pytest

from spark_features.operators.records import merge_deliveries, probable_repeats
from spark_features.plans import store
from spark_features.plans.history import account_history

START = dt.datetime(2026, 1, 1)
TXN = "transaction_id bigint, txn_ts timestamp, user_id bigint, amount double, ingest_ts timestamp"


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def busy_account(spark):
    """Account 1 holds a third of the rows; instants repeat, and so do some records."""
    rng = random.Random(4)
    rows = []
    for i in range(900):
        user = 1 if i % 3 == 0 else rng.choice([None, *range(2, 40)])
        amount = rng.choice([None, math.nan, 0.0, -0.0, 5.0, 7.5, rng.random() * 100])
        when = at(rng.randrange(0, 6000, 5))
        rows.append((i, when, user, amount, when))
        if i % 20 == 0:
            rows.append((i, when, user, 1.0, when + dt.timedelta(days=3)))
    return rows


def test_history_equals_brute_force(spark, busy_account):
    got = {r["transaction_id"]: r for r in account_history(spark.createDataFrame(busy_account, TXN)).collect()}
    latest = {}
    for i, when, user, amount, seen in busy_account:
        latest[i] = max(latest.get(i, (seen, when, user, amount)), (seen, when, user, amount), key=lambda r: r[0])
    assert len(got) == len(latest)
    for i, (_, when, user, _) in latest.items():
        past = [r for r in latest.values() if r[2] == user and r[1] < when] if user is not None else None
        row = got[i]
        if past is None:
            assert (row["num_past_txns"], row["avg_past_amount"], row["txns_last_day"]) == (None, None, None)
            continue
        amounts = [r[3] for r in past if r[3] is not None and not math.isnan(r[3])]
        assert row["num_past_txns"] == len(past)
        assert row["txns_last_day"] == sum(when - r[1] <= dt.timedelta(days=1) for r in past)
        assert row["avg_past_amount"] == (pytest.approx(sum(amounts) / len(amounts)) if amounts else None)


def test_repeats_equal_brute_force(spark, busy_account):
    """Ids repeat here, so the latest earlier transaction is often one of the same id."""
    txns = {(i % 200, when): (user, amount) for i, when, user, amount, _ in busy_account}
    rows = [(i, when, user, amount, when) for (i, when), (user, amount) in txns.items()]
    got = {(r["transaction_id"], r["txn_ts"]): (r["earlier_transaction_id"], r["earlier_txn_ts"]) for r in probable_repeats(spark.createDataFrame(rows, TXN)).collect()}
    want = {}
    for i, when, user, amount, _ in rows:
        matches = [
            (w, j) for j, w, u, a, _ in rows
            if user is not None and u == user and a is not None and a == amount and j != i and (w, j) < (when, i) and when - w <= dt.timedelta(minutes=10)
        ]
        if matches:
            want[i, when] = max(matches)[::-1]
    assert got == want and len(want) > 20


def test_merge_takes_later_record_whole(spark):
    main = spark.createDataFrame([(1, at(0), 5, 10.0, at(10), 1.5), (2, at(0), 5, 10.0, at(90), 2.5), (3, at(0), 5, 1.0, at(1), 3.5)], TXN + ", avg_past_amount double")
    late = spark.createDataFrame([(1, at(0), None, 8.0, at(10), "web"), (2, at(0), 6, 8.0, at(20), "pos"), (4, at(0), 7, 2.0, at(1), None)], TXN + ", channel string")
    once = merge_deliveries(main, late)
    rows = {r["transaction_id"]: (r["user_id"], r["amount"], r["avg_past_amount"], r["channel"]) for r in once.collect()}
    assert rows == {1: (None, 8.0, 1.5, "web"), 2: (5, 10.0, 2.5, "pos"), 3: (5, 1.0, 3.5, None), 4: (7, 2.0, None, None)}
    assert sorted(merge_deliveries(once, late, from_delivery=["channel"]).collect()) == sorted(once.collect())


@pytest.fixture()
def new_store(spark, scratch):
    path = f"{scratch}/store"
    day = 24 * 60
    store.create_store(path, spark.createDataFrame([(i, at(i * day), 1, 1.0, at(i * day)) for i in range(4)], TXN))
    late = spark.createDataFrame([(1, at(day), 1, 9.0, at(5 * day)), (9, at(day), 2, 9.0, at(day)), (8, at(7 * day), 2, 9.0, at(9 * day))], TXN)
    want = {(0, 1.0), (1, 9.0), (2, 1.0), (3, 1.0), (9, 9.0), (8, 9.0)}
    return path, late, want


def contents(spark, path):
    return [(r["transaction_id"], r["amount"]) for r in store.read_store(spark, path).collect()]


def test_store_rewrites_only_touched_days(spark, new_store):
    path, late, want = new_store
    before = set(store.read_store(spark, path).inputFiles())
    assert store.merge_into_store(spark, path, late, "late") == 2
    after = set(store.read_store(spark, path).inputFiles())
    assert {f for f in before if "2026-01-02" not in f} <= after and not {f for f in before if "2026-01-02" in f} & after
    assert sorted(contents(spark, path)) == sorted(want)
    assert store.merge_into_store(spark, path, late, "late") == 2 and store.merge_into_store(spark, path, late, "late again") == 2
    assert sorted(contents(spark, path)) == sorted(want)
    assert store.merge_into_store(spark, path, late.where("false"), "nothing") == 0


@pytest.mark.parametrize("stop", ["while the days are staged", "while the days are replaced"])
def test_store_merge_can_be_finished_after_a_stop(spark, new_store, monkeypatch, stop):
    path, late, want = new_store
    write = store._write

    def stopped(df, target, mode):
        if stop == "while the days are staged":
            raise KeyboardInterrupt
        if mode == "overwrite":  # the old days are gone, and only some of the new ones are there
            write(df.where("transaction_id = 8").unionByName(df.where("transaction_id = 9")), target, mode)
            raise KeyboardInterrupt
        write(df, target, mode)

    monkeypatch.setattr(store, "_write", stopped)
    with pytest.raises(KeyboardInterrupt):
        store.merge_into_store(spark, path, late, "late")
    monkeypatch.undo()
    store.merge_into_store(spark, path, late, "late")
    assert sorted(contents(spark, path)) == sorted(want)
