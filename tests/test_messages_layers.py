"""Topic decoding, audits and the batch layers."""

import datetime as dt
import json

from pyspark.sql import functions as F

from revlens.operators import layers, messages
from revlens.plans import layers as layer_jobs
from revlens.schemas import ENVELOPE_SCHEMA

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _msg(**kw):
    base = {
        "timestamp": "2024-01-01T10:00:00+00:00",
        "user_id": "u_1",
        "event_type": "game_review",
        "app_id": 7,
        "app_name": "Gamma",
        "review_text": "a fine little game",
        "review_score": 1,
        "review_votes": 2,
    }
    base.update(kw)
    return json.dumps(base, ensure_ascii=False)


def _envelope(spark, values):
    # Made-up topic records: (value text or None, partition, offset, broker time).
    rows = [
        (None, None if v is None else v.encode("utf-8"), "reviews", p, o, T0 + dt.timedelta(seconds=s), 0)
        for v, p, o, s in values
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_decode_nulls_only_bad_fields(spark):
    env = _envelope(
        spark,
        [
            (_msg(), 0, 0, 0),
            (_msg(review_score="positive", app_id="123x", review_votes="lots"), 0, 1, 1),
            (_msg(timestamp="yesterday", extra="ignored"), 0, 2, 2),
            ('{"timestamp": "2024-01-01T00:00:00+00:00", "app_id": 5', 1, 0, 3),
            ("not json at all", 1, 1, 4),
            (None, 1, 2, 5),
            (_msg(app_id=99999999999, timestamp="2024-01-01T12:00:00+02:00"), 2, 5, 12),
        ],
    )
    rows = {(r["partition"], r["offset"]): r for r in messages.decode_messages(env).collect()}
    ok = rows[(0, 0)]
    assert ok["timestamp"] == dt.datetime(2024, 1, 1, 10, 0) and ok["app_id"] == 7
    bad = rows[(0, 1)]
    assert bad["review_score"] is None and bad["app_id"] is None and bad["review_votes"] is None
    assert bad["review_text"] == "a fine little game"
    assert rows[(0, 2)]["timestamp"] is None and rows[(0, 2)]["app_id"] == 7
    for key in ((1, 0), (1, 1), (1, 2)):
        r = rows[key]
        assert all(r[f] is None for f in ("timestamp", "user_id", "app_id", "review_text", "review_score"))
        assert r["kafka_timestamp"] is not None
    shifted = rows[(2, 5)]
    assert shifted["app_id"] is None and shifted["timestamp"] == dt.datetime(2024, 1, 1, 10, 0)


def test_contract_report_counts_keys(spark):
    no_user = json.loads(_msg())
    del no_user["user_id"]
    env = _envelope(
        spark,
        [(_msg(), 0, 0, 0), (json.dumps(no_user), 0, 1, 1), (_msg(user_id=None), 0, 2, 2), ("oops", 0, 3, 3), (None, 0, 4, 4)],
    )
    got = {r["required_key"]: (r["present"], r["missing"]) for r in messages.contract_report(env).collect()}
    assert got == {"timestamp": (3, 2), "user_id": (2, 3), "event_type": (3, 2), "app_id": (3, 2)}


def test_volume_and_throughput(spark):
    env = _envelope(spark, [(_msg(), 0, 0, 0), (_msg(), 0, 5, 3), (_msg(), 1, 0, 9), (_msg(), 1, 1, 10), (None, 1, 2, 35)])
    vol = {r["partition"]: (r["end_offset"], r["messages"]) for r in messages.topic_volume(env).collect()}
    assert vol == {0: (6, 2), 1: (3, 3)}
    tp = {r["window_start"]: (r["messages"], r["per_second"]) for r in messages.topic_throughput(env).collect()}
    assert tp == {
        T0: (3, 0.3),
        T0 + dt.timedelta(seconds=10): (1, 0.1),
        T0 + dt.timedelta(seconds=30): (1, 0.1),
    }


def test_filter_trims_spaces_only(spark):
    env = _envelope(
        spark,
        [
            (_msg(review_text="  too short  "), 0, 0, 0),
            (_msg(review_text="exactly 10"), 0, 1, 0),
            (_msg(review_text="\ttoo short"), 0, 2, 0),
            (_msg(review_text="a long enough text", review_score=5), 0, 3, 0),
            (_msg(review_text=None), 0, 4, 0),
        ],
    )
    kept = layers.filter_reviews(messages.decode_messages(env)).collect()
    assert sorted(r["offset"] for r in kept) == [1, 2]


def test_dedup_is_deterministic_and_keeps_null_key(spark):
    rows = [
        (dt.datetime(2024, 1, 2), "u", "e", 1, "A", "same text here", 1, 0, 1),
        (dt.datetime(2024, 1, 1), "u", "e", 1, "A", "same text here", -1, 0, 0),
        (None, "u", "e", 1, "A", "same text here", 1, 0, 1),
        (dt.datetime(2024, 1, 3), "u", "e", None, "A", "same text here", 1, 0, 1),
        (dt.datetime(2024, 1, 4), "u", "e", None, "A", "same text here", 1, 0, 1),
        (dt.datetime(2024, 1, 3), "u", "e", 1, "A", "Same text here", 1, 0, 1),
    ]
    df = spark.createDataFrame(
        rows,
        "timestamp timestamp, user_id string, event_type string, app_id int, app_name string,"
        " review_text string, review_score int, review_votes int, label int",
    )
    out = layers.dedup_reviews(df.repartition(3)).collect()
    assert len(out) == 3
    by_key = {(r["app_id"], r["review_text"]): r for r in out}
    assert by_key[(1, "same text here")]["timestamp"] == dt.datetime(2024, 1, 1)
    assert by_key[(None, "same text here")]["timestamp"] == dt.datetime(2024, 1, 3)


def test_batch_layers_invariants(spark, sf0001, workdir):
    paths = layer_jobs.run_layers(spark, f"{sf0001}/review_topic.parquet", workdir)
    topic = spark.read.parquet(f"{sf0001}/review_topic.parquet")
    bronze = spark.read.parquet(paths["bronze"])
    silver = spark.read.parquet(paths["silver"])
    gold = spark.read.parquet(paths["gold"])
    assert bronze.count() == topic.count()
    kept = layers.filter_reviews(messages.decode_messages(topic))
    assert silver.count() == kept.select("app_id", "review_text").distinct().count()
    assert gold.agg(F.sum("total_reviews")).first()[0] == silver.count()
    assert gold.agg(F.sum(F.col("positive_count") + F.col("negative_count"))).first()[0] == silver.count()
    again = layer_jobs.run_layers(spark, f"{sf0001}/review_topic.parquet", workdir)
    assert spark.read.parquet(again["bronze"]).count() == topic.count()


def test_message_lateness_per_broker_date(spark):
    env = _envelope(
        spark,
        [
            (_msg(), 0, 0, 0),  # two hours late
            (_msg(timestamp="2024-01-01T11:59:30+00:00"), 0, 1, 0),  # 30 s late
            (_msg(timestamp="2023-12-30T12:00:00+00:00"), 0, 2, 0),  # two days late
            (_msg(timestamp="2024-01-01T12:05:00+00:00"), 0, 3, 0),  # event time ahead of the broker
            (None, 0, 4, 0),
            (_msg(timestamp="not a time"), 0, 5, 0),
            (_msg(timestamp="2024-01-01T11:59:30+00:00"), 1, 0, 86400),  # next broker day
        ],
    )
    got = {r.broker_date.day: r.asDict() for r in messages.message_lateness(messages.decode_messages(env)).collect()}
    assert {k: (v["messages"], v["with_event_time"], v["late_60s"], v["late_3600s"], v["late_86400s"]) for k, v in got.items()} == {
        1: (6, 4, 2, 2, 1),
        2: (1, 1, 1, 1, 1),
    }
    assert got[1]["max_lateness_seconds"] == 2 * 86400
    assert got[2]["max_lateness_seconds"] == 86400 + 30


def test_replayed_messages_counts_copies_at_other_positions(spark):
    a, b = _msg(user_id="u_a"), _msg(user_id="u_b")
    env = _envelope(
        spark,
        [
            (a, 0, 0, 0),  # first copy of a
            (a, 0, 0, 0),  # the same record read twice: not a replay
            (a, 1, 5, 30),  # replay of a, 30 s later
            (a, 0, 9, 86400 + 60),  # replay of a on the next broker day
            (b, 1, 6, 10),  # only copy of b
            (None, 1, 7, 10),
            (None, 1, 8, 10),  # null values are never replays
        ],
    )
    got = {(r.partition, r.broker_date.day): (r.messages, r.replays, r.max_gap_seconds) for r in messages.replayed_messages(env).collect()}
    assert got == {
        (0, 1): (2, 0, None),
        (1, 1): (4, 1, 30.0),
        (0, 2): (1, 1, 86460.0),
    }


def test_text_after_the_object_is_no_message(spark):
    # made-up broken values: a second text follows the object
    env = _envelope(spark, [('{"app_id": 5} xyz', 0, 0, 0), ('{"app_id": 5} \n', 0, 1, 1)])
    assert sorted(str(r["app_id"]) for r in messages.decode_messages(env).collect()) == ["5", "None"]
    present = {r["required_key"]: r["present"] for r in messages.contract_report(env).collect()}
    assert present["app_id"] == 1
