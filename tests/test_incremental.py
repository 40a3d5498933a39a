"""Loads that repeat: merging into Silver, quarantined messages, snapshot tables and large cuts of an export."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from revlens.operators import layers, messages
from revlens.plans import layers as jobs
from revlens.plans.ingest import silver_table
from revlens.schemas import ENVELOPE_SCHEMA, SILVER_SCHEMA

DAY = dt.datetime(2024, 3, 1, 9)


def _silver(spark, rows):
    # made-up reviews: (app_id, text, votes)
    rows = [(DAY, "u_1", "game_review", app, f"App {app}", text, 1, votes, 1) for app, text, votes in rows]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_merge_keeps_landed_rows_and_adds_new_keys(spark):
    landed = _silver(spark, [(1, "a solid game", 5), (1, "a solid game", 5), (None, "no app id here", 1), (2, "short", 9)])
    new = _silver(spark, [(1, "a solid game", 0), (None, "no app id here", 7), (1, "A solid game", 2), (3, "another one", 3), (3, "another one", 3)])
    merged = layers.merge_reviews(landed, new)
    got = {(r.app_id, r.review_text, r.review_votes) for r in merged.collect()}
    assert got == {(1, "a solid game", 5), (None, "no app id here", 1), (2, "short", 9), (1, "A solid game", 2), (3, "another one", 3)}
    assert merged.count() == 5
    assert merged.columns == landed.columns
    again = layers.merge_reviews(merged, new)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
    nothing = landed.limit(0)
    assert layers.merge_reviews(nothing, nothing).count() == 0


def test_second_load_of_the_same_topic_changes_nothing(spark, sf001, workdir):
    first = jobs.merge_silver(spark, sf001, workdir)
    second = jobs.merge_silver(spark, sf001, workdir)
    assert sorted(first.inputFiles()) != sorted(second.inputFiles())
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    keys = ["app_id", "review_text"]
    decoded = messages.decode_messages(spark.read.parquet(f"{sf001}/review_topic.parquet"))
    expected = silver_table(spark, sf001).select(keys).union(layers.filter_reviews(decoded).select(keys)).distinct()
    assert first.count() == expected.count() == first.select(keys).distinct().count()
    landed = silver_table(spark, sf001).select(keys).distinct()
    kept = first.join(landed.withColumnsRenamed({k: f"l_{k}" for k in keys}), F.expr("app_id <=> l_app_id and review_text = l_review_text")).select(first.columns)
    assert kept.count() == landed.count() and kept.exceptAll(silver_table(spark, sf001).select(first.columns)).count() == 0


def _message(**fields):
    return json.dumps({"app_id": 5, "review_text": "a fine little game", "review_score": 1} | fields)


# Made-up topic values, some deliberately corrupted, with the reason that each is expected to have.
VALUES = [
    (None, "no_value"),
    ("", "not_json"),
    ("plain text", "not_json"),
    ('{"app_id": 5', "not_json"),
    (_message() + ' {"x": 1}', "not_json"),
    (_message() + "] {}", "not_json"),
    (_message() + "} {}", "not_json"),
    (_message() + ', "message": {}', "not_json"),
    (f"[{_message()}]", "not_json"),
    ("{}", "no_text"),
    (_message(review_text=None, review_score=7), "no_text"),
    (_message(review_text="   short    "), "short_text"),
    (_message(review_score="positive"), "bad_score"),
    (_message(review_score=0), "bad_score"),
    (_message(app_id="x", timestamp="soon"), None),
    (f" \n{_message(review_text='braces } { ] [ in text')}\t", None),
]


def test_each_message_is_either_kept_or_quarantined(spark):
    rows = [(None, v if v is None else v.encode(), "reviews", 0, i, DAY, 0) for i, (v, _) in enumerate(VALUES)]
    topic = spark.createDataFrame([*rows, rows[1]], ENVELOPE_SCHEMA)
    found = messages.quarantined(topic).collect()
    assert sorted((r.offset, r.reason) for r in found) == sorted([(i, reason) for i, (_, reason) in enumerate(VALUES) if reason] + [(1, "not_json")])
    assert all((None if r.value is None else bytes(r.value).decode()) == VALUES[r.offset][0] for r in found)
    kept = layers.filter_reviews(messages.decode_messages(topic)).collect()
    assert sorted(r.offset for r in kept) == [i for i, (_, reason) in enumerate(VALUES) if reason is None]
    present = {r.required_key: r.present for r in messages.contract_report(topic).collect()}
    assert present["app_id"] == sum(reason in ("no_text", "short_text", "bad_score", None) and v != "{}" for v, reason in VALUES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_completes_the_filter_on_stored_topics(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    ids = ["partition", "offset"]
    both = jobs.quarantine_messages(spark, tables).select(ids).union(jobs.filter_reviews(spark, tables).select(ids))
    topic = spark.read.parquet(f"{tables}/review_topic.parquet").select(ids)
    assert both.exceptAll(topic).count() == 0 and topic.exceptAll(both).count() == 0
