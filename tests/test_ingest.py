"""Raw export validation and normalisation on hand-written records."""

import csv
import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions.parsing import DECIMAL_PATTERN, is_numeric
from revlens.operators import layers, messages
from revlens.plans.ingest import publish_export
from revlens.sources.topic import read_topic_batch

DEFAULT_TS = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
LONG_A = "x" * 500 + "A"
LONG_B = "x" * 500 + "B"
# Made-up review records, written as a CSV export with a header.
RECORDS = [
    ("10", "Alpha", "Great fun, LOVED it!!", "1", "3", "1704067200"),
    ("10", "Alpha", "Great fun, LOVED it!!", "-1", "0", "1704153600"),
    ("20", "Beta", "Great fun, LOVED it!!", "5", "", "1704067200.9"),
    ("10", "Alpha", "crashes on every launch", "0", "7", "1704153599"),
    ("10", "Alpha", "  too short  ", "1", "0", "1704067200"),
    ("20", "Beta", "exactly 10", "-1", "0", "soon"),
    ("20", "", "the name is missing", "1", "0", "1704067200"),
    ("20", "Beta", "N/A", "1", "0", "1704067200"),
    ("20", "Beta", "score is not a number", "good", "0", "1704067200"),
    ("20", "Beta", 'says "hi"\nthen quits', "1", "1", ""),
    ("10", "Alpha", LONG_A, "1", "0", "1704153600"),
    ("10", "Alpha", LONG_B, "1", "0", "1704153601"),
]
HEADER = ("app_id", "app_name", "review_text", "review_score", "review_votes", "timestamp_created")


@pytest.fixture()
def export_csv(workdir):
    path = os.path.join(workdir, "export.csv")
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow(HEADER)
        w.writerows(RECORDS)
    return path


def test_round_trip_to_gold(spark, export_csv, workdir):
    topic = os.path.join(workdir, "topic")
    summary = publish_export(spark, export_csv, topic, export_fmt="csv", default_ts=DEFAULT_TS)
    assert summary["accepted"] == 9 and summary["rejected"] == 3
    envelope = read_topic_batch(spark, topic)
    assert envelope.count() == 9
    decoded = messages.decode_messages(envelope)
    silver = layers.to_silver(decoded)
    assert silver.count() == 6
    gold = {
        (r["review_date"], r["app_id"], r["app_name"]): (r["total_reviews"], r["positive_count"], r["negative_count"])
        for r in layers.daily_stats(silver).collect()
    }
    assert gold == {
        (None, 20, "Beta"): (1, 0, 1),
        (dt.date(2024, 1, 1), 10, "Alpha"): (2, 1, 1),
        (dt.date(2024, 1, 1), 20, "Beta"): (1, 1, 0),
        (dt.date(2024, 1, 2), 10, "Alpha"): (1, 1, 0),
        (dt.date(2024, 2, 1), 20, "Beta"): (1, 1, 0),
    }


def _python_numeric(s):
    import math
    import re

    if s is None or not re.match(DECIMAL_PATTERN, s):
        return False
    return math.isfinite(float(s.strip()))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet="0123456789+-.eE xa\t", max_size=8), st.none()), min_size=1, max_size=30))
def test_numeric_test_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_numeric(F.col("v"))).collect()]
    assert got == [_python_numeric(v) for v in values]
