"""JSON Lines files of the feed: good lines are loaded, broken ones are set aside unchanged. All lines are made up."""

from __future__ import annotations

import pytest

from topicmill.plans.ingest import load_review_files
from topicmill.session import fresh_path
from topicmill.sources.reviews import REVIEW_SCHEMA, read_reviews

GOOD = {
    '{"review_id":"a","stars":5,"text":"one\\u2028 line","date":"2020-01-02T03:04:05.000006Z"}': ("a", 5),
    ' {"review_id":"b","stars":null,"extra":{"stars":"x"}} \r': ("b", None),
    "{}": (None, None),
}
BROKEN = {
    '{"review_id":"c","stars":5,"te': "malformed",
    '{"review_id":"d"}{"review_id":"e"}': "malformed",
    '{"review_id":"f"},{"review_id":"g"}': "malformed",
    '{"review_id":"h"} rest': "malformed",
    '["review_id"]': "malformed",
    "null": "malformed",
    "words": "malformed",
    '{"review_id":"i","stars":"five"}': "wrong_type",
    '{"review_id":"j","stars":4.5}': "wrong_type",
    '{"review_id":7}': "wrong_type",
    '{"review_id":"k","text":{"a":1}}': "wrong_type",
    '{"review_id":"l","date":"yesterday"}': "wrong_type",
    '{"review_id":"m","date":1577934245}': "wrong_type",
    '{"review_id":"n","stars":99999999999}': "wrong_type",
}


def land(spark, lines: list[str]) -> str:
    path = fresh_path(spark, "lines-test")
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(path)
    return path


def test_every_line_is_loaded_or_set_aside(spark):
    out = fresh_path(spark, "load-test")
    loaded = load_review_files(spark, land(spark, [*GOOD, "", " \t", *BROKEN, *BROKEN]), out)
    assert loaded.schema == REVIEW_SCHEMA
    assert sorted(map(str, ((r["review_id"], r["stars"]) for r in loaded.collect()))) == sorted(map(str, GOOD.values()))
    first = loaded.where("review_id = 'a'").selectExpr("text", "unix_micros(date) AS date").first()
    assert tuple(first) == ("one  line", 1_577_934_245_000_006)
    aside = [tuple(r) for r in spark.read.parquet(f"{out}/lines_quarantine").collect()]
    assert sorted(aside) == sorted([*BROKEN.items()] * 2)


def test_files_without_lines(spark):
    assert load_review_files(spark, land(spark, [])).isEmpty()


def test_plain_reader_stops_at_a_broken_line(spark):
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        read_reviews(spark, land(spark, [*GOOD, *BROKEN]), "json").collect()
