"""Formats that pseudonyms cover.  All numbers and secrets are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from riskwise.llm import pseudonyms, queries

CHANGE, RESTORE = pseudonyms.replacer(b"test key"), pseudonyms.replacer(b"test key", back=True)


@pytest.mark.parametrize("value", [
    "3782 822463 10005", "4111-1111-1111-1111", "3056 930902 5904", "+44 20 7946 0958", "+442079460958",
    "+33 1 23 45 67 89", "+49 (0) 30 123456", "+1 (212) 555-0199", "password = \"hunter2!x\"", "API_KEY: 'AbC-99_zz'",
    '{"token": "0123456789abcdef0123"}', 'PWD="abcdefgh"', 'secret = "' + "a1" * 64 + '"'])
def test_personal_values_change_within_their_format_and_return(value):
    changed, count = CHANGE(f"Note {value} here")
    shape = lambda text: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "a" if '"' in value else "9", text)))
    assert count == 1 and value not in changed and shape(changed) == shape(f"Note {value} here")
    assert RESTORE(changed) == (f"Note {value} here", 1)


@pytest.mark.parametrize("text", [
    "+5 10 20", "2020 202120 20222", 'password = "short"', 'the secret of 1999: it is "goodness" itself', "x+12345678"])
def test_other_text_stays(text):
    assert CHANGE(text) == (text, 0)


def test_adjoining_values_return():
    rng = random.Random(1)
    parts = ["+44 ", "20 ", "7946 ", "0958", "4111 ", "(0) ", "12.3.", "1999-02-03", ' "', 'password = "', 'abc9def"',
             "@x.com", " ", "-", "1", "3782 822463 10005", 'token="']
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=8))
        assert RESTORE(CHANGE(text)[0])[0] == text


def test_key_comes_from_the_session(spark, tmp_path):
    texts = spark.createDataFrame([(1, "Call +44 20 7946 0958"), (2, None)], "doc_id long, text string")
    texts.write.parquet(f"{tmp_path}/documents.parquet")
    run = lambda: {r.doc_id: r.text for r in queries.pseudonymised(spark, str(tmp_path)).collect()}
    spark.conf.set("riskwise.pseudonymKey", "one")
    try:
        first = run()
        assert first == run() and first[2] is None
        spark.conf.set("riskwise.pseudonymKey", "two")
        assert run()[1] != first[1]
    finally:
        spark.conf.unset("riskwise.pseudonymKey")
    assert run()[1] != run()[1]    # without a key nothing can be turned back
