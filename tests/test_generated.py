"""Generated inputs checked against plain-Python statements of the rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from riskwise.functions.ip import ip_to_integer


def ip_rule(text):
    """The address rule written directly: strip spaces; a dotted quad of
    1-3 digit groups up to 255, else a decimal number rounded down; at most
    2^32 - 1; anything else is missing."""
    if text is None:
        return None
    s = text.strip(" ")
    if re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", s):
        parts = [int(p) for p in s.split(".")]
        if any(p > 255 for p in parts):
            return None
        v = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    elif re.fullmatch(r"[0-9]+(\.[0-9]+)?", s):
        v = int(s.split(".")[0])
    else:
        return None
    return v if v <= 4294967295 else None


octet = st.integers(0, 320).map(str)
quads = st.tuples(octet, octet, octet, octet).map(".".join)
numbers = st.tuples(st.integers(0, 10 ** 11), st.one_of(st.none(), st.integers(0, 99999))).map(
    lambda t: str(t[0]) if t[1] is None else f"{t[0]}.{t[1]}")
junk = st.text(alphabet=" .0123456789abx-:", max_size=16)
padded = st.tuples(st.sampled_from(["", " ", "  "]), st.one_of(quads, numbers, junk),
                   st.sampled_from(["", " "])).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(padded, st.none()), min_size=200, max_size=200))
def test_ip_parser_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = [r[0] for r in df.select(ip_to_integer("ip")).collect()]
    assert got == [ip_rule(t) for t in texts]
