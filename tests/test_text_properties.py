"""Title case and strip against a direct Python statement of the rule, on generated text."""

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.functions.text import strip_text, title_case

ALPHABET = "abcxyzABCXYZéÉßøØñÑäÄλΛжЖ'-_ 3\t\n.,/&"


def _title(s: str) -> str:
    out, prev_letter = [], False
    for ch in s:
        is_letter = unicodedata.category(ch).startswith("L")
        if is_letter and not prev_letter:
            out.append(ch.upper())
        elif is_letter:
            out.append(ch.lower())
        else:
            out.append(ch)
        prev_letter = is_letter
    return "".join(out)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=60, max_size=60))
def test_title_case_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == [_title(t) for t in texts]


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=60, max_size=60))
def test_strip_matches_python_strip(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(strip_text("s")).collect()]
    assert got == [t.strip() for t in texts]
