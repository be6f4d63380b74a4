"""Generated inputs: the Spark rules agree with their plain-Python statements."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import rules
from leadsmith.operators import records as R

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

LABELS = ["Summary", "summary", "Selling points", "Recommended products", "Engagement strategy",
          "Contact priority", "In summary", "SELLING POINT"]
line = st.one_of(
    st.builds(lambda lab, sep, text: f"{lab}{sep}{text}", st.sampled_from(LABELS), st.sampled_from([":", ": ", " - "]),
              st.text(alphabet="ab: 1209-é ", max_size=12)),
    st.builds(lambda ws, text: f"{ws}-{text}", st.sampled_from(["", " ", "\t"]), st.text(alphabet="xy :7", max_size=8)),
    st.text(alphabet="abc:-17  \r", max_size=10),
)
answer = st.lists(line, max_size=8).map("\n".join)


whole = st.one_of(st.integers(-5, 12), st.integers(-2**66, 2**66), st.integers(-10**45, 10**45),
                  st.sampled_from([2**63, -2**63 - 1, 10**38 - 1, 10**38, 12345678901234567890]))
# Floats in text fields: any magnitude, at most 12 significant digits.
scalar = st.one_of(st.none(), st.booleans(), whole,
                   st.floats(allow_nan=False, allow_infinity=False).map(lambda x: float(f"{x:.12g}")), st.just(-0.0),
                   st.sampled_from(["", "N/A", "Unknown", "0", " 4.5 ", "abc", "0x1p3", "\x014.5", "5d", ".5", "5.", "nan", "-inf", "4,5", "1e2"]),
                   st.text(alphabet="0123456789. ,", max_size=6))
number = st.one_of(st.integers(-5, 12), st.floats(allow_nan=False, allow_infinity=False))
element = st.one_of(scalar, whole, st.lists(st.integers(0, 9), max_size=2),
                    st.dictionaries(st.sampled_from("ba"), st.sampled_from([1, 2.0, "x y", None]), max_size=2))
value = st.one_of(scalar, number, st.lists(element, max_size=4), st.lists(st.one_of(st.none(), st.text(max_size=4), st.integers(0, 3)), max_size=4))
address = st.one_of(st.none(), st.sampled_from(["N/A", ""]),
                    st.lists(st.text(alphabet="ab ,N/A　", max_size=6), min_size=1, max_size=5).map(",".join))


@SETTINGS
@given(st.lists(st.fixed_dictionaries({}, optional={"name": st.one_of(scalar, st.text(max_size=5)),
                                                   "rating": value, "certifications": value,
                                                   "address": address, "phone": scalar, "website": scalar}),
                min_size=1, max_size=40))
def test_record_cleaning(spark, objs):
    texts = [json.dumps(o) for o in objs]
    raw = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "run_id long, seq long, record string")
    got = {r.seq: r.asDict() for r in R.clean_records(raw, F.lit("2025-01-01").cast("timestamp")).collect()}
    for i, t in enumerate(texts):
        want = rules.clean(1, i, rules.parse(t)[1])
        for f in ("id", "name", "rating", "certifications", "city", "state", "phone", "website",
                  "data_quality_score"):
            assert got[i][f] == want[f], (t, f, got[i][f], want[f])


fragment = st.sampled_from(['{', '}', '[', ']', ',', ':', '"a"', '"b"', '1', '-0.5', '1e3', 'true', 'null',
                            'NaN', "'x'", ' ', '\n', '"\\u00e9"', '{"a": 1}', '[1, 2]', '"a": [', 'x'])
json_ish = st.lists(fragment, min_size=0, max_size=10).map("".join)


@SETTINGS
@given(st.lists(json_ish, min_size=1, max_size=60))
def test_strict_parsing(spark, texts):
    raw = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "run_id long, seq long, record string")
    got = {r.seq: (r.status, r.reason) for r in R.parse_elements(raw).collect()}
    for i, t in enumerate(texts):
        status, value = rules.parse(t)
        assert got[i] == (status, None if status == "record" else value), t
