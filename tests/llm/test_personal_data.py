"""Personal data against a plain search; all of it is made up for the test."""

from __future__ import annotations

import random
import re

from grantlens.llm.personal_data import personal_data


def luhn(digits):
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


digits = lambda m: re.sub("[^0-9]", "", m[0])
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def expected(text):
    return [(m.start(), i, m.end(), k) for i, (k, (p, ok)) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if ok(m)]


def test_known_formats_equal_plain_search(spark):
    rng = random.Random(6)
    parts = ["a.b", "@", "x-1", ".com", "_", "10.0.0.1", ".256", "4111 1111 1111 1111", "4111-1111", "79927398713", "0000000000000", "+49 (30) 1234-56", "+", "7", " ", "😀", "é"]
    texts = [None, "", "7" * 1000, "ab" * 1000, "7 " * 1000, "a." * 1000 + "@"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a@b.c", 2)], "doc_id long, text string, base int")
    rows = personal_data(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = "a@b.c" if r.doc_id is None else texts[r.doc_id]
        assert [tuple(s) for s in r.base] == expected(text), text[:200]


def test_long_texts_take_linear_time(spark):
    texts = ["7" * 100_000, "ab" * 100_000, "7 " * 50_000, "a." * 50_000 + "@", "a@b.c " * 20_000]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: r.base for r in found.collect()}
    assert [len(spans[i]) for i in range(5)] == [0, 0, 0, 0, 20_000]
    assert tuple(spans[4][-1]) == (119_994, 0, 119_999, "email")


def test_learns_identifiers_from_contexts(spark):
    rows = [(i, f"You can reach me at user{i}@mail{i}.example or later.") for i in range(30)]
    rows += [(i, f"The version number {i}.12345 is out.") for i in range(30, 60)]
    rows += [(60, "Please reach me at handle-99182 soon."), (61, "reach me at handle-99182"), (62, None)]
    found = {r.doc_id: r.learned for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[60]] == [(19, 4, 31, "context")] and len(found[61]) == 1
    assert not any(found[i] for i in [*range(60), 62])
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_learns_names_without_digits(spark):
    rows = [(i, f"You can reach me at user{i}@mail{i}.example or at home.") for i in range(30)]
    rows += [(40, "Soon,\nreach ME  at: 😀 mia.walker_uk, please"), (41, "reach me at home"), (42, "reach me at qx7"), (43, "reach me at 12 today")]
    rows += [(44, "they go home"), (44, None), (None, "so reach me at tomcat")]
    rows.append((42, "reach me at qx7"))
    found = personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("size(learned) > 0").collect()
    texts = dict(rows)
    values = [(r.doc_id, [texts[r.doc_id][s.start : s.end] for s in r.learned]) for r in found]
    assert sorted(values, key=repr) == [(40, ["mia.walker_uk"]), (42, ["qx7"]), (42, ["qx7"]), (None, ["tomcat"])]
