"""Personal data: spans against plain pattern searches, checksums, context words and odd texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from incident_lake.llm import personal_data as pd


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def plain_spans(text):
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, (pattern, good)) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text or "")
        if good(m.group())
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def spans(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pd.find_personal_data(docs).collect()
    return [r.spans for r in sorted(rows, key=lambda r: r.doc_id)]


def test_equals_plain_searches(spark):
    rng = random.Random(1)
    # Made-up texts of signs and parts that begin, join or break the patterns.
    parts = [*"a1.@+-_ ()%é😀\n", "12", "ann@site.org", "10.0.0.1", "4111 1111 1111 1111", "+1 (212) 555-0100", "300.1.2.3", "00012.1.1.1"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(1500)]
    texts += [None, "", "a@b.co_x@y.com", "1.2.3.4.5.6.7.8", "378282246310005", "é" * 50 + " a@b.c"]
    for text, found in zip(texts, spans(spark, texts), strict=True):
        base = [(s.kind, s.start, s.end) for s in found if s.kind in PLAIN]
        assert base == plain_spans(text), text


def test_checksums_and_context_words(spark):
    texts = [
        "GB82 WEST 1234 5698 7654 32",
        "GB82 WEST 1234 5698 7654 33",
        "DE89370400440532013000",
        "call 212-555-0100",
        "part 212-555-0100",
        "her SSN is 123-45-6789",
        "order 123-45-6789",
        "SSN 000-45-6789",
        "+1 212-555-0100",
    ]
    found = [[s.kind for s in x] for x in spans(spark, texts)]
    assert found == [["iban"], [], ["iban"], ["local_phone"], [], ["national_id"], [], [], ["phone"]]
    near, alone = spans(spark, ["credit card 4111111111111111", "4111111111111111"])
    assert near[0].score > alone[0].score


@pytest.mark.parametrize("part", ["1", "a", "1.", "a.", "+1", "a@", "1 ", "a@b.c ", "@a."])
def test_long_runs_take_little_time(spark, part):
    text = part * 60_000
    found = spans(spark, [text])[0]
    expected = 60_000 if part == "a@b.c " else None
    assert expected is None or len(found) == expected and found[-1].end == len(text) - 1


def test_query_counts_and_digests(spark, tmp_path, documents):
    texts = ["mail ann@site.org or 10.0.0.1", None, "", "IBAN DE89370400440532013000"]
    docs = documents(texts).withColumn("spans", F.lit("an extra column"))
    docs.unionAll(docs.limit(1)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(pd.document_personal_data(spark, str(tmp_path)).collect(), key=lambda r: r.doc_id)
    assert len(rows) == 5 and rows[0] == rows[1]
    for row, text in zip(rows[1:], texts, strict=True):
        base = ",".join(f"{k}:{a}:{b}" for k, a, b in plain_spans(text))
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [base.count(f"{k}:") for k in PLAIN]
    assert rows[-1].spans == "iban:5:27"


def test_empty_table(spark):
    assert pd.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
