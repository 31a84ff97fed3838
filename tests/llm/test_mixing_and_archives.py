import glob
import gzip
import json
import math
import time

import pytest
from pyspark.sql import functions as F

from deedflow.llm import mixing, warc
from tests.llm.data import ODD, documents


def test_poisson_steps(spark):
    for rate in (0.0, 0.3, 4.0, 900.0):
        steps = spark.range(1).select(mixing.poisson_steps(F.lit(rate)).alias("s")).first().s
        total, wanted = 0.0, []
        for k in range(len(steps)):
            total += math.exp(-rate + (k * math.log(rate) if k else 0) - math.lgamma(k + 1)) if rate else float(k == 0)
            wanted.append(total)
        assert all(abs(a - b) < 1e-9 for a, b in zip(steps, wanted)) and steps[-1] > 1 - 1e-9


def test_mix_reaches_its_weights_and_repeats_exactly(spark):
    docs = documents(spark, ["x" * 100] * 6000, source="a").unionByName(documents(spark, ["y" * 100] * 2000, 6000, source=None))
    rates = mixing.repetition_rates(docs, flatten=0.0, size=2.0)
    assert {r.source: round(r.rate, 6) for r in rates.collect()} == {"a": 1.333333, None: 4.0}
    mixed = mixing.mix(docs, rates)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 8000) < 450 for n in counts.values())  # five standard deviations
    assert mixed.columns == [*docs.columns, "copy"]
    again = mixing.mix(docs.repartition(5), rates)
    assert mixed.select("doc_id", "copy").exceptAll(again.select("doc_id", "copy")).count() == 0
    named = mixing.mix(docs, mixing.repetition_rates(docs, {"a": 1}))
    assert {r.source for r in named.select("source").distinct().collect()} == {"a"}


def test_mix_of_odd_and_empty_tables(spark):
    docs = documents(spark, ODD)
    assert mixing.mix(docs, mixing.repetition_rates(docs)).count() >= 0
    assert mixing.mix(docs.limit(0), mixing.repetition_rates(docs.limit(0))).count() == 0


# A made-up page.
PAGE = """<html><head><title>A &amp; B</title><script>var t="</p>";</script></head><body><!-- no --><p>One<br>two</p>
<a class=x href="/p?q=1&amp;r=2">three</a> <a href='http://other.example/'>é</a></body></html>"""


def responses(spark):
    rows = [(1, "<urn:1>", "http://site.example/a/b", "2024-05-01T00:00:00Z", {"Server": "s"}, PAGE), (2, "<urn:2>", None, None, None, None)]
    return spark.createDataFrame(rows, "key long, record_id string, target_uri string, date string, http_headers map<string,string>, payload string")


def test_derived_records(spark):
    records = {(r.key, r.warc_type): r for r in warc.derive(responses(spark)).collect()}
    assert len(records) == 4
    text, about = records[1, "conversion"], records[1, "metadata"]
    assert text.block == "One\ntwo\nthree é" and text.refers_to == about.refers_to == "<urn:1>"
    assert text.source_digest == about.source_digest == warc.digest(PAGE.encode())
    assert json.loads(about.block) == {"http-headers": {"Server": "s"}, "title": "A & B",
                                       "links": ["http://site.example/p?q=1&r=2", "http://other.example/"]}
    assert records[2, "conversion"].block == ""


def test_text_of_a_page_whose_head_is_not_closed():
    page = "<html><head><title>Name</title><style>p {}</style><meta charset=utf-8><body><title-bar>Top</title-bar><p>One<p>two"
    assert warc.read_page(page)[0] == "Top\nOne\ntwo"
    assert warc.read_page(page.replace("<body>", "</head><body>"))[0] == "Top\nOne\ntwo"


@pytest.mark.parametrize("page, wanted", [
    ('<a data-href="/x" href="/y">t</a>', ("t", None, ["/y"])),
    ('a<!-- <a href=/x>b</a> > -->c<a HREF=/z/?q=1>d', ("a cd", None, ["/z/?q=1"])),
    ('<img alt="1 > 0" src=x>one<p title=\'>\'>two', ("one\ntwo", None, [])),
    ("<title>a <b></title><title>c</title> 1 < 2 </ x>3", ("1 < 2 3", "a <b>", [])),
    ("x <a href='/open>y</a>", ("x", None, [])),
    ("<SCRIPT>if (a</b/.test(c)) '</scripts>'</script >t<style>p", ("t", None, [])),
])
def test_odd_markup(page, wanted):
    assert warc.read_page(page) == wanted


def test_broken_pages_take_linear_time():
    for part in ("<a ", "<title>", "<a", "<a href='", "<!-", "</", "<a b=\"", "<", "<script", "= "):
        start = time.perf_counter()
        warc.read_page(part * (1_000_000 // len(part)))
        assert time.perf_counter() - start < 5, part


def test_responses_without_an_id_get_ids_of_their_own(spark):
    rows = responses(spark).selectExpr("key", "cast(null as string) record_id", "target_uri", "date", "http_headers", "payload")
    assert len({r.record_id for r in warc.derive(rows).collect()}) == 4


def test_documents_without_an_id_are_mixed_by_their_text(spark):
    docs = documents(spark, [f"text {i}" for i in range(1000)])
    unnamed = docs.selectExpr("cast(null as long) doc_id", *docs.columns[1:])
    mixed = mixing.mix(unnamed, mixing.repetition_rates(unnamed, size=0.5))
    assert 400 < mixed.count() < 600  # over three standard deviations
    assert mixed.select("text").distinct().count() > 300


def test_written_archives_can_be_read_by_length(spark, tmp_dir):
    warc.write_records(warc.derive(responses(spark)), f"{tmp_dir}/out")
    raw, n = b"".join(gzip.open(f).read() for f in glob.glob(f"{tmp_dir}/out/*.gz")), 0
    while raw:
        head, _, rest = raw.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        size = int(fields[b"Content-Length"])
        assert warc.digest(rest[:size]).encode() == fields[b"WARC-Block-Digest"] and rest[size:size + 4] == b"\r\n\r\n"
        raw, n = rest[size + 4:], n + 1
    assert n == 4
