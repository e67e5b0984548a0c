"""Operators on web pages."""

import base64
import gzip
import hashlib
import io
import os
import random

import pytest

from mensura.llm import html_text, url_filter, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><div id=menu><a href=/>Home</a></div>
<div class="cookie-notice"><p>We use cookies, yes, and more cookies, and more.</p></div>
<div class="content"><h2>Title &amp; more</h2><p>One, two, three, <b>four words <a href=x>link</a> in here.
<p>Second   paragraph,
 with lines<br>and breaks.</p><div class="ad"><p>Buy, buy, buy!</p></div><ul><li>item a<li>item b</ul>
<form><p>Name</p></form></div><div class="comments"><p>I think, well, this, is, long, long, long.</p></div>
<aside><p>side, bar</p></aside><!-- <p>hidden</p> --><footer>f</footer></body></html>"""
TEXT = "Title & more\n\nOne, two, three, four words link in here.\n\nSecond paragraph, with lines and breaks.\n\nitem a\n\nitem b"


def test_main_text_of_an_invented_page():
    assert html_text.main_text(PAGE) == TEXT


def test_letters_that_grow_in_lower_case_lose_no_text():
    page = f"<article><p>{'İ' * 40}, one.</p><SCRIPT>var a = 1;</ScRipt ><p>Two, three.</p><style>p {{}}</style><p>Four.</p></article>"
    assert html_text.main_text(page) == f"{'İ' * 40}, one.\n\nTwo, three.\n\nFour."


def test_names_of_sections_do_not_drop_them():
    page = """<article><div class="entry-header"><h1>Title</h1></div><p>First, of all, a paragraph.</p>
    <h2 id="related-work">Related work</h2><p>Others, too, did this.</p>
    <section id="search"><h3>Search</h3><p>We searched, and found, <a href=x>one</a> thing.</p></section>
    <div class="related"><ul><li><a href=a>Another page</a></li><li><a href=b>One more page</a></li></ul></div>
    <div id="search-box">Find pages <form><input name=q></form></div>
    <div class="share">Share: <a href=c>by letter</a></div><div class="newsletter">Weekly, by mail.</div></article>"""
    assert html_text.main_text(page).split("\n\n") == [
        "Title", "First, of all, a paragraph.", "Related work", "Others, too, did this.", "Search",
        "We searched, and found, one thing.",
    ]


@pytest.mark.parametrize("html", ["", " ", "<", "<p", "<a href='", "<div>" * 20_000 + "x", "<!--", "<script>", "</p></p>", "&#0;&bogus;", "<p>" + "a" * 10**6])
def test_broken_pages_do_not_fail(html):
    assert isinstance(html_text.main_text(html), str)


def pages(spark, rows):
    return spark.createDataFrame([(*r, 1, 2) for r in rows], "page_id bigint, url string, html string, text int, error int").repartition(2)


def test_extract_text_keeps_every_row(spark):
    rows = [(1, "http://a/", PAGE), (2, None, None), (2, None, None), (None, "u", "")]
    got = sorted(html_text.extract_text(pages(spark, rows)).collect(), key=str)
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in got) == [(0, "", 0), (1, TEXT, len(TEXT)), (2, "", 0), (2, "", 0)]
    assert html_text.extract_text(pages(spark, [])).collect() == []


def test_common_payloads_have_one_response(spark):
    """One payload in a third of all pages, and 1,500 payloads in two pages each."""
    rows = [(i, "http://h/", "common") for i in range(1500)] + [(i, "http://h/", f"p{i % 1500}") for i in range(1500, 4500)]
    got = {r.page_id: (r.record_type, r.refers_to) for r in warc.archive_pages(pages(spark, rows)).collect()}
    first = {}
    for i, _, html in rows:
        first.setdefault(html, i)
    assert got == {i: ("response", None) if first[h] == i else ("revisit", first[h]) for i, _, h in rows}


def test_archives_round_trip(spark):
    rng = random.Random(1)
    rows = [(i, f"http://h/{i} x", rng.choice(["same é", "other\r\n\r\n", "", f"own {i}", "z" * 10**6])) for i in range(60)]
    rows += [(60, None, None), (None, "u", "same é"), (None, "u", "alone")]
    first = {}
    for i, _, html in rows:
        first.setdefault(html or "", i)
    got = warc.archive_pages(pages(spark, rows)).collect()
    assert all(r.error is None for r in got)
    want = set()
    for i, _, html in rows:
        data, top = (html or "").encode(), first[html or ""]
        revisit = top is not None and top != i
        want.add((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", top if revisit else None))
    assert len(got) == len(rows) and {tuple(r)[:5] for r in got} == want
    assert warc.archive_pages(pages(spark, [])).collect() == []


def test_records_are_gzip_members_and_damage_is_reported(spark, workdir):
    whole = [warc.record(i, "http://h/", b"payload %d" % i * 50) for i in range(3)]
    assert all(gzip.decompress(r).startswith(b"WARC/1.1\r\n") for r in whole)
    assert len(list(warc.records(io.BytesIO(b"".join(whole))))) == 3
    broken = gzip.compress(gzip.decompress(whole[1]).replace(b"payload 1", b"payload 7", 1))
    files = {"cut": b"".join(whole)[:-20], "changed": whole[0] + broken, "none": b""}
    for name, data in files.items():
        with open(os.path.join(workdir, name), "wb") as out:
            out.write(data)
    paths = spark.createDataFrame([(os.path.join(workdir, n),) for n in files], "path string")
    got = {}
    for r in warc.read_archives(paths).collect():
        got.setdefault(os.path.basename(r.path), []).append(r.error)
    assert got["changed"] == [None, "block digest"]
    assert got["cut"][:2] == [None, None] and got["cut"][2].startswith("ValueError") and "none" not in got


RULES = {"com/": "allow", "site.com/en/": "block", "www.site.com/en/": "allow"}
BAD, GOOD = ("casino", "poker", "pills"), ("library", "museum", "school")  # invented sites


def test_urls_follow_rules_then_the_classifier(spark):
    labelled = spark.createDataFrame(
        [(f"http://{w}{i}.org/{i}", int(w in BAD)) for w in BAD + GOOD for i in range(30)] + [(None, 0), ("x", None)], "url string, blocked int"
    )
    rows = [
        (1, "http://A.COM/x?y", None), (2, "https://site.com/en/1", None), (3, "https://www.site.com/en/1#f", None), (4, "http://a.com", None),
        (5, "http://casino77.org/7", None), (6, "http://library88.org/7/Ä?q#z", None), (7, None, None), (8, "no scheme/en", None),
        (9, "http://notsite.com/en/", None), (9, "http://notsite.com/en/", None), (None, "http://x?://y/z", None),
    ]
    got = {r.page_id: tuple(r)[1:5] for r in url_filter.judge_urls(pages(spark, rows), labelled, RULES).collect()}
    assert got[1] == ("a.com", "/x", "com/", "allow") and got[2] == ("site.com", "/en/1", "site.com/en/", "block")
    assert got[3] == ("www.site.com", "/en/1", "www.site.com/en/", "allow") and got[4][:3] == ("a.com", "", None)
    assert got[5] == ("casino77.org", "/7", None, "block") and got[6] == ("library88.org", "/7/Ä", None, "allow")
    assert got[7][:3] == got[8][:3] == ("", "", None) and got[9][2] == "com/" and got[None][:2] == ("x", "")
    assert url_filter.judge_urls(pages(spark, []), labelled, RULES).collect() == []


def test_classifier_accuracy_on_held_out_urls(spark):
    rng = random.Random(2)
    rows = [(f"http://{rng.choice('abcdef')}{w}{rng.randrange(99)}.org/{i}", int(w in BAD)) for i in range(60) for w in BAD + GOOD]
    rng.shuffle(rows)
    labelled = spark.createDataFrame(rows[:240], "url string, blocked int")
    held = rows[240:]
    judged = url_filter.judge_urls(pages(spark, [(i, u, None) for i, (u, _) in enumerate(held)]), labelled, {}).collect()
    right = sum((r.verdict == "block") == bool(held[r.page_id][1]) for r in judged)
    assert right >= 0.95 * len(held)
