"""Page reading, site style trees and archive derivatives on made-up pages."""

import gzip
import math
import time
import zlib
from collections import Counter, defaultdict

import pytest

from salesight.llm.page_parts import page_parts
from salesight.llm.site_style_tree import extract_main_text, main_text, site_style_tree
from salesight.llm.warc_derivatives import derive, digest, unchunked

PAGES = "page_id long, url string, html string"


@pytest.mark.parametrize("broken", ["<a ", "<div>", "<a '>", '<a ">" ', "<!-- ", "<script>", "</ul><div>", "&"])
def test_broken_pages_take_no_longer_than_sound_ones(broken):
    start = time.perf_counter()
    main_text(broken * (1_000_000 // len(broken)), set())
    # Reading each tag to the end of the page would take hours.
    assert time.perf_counter() - start < 30


def test_markup_never_reaches_the_text():
    assert main_text('<p>One <b title="x > y">two</b> 1 < 2 <3<!-- no --> <a title="open>three</a> <i', set()) == (
        "One two 1 < 2 <3 three")


def test_parts_repeated_inside_the_article_are_pruned(spark):
    pages = [(i, "http://a.example/x", f"<article><h1>T{i}</h1><div class=box-x>Join our club today</div><p>Own {i}</p>"
                                       f"<section class='social-history'>Past {i}</section>"
                                       f"<div class='related work'>See {i}</div><div class='ad'>Buy {i}</div></article>")
             for i in range(8)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, PAGES)).collect()}
    assert found == {i: f"T{i} Own {i} Past {i} See {i}" for i in range(8)}


def test_a_teaser_is_not_the_main_part():
    assert main_text("<div>The whole long story of the page</div><article>Read on</article>", set()) == (
        "The whole long story of the page Read on")


def test_exact_copies_of_a_page_keep_their_article(spark):
    pages = spark.createDataFrame([(i, "http://a.example/", "<body><article><p>Same text</p></article></body>") for i in range(9)], PAGES)
    assert {r.text for r in extract_main_text(pages).collect()} == {"Same text"}


def test_importance_is_the_entropy_over_a_site(spark):
    bodies = ["<div class=a>x</div><div class=b>{0}</div>", "<div class=a>x</div><div class=b>{0}<ul>u</ul></div>"]
    pages = [(i, f"http://{host}.example/{i}", bodies[i % 3 == 0].format(i // 2)) for host in "pq" for i in range(7)]
    seen = defaultdict(list)
    for _, url, source in pages:
        parts, pieces = page_parts(source)
        for i, part in enumerate(parts[1:], 1):
            inner = [t for p, t in pieces if p == i or parts[p].parent == i]
            seen[url.split("/")[2], part.path].append((tuple(part.children), "".join(inner)))
    expected = {}
    for key, values in seen.items():
        if len(values) >= 5:
            n = len(values)
            expected[key] = max(-sum(c / n * math.log(c / n) for c in Counter(side).values()) / math.log(n) for side in zip(*values))
    found = {(r.host, r.path): r.importance for r in site_style_tree(spark.createDataFrame(pages, PAGES)).collect()}
    assert found.keys() == expected.keys() and all(abs(found[k] - expected[k]) < 1e-9 for k in found)
    assert len(expected) == 4


def test_empty_and_repeated_pages(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES)).count() == 0
    rows = [(1, None, None), (1, None, None), (None, "http://b.example", "<p>hi")]
    assert sorted(r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()) == ["", "", "hi"]


@pytest.mark.parametrize("encoding, packed", [
    ("gzip", gzip.compress), ("deflate", zlib.compress), ("deflate", lambda b: zlib.compress(b, wbits=-15)), ("", bytes)])
@pytest.mark.parametrize("chunked", [False, True])
def test_compressed_and_chunked_responses(encoding, packed, chunked):
    payload = packed("<title>T</title><p>Hallo wörld".encode())
    body = b"".join(b"%x;x=1\r\n%s\r\n" % (len(payload[i:i + 7]), payload[i:i + 7]) for i in range(0, len(payload), 7)) + b"0\r\n\r\n"
    head = f"HTTP/1.1 200 OK\r\nContent-Encoding: {encoding}\r\n" + "Transfer-Encoding: chunked\r\n" * chunked + "\r\n"
    metadata, conversion = derive({"WARC-Record-ID": "<urn:a>"}, head.encode() + (body if chunked else payload))
    assert conversion[4].decode() == "Hallo wörld" and b"title: T\r\n" in metadata[4]
    assert conversion[3]["WARC-Source-Payload-Digest"] == digest(payload)
    assert unchunked(b"5\r\nab") == b"ab" and unchunked(b"zz\r\nab") == b""
