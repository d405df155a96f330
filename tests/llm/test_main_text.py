"""Main text of made-up pages."""

import random

import numpy as np

from lakeshift.llm import main_text as module
from lakeshift.llm.main_text import extract_main_text, main_text, page_blocks, site_repeats, sorted_suffixes

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a>Home</a></li></ul></nav><!-- ad --><div class="ad">Buy now</div>
<article class="post"><h1>Fish &amp; chips</h1><p><b>First <i>line</i>
 and&nbsp;more<br><p>Second &lt;b&gt;</p><div class="cookie-notice">We use cookies</div>
<aside>See also</aside><form><p>Your mail</p></form><ul><li>One<li>Two</ul>
<section id="comments"><p>Nice!</p></section></article><footer>&copy; us</footer></body></html>"""


def test_article_without_its_framing():
    assert main_text(page_blocks(PAGE), frozenset()) == "Fish & chips\n\nFirst line and more\n\nSecond <b>\n\nOne\n\nTwo"


def test_names_alone_do_not_hide_an_article():
    story = "<h1>Title</h1><p>The story itself</p>"
    comments = '<div id="comments"><article class="comment-body">Nice!</article></div>'
    for page in (
        f'<div class="site has-sidebar"><article class="post type-post tag-search">{story}</article></div>',
        f'<article class="post comments-open">{story}</article>{comments}',
        f'<article class="search">{story}</article>',
        f'<div class="site sidebar"><div class="ad">Buy</div><article>{story}</article>{comments}</div>',
    ):
        assert main_text(page_blocks(page), frozenset()) == "Title\n\nThe story itself"


def test_pages_without_article_lose_what_the_site_repeats(spark):
    menu = "<div>Start News Sport Weather Culture Travel Contact</div>"
    rows = [(i, f"https://a.example/{i}", f"<body>{menu}<div>Story {i} tells of {i * 7} things that are {i * 13} years old</div>") for i in range(5)]
    rows += [(5, *rows[0][1:]), (6, None, None), (7, "https://b.example/", ""), (8, "https://b.example/", PAGE), (9, "nonsense", "plain &am words")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string").repartition(3)
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found[3] == "Story 3 tells of 21 things that are 39 years old"
    assert found[5] == found[0] == "Story 0 tells of 0 things that are 0 years old"
    assert (found[6], found[7], found[9]) == ("", "", "plain &am words")
    assert found[8].startswith("Fish & chips")
    assert extract_main_text(pages.where("false")).count() == 0


def test_story_beside_a_teaser_article():
    story = "<div><p>" + "The story goes on for a while. " * 5 + "</p></div>"
    teaser = '<article class="card"><a href="/next">Read next</a></article>'
    assert main_text(page_blocks(story + teaser), frozenset()) == ("The story goes on for a while. " * 5).strip()


def test_a_paragraph_is_not_framing_by_its_name_alone():
    page = '<article><h1>Title</h1><p class="share">He had a share in it.</p><p class="share"><a>Post</a> <a>Mail</a></p></article>'
    assert main_text(page_blocks(page), frozenset()) == "Title\n\nHe had a share in it."


def test_named_paragraphs_in_articles_go_if_the_site_repeats_them(spark):
    ask = '<p class="subscribe">Get all of our news by mail each morning</p>'
    rows = [(i, "https://a.example/", f'<article><h1>Story {i}</h1>{ask}<p class="promo">{i} and {i + 3} were told of {i + 5}</p></article>') for i in range(3)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found} == {f"Story {i}\n\n{i} and {i + 3} were told of {i + 5}" for i in range(3)}


def test_sorted_suffixes_against_brute_force():
    draw = random.Random(5)
    streams = [np.array([draw.randrange(2) for _ in range(draw.choice([0, 3, 6, 40]))], np.uint64) for _ in range(12)]
    expected = {}
    for i, stream in enumerate(streams):
        for at in range(len(stream) - module.RUN + 1):
            expected.setdefault(tuple(stream[at : at + module.RUN].tolist()), set()).add(i)
    found = sorted_suffixes(streams)
    assert sorted(map(sorted, expected.values())) == sorted(on.tolist() for _, on in found)
    assert len({run for run, _ in found}) == len(found) and sorted_suffixes([]) == []


def test_a_large_site_is_sorted_in_parts_with_the_same_repeats(spark):
    draw = random.Random(6)
    menu = [draw.randrange(1 << 60) for _ in range(9)]
    rows = []
    for i in range(60):
        words = menu * (i % 3 > 0) + [draw.randrange(1 << 60) for _ in range(20)]
        rows.append(("a", i, bytearray(np.array(words, np.uint64).tobytes()), i % 2 == 0))
    pages = spark.createDataFrame(rows + rows[:3], "host string, words long, stream binary, asks boolean")
    one, many = ({r["words"]: set(r["repeated"]) for r in site_repeats(pages, size).collect()} for size in (1 << 20, 50))
    assert one == many
    assert set(one) == {i for i in range(60) if i % 3 and i % 2 == 0} and all(len(runs) == 4 for runs in one.values())
