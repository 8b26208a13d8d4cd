import random
import time

import numpy as np
import pytest
from rows import odd_texts, words

from emporium.llm import html_text as ht
from emporium.llm.block_labeller import BlockLabeller


def sentence(rng, n=15):
    return " ".join(words(rng, n)).capitalize() + "."


@pytest.fixture(scope="module")
def labeller(spark):
    rng = random.Random(1)
    pages = [(i, f"<html><body><nav><a>{words(rng, 1)[0]}</a></nav><article><p>{sentence(rng)}</p></article></body></html>") for i in range(60)]
    return ht.train(spark.createDataFrame(pages, "page_id long, html string"))


def page(rng, k):
    lines = [sentence(rng) for _ in range(5)]
    noise = [sentence(rng, 4) for _ in range(6)]
    main, end = [("<article>", "</article>"), ("<main role=main>", "</main>"), ('<div class="post-content">', "</div>")][k % 3]
    return (
        f"<!DOCTYPE html><title>{noise[0]}</title><style>p{{}}</style><body><header>{noise[0]}</header><nav><ul><li><a href='>'>{noise[1]}</a><li>x</ul></nav>"
        f"<script>var t='</p><article>';</script><!-- <p>no --><div id=cookie-notice>{noise[2]}</div>{main}<h1>{lines[0]}</h1><p>{lines[1]}<p><b>{lines[2]}</b>\n"
        f"&amp;&nbsp; more<br>end</p><aside class='related'>{noise[3]}</aside><p>{lines[3]}</p>{end}<section class=comments><p>{noise[4]}</p></section><footer>&copy; {noise[5]}</footer>",
        "\n".join([lines[0], lines[1], lines[2] + " & more end", lines[3]]),
    )


def test_articles_of_unseen_pages_come_out_whole(spark, labeller):
    rng = random.Random(2)
    made = [page(rng, k) for k in range(60)]
    rows = spark.createDataFrame([(i, h, "t") for i, (h, _) in enumerate(made)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in ht.extract_text(rows, labeller).collect()}
    assert sum(got[i] == want for i, (_, want) in enumerate(made)) >= 57


def test_text_after_and_inside_embedded_parts_is_read():
    page = (
        "<article><p>one</p><svg class='icon' /><p>two</p><title-bar>three</title-bar><video-js><p>four</p></video-js><script src='a.js' /><p>five</p>"
        "<p>so <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds</p><noscript><p>six</p></noscript><object><p>seven</p></object>"
        "<script src=a/>var hidden = '<p>';</script><select><option>hidden</select><template><p>hidden</p></template><p>eight</p></article><p>nine</p>"
    )
    found = ht.blocks(page)
    assert [text for _, text, _ in found] == ["one", "two", "three", "four", "five", "so x=1 holds", "six", "seven", "eight", "nine"]
    assert found[1][0] == ("html", "article", "p") and found[-1][0] == ("html", "p")


def test_long_malformed_pages_are_cut_in_linear_time():
    cells = "<table>" + "<tr><td class=a>one<td>two" * 40_000
    pages = {
        "<p <b " * 170_000 + "'": 0, "<p a='x" * 140_000: None, "<script " * 125_000: 0, "<div>x" * 170_000: 170_000, cells: 80_000,
        "<" * 1_000_000: 1, "<!--" * 250_000: 0, "<p class " + " " * 1_000_000: 0, "</div>" * 170_000: 0, "<select>" * 125_000: 0,
    }
    for page, n in pages.items():
        began = time.perf_counter()
        found = ht.blocks(page)
        assert time.perf_counter() - began < 8, page[:20]
        assert n is None or len(found) == n, page[:20]
    assert {path for path, _, _ in ht.blocks(cells)} == {("html", "table", "tr", "td", ".a"), ("html", "table", "tr", "td")}


def test_open_cells_items_and_paragraphs_end_at_the_next_one():
    page = "<ul><li>a<ul><li>b</ul><li>c</ul><p>d<p>e<div>f<p>g</div><dl><dt>h<dd>i<dt>j</dl><table><tr><td><table><tr><td>k</table><td>l<tr><th>m</table>"
    paths = {text: "/".join(path[1:]) for path, text, _ in ht.blocks(page)}
    assert paths == {
        "a": "ul/li", "b": "ul/li/ul/li", "c": "ul/li", "d": "p", "e": "p", "f": "p/div", "g": "p/div/p", "h": "p/dl/dt", "i": "p/dl/dd", "j": "p/dl/dt",
        "k": "p/table/tr/td/table/tr/td", "l": "p/table/tr/td", "m": "p/table/tr/th",
    }


def test_odd_pages(spark, labeller):
    pages = odd_texts() + ["<", "<article", "<p a='", "</p></p>", "<script>", "<article>" * 3000 + "deep &#0; &#xD800; &bogus;", "<p>" * 5000]
    got = ht.extract_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string"), labeller).collect()
    assert len(got) == len(pages) and [r.text for r in got[:3]] == ["", "", ""]
    empty = spark.createDataFrame([], "page_id long, html string")
    assert ht.extract_text(empty, labeller).count() == 0


def test_slopes_match_small_changes_of_the_loss():
    rng = np.random.default_rng(0)
    model = BlockLabeller(3, 2)
    model.weights = {k: rng.standard_normal(v.shape) * 0.5 for k, v in model.weights.items()}
    x, mask = rng.standard_normal((4, 2, 3)), np.array([[1, 1], [1, 1], [1, 0], [1, 0]], float)
    y = rng.integers(0, 2, (4, 2)).astype(float)

    def loss():
        p = model._score(x, mask)[0]
        return -((y * np.log(p) + (1 - y) * np.log(1 - p)) * mask).sum() / mask.sum()

    for name, slope in model._slopes(x, mask, y).items():
        w = model.weights[name].reshape(-1)
        for k in (0, len(w) // 2, len(w) - 1):
            old = w[k]
            w[k] = old + 1e-3
            high = loss()
            w[k] = old - 1e-3
            low = loss()
            w[k] = old
            assert slope.reshape(-1)[k] == pytest.approx((high - low) / 2e-3, abs=2e-4)
