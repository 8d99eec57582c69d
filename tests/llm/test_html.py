"""Main text of pages with careless markup. All pages are made up."""

import random
import time
from itertools import product

import pytest

from touchline.llm.html import START_COSTS, block_costs, extract_main_text, learned_costs, main_text, minimum_cut, text_blocks

ARTICLE = "The first paragraph has enough words to be read as an article by anyone who looks."
PARAGRAPH = f"<p>{ARTICLE}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f'<div><svg class="icon" viewBox="0 0 1 1"/>{PARAGRAPH}</div>',
        f"<div><button>Menu</div><div>{PARAGRAPH}</div>",
        f"<div><object data=x>{PARAGRAPH}</div><div><object data=y></object></div>",
        f"<object data=x><article>{PARAGRAPH}</article></object>",
        f'<div class="content has-sidebar">{PARAGRAPH}</div>',
        f'<div class="no-sidebar">{PARAGRAPH}</div>',
        f'<div id="main" class="sidebar-right">{PARAGRAPH}</div>',
    ],
)
def test_article_stays(page):
    assert ARTICLE in main_text(f"<html><body>{page}</body></html>")


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="sidebar">{PARAGRAPH}</div>',
        f'<div class="entry-footer">{PARAGRAPH}</div>',
        f'<div class="post comments">{PARAGRAPH}</div>',
        f"<object data=x>{PARAGRAPH}</object>",
        f"<button>{ARTICLE}</button>",
    ],
)
def test_furniture_goes(page):
    assert main_text(f"<html><body>{page}</body></html>") == ""


def test_a_control_inside_a_paragraph_does_not_split_it():
    assert main_text(f"<p>{ARTICLE} <button>Copy <svg/></button>{ARTICLE}</p>") == f"{ARTICLE} {ARTICLE}"


@pytest.mark.parametrize("wrapper", ['form id="page"', 'div class="search-page"', 'div class="modal-open"', 'div class="author-story"', "fieldset"])
def test_an_element_around_the_whole_page_is_no_furniture(wrapper):
    page = f"<{wrapper}><nav><a href=/>Home</a></nav>{PARAGRAPH * 3}<div class=comments>{PARAGRAPH * 2}</div></{wrapper.split()[0]}>"
    assert main_text(f"<html><body>{page}</body></html>") == "\n".join([ARTICLE] * 3)


def test_a_form_beside_the_article_goes():
    page = f"<div>{PARAGRAPH * 3}</div><form><p>{ARTICLE} Sign up.</p><button>Send</button></form>"
    assert "Sign up" not in main_text(f"<html><body>{page}</body></html>")


def test_minimum_cut_against_all_labellings():
    pick = random.Random(5)
    for _ in range(300):
        n = pick.randint(1, 8)
        excess = [pick.randint(-9, 9) for _ in range(n)]
        edges = [(a, b, pick.randint(0, 6)) for a in range(n) for b in range(a) if pick.random() < 0.5]

        def cost(labels, excess=excess, edges=edges):
            lost = sum(max(e, 0) if not kept else max(-e, 0) for e, kept in zip(excess, labels, strict=True))
            return lost + sum(c for a, b, c in edges if labels[a] != labels[b])

        best = min(product([False, True], repeat=n), key=lambda labels: (cost(labels), sum(labels)))
        assert minimum_cut(excess, edges) == list(best)


def test_a_page_of_megabytes_takes_seconds():
    page = (PARAGRAPH + "<p>short</p><div class=ad>Buy now</div><li><a href=x>link</a></li>") * 20_000
    began = time.monotonic()
    assert main_text(page).count(ARTICLE) == 20_000
    assert time.monotonic() - began < 60


def test_costs_follow_the_marked_blocks():
    assert learned_costs([0] * 32, [0] * 32) == [max(-60, min(35, cost)) for cost in START_COSTS]
    kind = text_blocks("<td>Item 4</td>")[0].kind
    seen = [1000 * (k == kind) for k in range(32)]
    other = [1000 * (k == kind + 1) for k in range(32)]
    assert learned_costs(seen, other)[kind] > START_COSTS[kind] > learned_costs(other, seen)[kind] - 1


def test_odd_pages(spark):
    rows = [(None, None, None, 1), (1, "u", "", 2), (1, "u", "", 2), (2, None, f"<article>{PARAGRAPH}</article>", 3)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, n_chars int")
    found = sorted(extract_main_text(pages).collect(), key=str)
    assert sorted(map(tuple, found), key=str) == sorted([(None, None, "", 0), (1, "u", "", 0), (1, "u", "", 0), (2, None, ARTICLE, len(ARTICLE))], key=str)
    empty = pages.limit(0)
    assert extract_main_text(empty).count() == 0
    assert block_costs(empty) == learned_costs([0] * 32, [0] * 32)
