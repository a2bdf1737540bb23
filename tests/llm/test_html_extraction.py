from __future__ import annotations

import html
import math
import random
import re
from collections import Counter

import pytest

from shelfwork.llm import html_extraction, queries
from shelfwork.llm.html_extraction import (
    composite_density,
    extract_main_text,
    main_text,
)
from shelfwork.llm.html_tree import Node
from tests.comparison import rows, fetch_sql_rows
from tests.llm.corpus import count_rows, generate_text

PARAGRAPHS = [generate_text(seed, 50) for seed in range(4)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
TEXT = "\n\n".join(PARAGRAPHS)
TITLE = "A heading of the usual length for an article"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">section {n}</a>' for n in range(9)) + "</ul>"
)


def test_density_matches_published_formula():
    body = Node("body", chars=1000, link_chars=100)
    node = Node("div", chars=200, link_chars=40, tags=10, links=2)
    base = math.log(200 / 160 * 40 + 100 / 1000 * 200 + math.e)
    assert composite_density(node, body) == pytest.approx(20 * math.log(5 * 5, base))


def test_density_finds_article_without_semantic_tags():
    footer = '<div><a href="/a">Imprint</a> | <a href="/b">Terms</a> | 2024</div>'
    page = f"<div>{LINKS}</div><div><h1>{TITLE}</h1><div>{BODY}</div></div>{footer}"
    assert main_text(page) == f"{TITLE}\n\n{TEXT}"
    assert main_text(f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}</table>") == TEXT


def test_keeps_second_region_meeting_density_threshold():
    page = f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div><div>{BODY}</div>"
    assert main_text(page) == f"{TEXT}\n\n{TEXT}"


def test_removes_boilerplate_even_when_longer_than_article():
    page = (
        f'<div class="page has-sidebar"><header>{BODY}</header><div id="cookieBar">{BODY}</div>'
        f'<article><header><h1>Hi</h1></header><div>{BODY}<div class="ad-slot">Buy</div>{LINKS}'
        f'</div></article><section id="comments"><article>{BODY * 5}</article></section>'
        f"<aside>{BODY}</aside><form>{BODY}</form><p hidden>{TEXT}</p><footer>{BODY}</footer></div>"
    )
    assert main_text(page) == f"Hi\n\n{TEXT}"


@pytest.mark.parametrize(
    "names", ["post tag-social has-comments", "layout-with-sidebar", "noAds"]
)
def test_keeps_article_when_class_name_only_mentions_boilerplate(names):
    page = f'<div class="{names}">{BODY}</div><div id="comments">{BODY * 3}</div>'
    assert main_text(page) == TEXT


def test_article_headings_and_code_are_not_boilerplate():
    page = (
        f'<div class="site-header">{BODY}</div><div><div class="post-header"><h1>{TITLE}</h1></div>'
        f'<div>{BODY}<h2 class="header" id="related-work">Related work</h2>{BODY}'
        '<pre><code>x = 1 <span class="comment"># one</span></code></pre>'
        '<h2 class="comments-title">3 replies</h2><h2 id="comments">Comments</h2></div></div>'
    )
    assert main_text(page) == "\n\n".join(
        [TITLE, TEXT, "Related work", TEXT, "x = 1 # one"]
    )


def test_prefers_titled_article_over_denser_trailing_text():
    page = (
        f"<nav>{LINKS}</nav><article><h1>Hi</h1><p>Yes.</p></article><div>{BODY}</div>"
    )
    assert main_text(page) == "Hi\n\nYes."


def test_drops_nested_articles_unless_they_contain_most_of_the_text():
    reply = f"<article><p>{generate_text(9, 30)}</p></article>"
    page = f"<article><h1>{TITLE}</h1><article>{BODY}</article>{reply * 2}</article>"
    assert main_text(page) == f"{TITLE}\n\n{TEXT}"


def test_drops_dense_region_before_title():
    page = f"<div><p>{generate_text(9, 40)}</p></div><div>{LINKS}</div><div><h1>{TITLE}</h1>{BODY}</div>"
    assert main_text(page) == f"{TITLE}\n\n{TEXT}"


def test_keeps_introduction_adjacent_to_title():
    page = f"<div>{LINKS}</div><div><h1>{TITLE}</h1>{BODY}</div>{LINKS}<div>{BODY * 2}</div>"
    assert main_text(page) == "\n\n".join([TITLE, TEXT, TEXT, TEXT])


def test_keeps_short_lists_in_main_element():
    page = f"<div>{LINKS}</div><main><div>{BODY}</div><ul><li>a<li>b</ul>{LINKS}</main>"
    assert main_text(page) == f"{TEXT}\n\na\n\nb"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\tb&amp;c &#233;<b>d</b><br>e<p>f &lt;p&gt;", "a b&c éd e\n\nf <p>"),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style><!-- c -->words',
            "words",
        ),
        ("<b><p>one</b> block</p></i></div><![odd[ x ]]>", "one block"),
        ("<div>" * 20_000 + "deep down", "deep down"),
        (f"<nav>{LINKS}</nav>", ""),
    ],
    ids=["references", "unseen", "misnested", "deep", "no article"],
)
def test_parses_markup_like_a_browser(page, text):
    assert main_text(page) == text


def test_handles_edge_case_rows(spark):
    pages = [(1, BODY, "old")] * 2 + [
        (None, None, None),
        (2, "", ""),
        (3, BODY * 999, ""),
    ]
    pages_df = spark.createDataFrame(pages, "page_id long, html string, text string")
    expected = [
        (1, TEXT),
        (1, TEXT),
        (None, ""),
        (2, ""),
        (3, "\n\n".join([TEXT] * 999)),
    ]
    assert count_rows(extract_main_text(pages_df), "page_id", "text") == Counter(
        expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def wrap_in_boilerplate(content: str) -> str:
    return f"<div>{LINKS}</div>{content}<div>All of this is made up for the test.</div>"


@pytest.mark.parametrize(
    "layout",
    [
        '<article class="post comments-open"><h2>{}</h2>{}</article>',
        '<div class="content-sidebar-wrap"><article><h2>{}</h2>{}</article></div>',
        '<article><h1>{}</h1><div class="article-body ad-free">{}</div></article>',
        '<h1>{}</h1><div class="content sidebar-right">{}</div>',
    ],
)
def test_keeps_densest_subtree_regardless_of_class_name(layout):
    page = wrap_in_boilerplate(layout.format(TITLE, BODY))
    assert main_text(page) == main_text(f"<form>{page}</form>") == f"{TITLE}\n\n{TEXT}"


@pytest.mark.parametrize("element", ["article", "div"])
@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            '<p>A <a class="related-link">b</a> <span class="share">c</span>.',
            "\n\nA b c.",
        ),
        (
            '<section id="related-work"><h2>More</h2><p>Short.</section>',
            "\n\nMore\n\nShort.",
        ),
        (
            '<p><a href="/a">Annabel</a> met <a href="/b">Bertram</a>.',
            "\n\nAnnabel met Bertram.",
        ),
        (f"<div><h3>3 Comments</h3>{BODY * 2}</div>", ""),
        (f"<h3>Comments (4)</h3>{BODY}<h2>Notes</h2>", "\n\nNotes"),
        (
            '<div class="ad wide">Buy two of these now, and you get a third for nothing.</div>',
            "",
        ),
    ],
    ids=["inline", "section", "links", "comments", "comments among the text", "advert"],
)
def test_keeps_trailing_content_but_drops_comments_and_ads(element, markup, text):
    page = wrap_in_boilerplate(f"<{element}><h1>{TITLE}</h1>{BODY}{markup}</{element}>")
    assert main_text(page) == f"{TITLE}\n\n{TEXT}{text}"


def test_prefers_short_article_inside_form_over_menu():
    short_paragraphs = [generate_text(seed, 15) for seed in range(3)]
    page = f"<div>{LINKS * 3}</div><form><p>{'<p>'.join(short_paragraphs)}</form>"
    assert main_text(page) == "\n\n".join(short_paragraphs)
    assert main_text(f"<form>{LINKS}<article><p>Yes.</article></form>") == "Yes."


def test_boilerplate_only_page_returns_empty_text():
    page = f'<header><h1>Site</h1></header>{LINKS}<div class="ad">Buy it.</div><div>© Us</div>'
    assert main_text(page) == ""


def test_breaks_density_ties_by_document_order():
    assert main_text(f"<aside>{BODY}</aside><aside>{BODY.upper()}</aside>") == TEXT


class Element:
    """A random non-semantic HTML tree with a recursive reference implementation of extraction."""

    def __init__(self, rng: random.Random, depth: int, blocks: list[str]):
        self.first = len(blocks)
        if depth:
            num_children = 1 if depth == 1 else rng.randint(2, 4)
            depths = [
                rng.randint(min(depth - 1, 1), depth - 1) for _ in range(num_children)
            ]
            self.children = [
                Element(rng, child_depth, blocks) for child_depth in depths
            ]
            self.html = f"<div>{''.join(child.html for child in self.children)}</div>"
        else:
            links = [f"link{i}" for i in range(rng.choice([0, 0, 1, 5]))]
            words = generate_text(rng.random(), rng.choice([1, 4, 30, 90]))
            self.children = []
            self.html = words + "".join(f" <a href=x>{link}</a>" for link in links)
            blocks.append(" ".join([words, *links]))
        self.blocks = set(range(self.first, len(blocks)))
        links, chars = self.html.count("<a "), sum(map(len, blocks[self.first :]))
        tags = links + max(self.html.count("<div>") - 1, 0)
        self.counts = Node(
            "", chars=chars, link_chars=5 * links, tags=tags, links=links
        )

    def content(self) -> list[int]:
        def density(element):
            return composite_density(element.counts, self.counts)

        def density_sum(element):
            return round(sum(map(density, element.children)), 6)

        def find_path_to_densest(element):
            paths = [
                [element],
                *(
                    [element, *find_path_to_densest(child)]
                    for child in element.children
                ),
            ]
            return max(paths, key=lambda candidate: density_sum(candidate[-1]))

        def iter_regions(element):
            if density(element) >= threshold:
                yield from find_path_to_densest(element)[-1:] * (element not in path)
                yield from (
                    region
                    for child in element.children
                    for region in iter_regions(child)
                )

        path = find_path_to_densest(self)
        densest = path[-1]
        threshold = min(map(density, path))
        while len(path) > 2 and density(path[-2]) > min(
            1.5 * threshold, density(densest) / 2
        ):
            path.pop()
        dense_regions = (
            region
            for region in iter_regions(self)
            if 3 * density_sum(region) >= density_sum(densest)
        )
        selected = path[-1].blocks.union(*(region.blocks for region in dense_regions))
        intervening = (
            region.blocks
            for region in iter_regions(self)
            if min(selected) <= region.first <= max(selected)
        )
        return sorted(selected.union(*intervening))


def test_random_trees_match_reference_implementation():
    for seed in range(300):
        blocks = []
        body = Element(random.Random(seed), 5, blocks)
        page = "".join(child.html for child in body.children)
        assert main_text(page) == "\n\n".join(blocks[index] for index in body.content())


@pytest.fixture(scope="module")
def sample_pages(sample_dir) -> list[tuple[int, str, str]]:
    """Return the ID, HTML and ``<article>`` text of each sample page."""
    pages = []
    for page_id, page in fetch_sql_rows(sample_dir, "SELECT page_id, html FROM pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        pages.append((page_id, page, text))
    return pages


def test_extracts_article_text_from_sample_pages(spark, sample_dir, sample_pages):
    expected = {page_id: (text, len(text)) for page_id, _, text in sample_pages}
    assert {
        row[0]: row[2:] for row in rows(queries.page_texts(spark, sample_dir))
    } == expected


@pytest.mark.parametrize("plain_tags", ["div", "article|nav", "article|nav|footer"])
def test_sample_extraction_depends_on_density(sample_pages, monkeypatch, plain_tags):
    def compute_accuracy() -> float:
        pages = (
            (re.sub(f"(</?)({plain_tags})>", r"\1div>", p), t)
            for _, p, t in sample_pages
        )
        return sum(main_text(page) == text for page, text in pages) / len(sample_pages)

    assert compute_accuracy() == 1
    monkeypatch.setattr(html_extraction, "composite_density", lambda node, body: 1.0)
    assert compute_accuracy() < 0.8
