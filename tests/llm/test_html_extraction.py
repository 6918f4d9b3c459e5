"""Tests for HTML main text extraction. All sites and pages are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm.html_extraction import infer_templates, extract_main_text
from clickmill.llm.page_slots import Slots, nest_classes
from clickmill.llm.page_tokens import parse
from clickmill.operators.joins import BROADCAST_LIMIT_KEY
from tests.llm.corpora import generate_text, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
BOILERPLATE_TEXT = "Read on after the break." * 30
FRAGMENTS = [
    *'< > </ = " <!-- &# x <script> <div> </div> <p> </p> <li> <h1>'.split(),
    " ",
]
FRAGMENTS += ["<nav>", "<main>", "<article>", "<a href>"]


def extract_single_page_text(source):
    return Slots(parse(source)).main_text((), ())


def make_non_semantic_page(page_id, paragraphs, comment_words=8):
    """Build a page with opaque class names, so its template is only detectable across pages."""
    rng = random.Random(page_id)
    body = [f"<p>{text}</p>" for text in paragraphs[1:]]
    body.insert(page_id % len(body), f"<p>{BOILERPLATE_TEXT}</p>")
    links = "".join(
        f'<li><a href="/{i}">{generate_text(rng, 3)}</a></li>'
        for i in range(2 + page_id % 3)
    )
    advert = f'<div class="k7">{generate_text(rng, 5)}</div>'
    comments = f'<div class="q"><p>{generate_text(rng, comment_words)}</p></div>' * (
        1 + page_id % 2
    )
    return (
        f'<div class="t"><p>{"This site is a long story. " * 40}</p></div>{advert * (page_id % 2)}'
        f'<div class="w"><h1>{paragraphs[0]}</h1><div class="m post-{page_id}">{"".join(body)}'
        f'<ul>{links}</ul></div><div class="z">{comments}</div></div>{advert * (1 - page_id % 2)}'
    )


def article(article_id):
    rng = random.Random(-article_id)
    return [
        generate_text(rng, 4),
        *(generate_text(rng, 20) for _ in range(1 + article_id % 4)),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_removes_template_boilerplate_per_host(table, configure, broadcast_bytes):
    configure(BROADCAST_LIMIT_KEY, broadcast_bytes)
    articles = [
        article(i) + ["A line that many articles share."] * (i % 3 > 0)
        for i in range(24)
    ]
    articles += [articles[1]] * 12 + [
        ["Long", *[generate_text(random.Random(0), 50)] * 3000]
    ]
    sources = [
        make_non_semantic_page(i, paragraphs, 500 if i == 5 else 8)
        for i, paragraphs in enumerate(articles)
    ]
    url_prefixes = ["https://one.example/", "HTTP://user@ONE.example:80?page="]
    cases = [
        (f"{url_prefixes[i % 2]}{i}", *pair)
        for i, pair in enumerate(zip(sources, articles))
    ]
    cases += [cases[2]] * 40
    for i in range(5):
        mirrored = (
            f"<div class='ad'>{i}</div><div><h1>Same</h1><p>on every page</p></div>"
        )
        cases.append(("//mirror.example", mirrored, ["Same", "on every page"]))
        paragraphs = [f"Story {i}", BOILERPLATE_TEXT][: 1 + (i == 0)]
        cases.append(
            ("//two.example", f"<main><p>{'<p>'.join(paragraphs)}</main>", paragraphs)
        )
    for i in range(15):
        paragraphs = [*article(max(i, 4)), f"Edition {i}"]
        tag = "blockquote" if i <= 4 else "p"
        blocks = f"<h1>{paragraphs[0]}</h1><{tag}>{paragraphs[1]}</{tag}>"
        cases.append(
            (
                "//three.example",
                f"<div>{blocks}<p>{'<p>'.join(paragraphs[2:])}</div>",
                paragraphs,
            )
        )
    cases += [
        ("//two.example", None, []),
        ("//two.example", "<div>Moved</div>", ["Moved"]),
    ]
    cases += [(None, "<p>No address", ["No address"]), ("nonsense", "", [])]

    pages = table(
        [(i, url, source) for i, (url, source, _) in enumerate(cases)], PAGE_SCHEMA
    )
    result = extract_main_text(
        with_clashing_columns(pages.union(pages.filter("page_id = 0")))
    )
    expected = [
        (i, url, "\n".join(paragraphs)) for i, (url, _, paragraphs) in enumerate(cases)
    ]
    assert sorted(result.collect()) == [expected[0], *expected]
    assert extract_single_page_text(sources[0]) != expected[0][2]


def test_equivalence_classes_are_grouped_by_occurrence_vector_and_nested(table):
    formatters = ["<li>Price<div>{}</div></li>".format] * 3
    sources = [
        f"<ul>{''.join(fmt(i * 9 + j) for j, fmt in enumerate(formatters[i % 3 :]))}</ul>"
        for i in range(6)
    ]
    result = infer_templates(
        table([(0, "//shop.example", source) for source in sources], PAGE_SCHEMA)
    ).collect()
    root_rows = [row for row in result if row["class"] == 0]
    assert [
        (row.rank, row.around) for row in sorted(root_rows, key=lambda row: row.rank)
    ] == [(rank, None) for rank in (1, 2, 3, 4)]
    nested_rows = [row for row in result if row["class"] != 0]
    assert len(nested_rows) == 5 and {
        (row.around, row.support) for row in nested_rows
    } == {(0, 6)}


def test_out_of_order_tokens_and_overlapping_classes_are_invalid():
    classes = {1: (1, 1), 2: (1, 2), 3: (1, 3), 4: (1, 4), 5: (5, 1), 6: (5, 2)}
    assert nest_classes([1, 2, 5, 6, 5, 6, 3, 4], classes) == (set(), {5: 1})
    assert nest_classes([2, 3, 1, 4], classes)[0] == {1}
    assert nest_classes([1, 5, 2, 6, 3, 4], classes)[0] == {5, 6}


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p>a &amp;amp; <b>b</b>&#x41;&nbsp;\n c<br>d<P>e &lt;p&gt; 1 < 2",
            "a &amp; bA c\nd\ne <p> 1 < 2",
        ),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>x --><p title="a>b">ok<style>p{}',
            "ok",
        ),
        ("<nav>menu</nav><footer>legal</footer><div class=cookieNotice>hi</div>", ""),
        (
            "<article><header><h1>Title</h1>by</header><p>x<form>f</form><p hidden>h</p></article>",
            "Title\nx",
        ),
        (
            "<main><p>short</p></main><div id=comments><article>a longer remark</article></div>",
            "short",
        ),
        (
            "<form><div class=with-sidebar><h1>T</h1><p>the text</p><aside>s</aside></div></form>",
            "T\nthe text",
        ),
        (
            "<h2 class=header>intro</h2><ul><li>one<li>two</ul><blockquote>q</blockquote>",
            "intro\none\ntwo\nq",
        ),
        (
            "<article><p>post</p><section><article>a longer comment</article></section>",
            "post",
        ),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";", "deep �"),
    ],
    ids=range(9),
)
def test_single_page_extraction_uses_markup_heuristics(source, text):
    assert extract_single_page_text(source) == text


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_lines(fragments):
    text = extract_single_page_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_empty_input_returns_no_rows(table):
    assert extract_main_text(table([], PAGE_SCHEMA)).collect() == []
