"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm.main_text import (
    PageModel,
    find_max_subarray,
    extract_article,
    fit_page_model,
    label_by_markup,
    main_text,
)
from ledgerlake.llm.queries import page_main_texts
from tests.llm.corpus import prose, table, count_row_tuples
from tests.support import read_rows

TITLE = prose(1, 7)
FIRST = prose(2, 60)
SECOND = prose(3, 45)
LAST = prose(4, 25)
NOISE, CHATTER = prose(5, 14), prose(6, 200)
LINKS = "".join(f'<li><a href="/{i}">{prose(i, 3)}</a>' for i in range(8))
REPLIES = f'<div class="e5"><b>Someone</b><p>{prose(8, 20)}</p></div>' * 5
LONG_REPLIES = (
    f'<div><div><a href="/someone">Someone</a> on Monday</div><p>{CHATTER}</p><a href=#>Reply</a></div>'
    * 3
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article><header><h1>{TITLE}</h1></header>
        <p>{FIRST}<aside>{NOISE}</aside><p>{SECOND}<form><label>{NOISE}</label><input></form><p>{LAST}</p>
        <footer>{NOISE}</footer></article><section><article><p>{NOISE}</p></article></section></main><footer>{NOISE}""",
    "classes": f"""<body class="comments-open"><div id="cookieBanner"><p>{NOISE}</p></div><div class="page has-sidebar">
        <div class="entry-content"><h2>{TITLE}</h2><p>{FIRST}</p><div class="ad-slot"><p>{NOISE}</p></div>
        <p>{SECOND}</p><p style="display: none">{NOISE}</p><p>{LAST}</p></div>
        <div id=comments><p>{CHATTER}</p></div></div>""",
    "unnamed": f"""<div><div>{NOISE}</div></div><div><ul>{LINKS}</ul></div><div><div><h1>{TITLE}</h1><p>{FIRST}</p>
        <p>{SECOND}</p><p>{LAST}</p></div></div><div><div><ul>{LINKS}</ul></div></div><div>{NOISE}</div>""",
    "unnamed comments": f"""<div class="a1"><ul>{LINKS}</ul></div><div class="b2"><h1>{TITLE}</h1><div class="c3">
        <p>{FIRST}</p><div><a href="/offer">{NOISE}</a></div><p>{SECOND}</p><p>{LAST}</p></div></div><div class="d4">
        {f'<div class="e5"><div>Someone, today</div><p>{prose(7, 50)}</p></div>' * 9}</div><div>{NOISE}</div>""",
    "wrapped paragraphs": f"""<div><div>{NOISE}</div><ul>{LINKS}</ul></div>
        <div><div class="x"><p>{TITLE}<p>{FIRST}</div>
        <div class="x"><p>{SECOND}</div><div class="x"><p>{LAST}</div></div><div><p>{NOISE}</p></div>""",
    "nested article": f"""<div id="content"><div class="post"><div><div><h1><a href="/">{TITLE}</a></h1></div></div>
        <div><div><p>{FIRST}<ul><li>{SECOND}</ul></div></div><h2 id="related-work">{LAST}</h2></div>
        <div><p>{NOISE}</p></div></div>""",
    "table": f"""<table><tr><td>{NOISE}<tr><td><ul>{LINKS}</ul><td><b>{TITLE}</b><br><br>{FIRST}<br>{SECOND}<br>{LAST}
        <td><ul>{LINKS}</ul><tr><td>{NOISE}</table>""",
    "comments in the main content": f"""<main><div><h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}<p>{LAST}</div>
        <div><h3>Five answers</h3>{REPLIES}</div></main>""",
    "sections in the main content": f"""<main><section><h1>{TITLE}</h1><p>{FIRST}</section>
        <section><p>{SECOND}</section><section><p>{LAST}</section></main><div>{NOISE}</div>""",
    "headline above the marked body": f"""<div><h1>{TITLE}</h1>
        <div class="entry-content"><p>{FIRST}<p>{SECOND}<p>{LAST}</div></div><div id="comments">{REPLIES}</div>""",
    "headline in a box of its own": f"""<div>{NOISE}</div><div><div><h1>{TITLE}</h1></div>
        <div><div id=p1>{FIRST}</div><div id=p2>{SECOND}</div><div id=p3>{LAST}</div></div></div><div>{REPLIES}""",
    "text in the next cell": f"""<table><tr><td><h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}<p>{LAST}<td>{NOISE}</table>""",
    "comments longer than the article": f"""<div><ul>{LINKS}</ul></div>
        <div><h2>{TITLE}</h2><p>{FIRST}<p>{SECOND}<p>{LAST}</div>
        <div><h3>Three answers</h3><div>{LONG_REPLIES}</div></div><div>{NOISE}</div>""",
    "comments in the article's box": f"""<div>{NOISE}</div>
        <div><h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}<p>{LAST}</p><div>{LONG_REPLIES}</div></div>""",
    "comments as nested articles": f"""<article><h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}<p>{LAST}</p>
        <section><h2>Answers</h2>{f"<article><p>{CHATTER}</p></article>" * 2}</section></article>""",
    "a box for each paragraph": f"""<div><div><h2>{TITLE}</h2><div>{FIRST}</div><div>{SECOND}</div><ul><li>{LAST}</ul>
        </div><div><ul>{LINKS}</ul><p>{NOISE}</div></div>""",
    "links in a box like the article's": f"""<div><div><h2>{TITLE}</h2><p>{FIRST}<p>{SECOND}<p>{LAST}</div>
        <div><ul>{LINKS}</ul><p>{NOISE}</div></div>""",
    "one form": f"""<FORM><div class="menu">{NOISE}</div>
        <DIV><H1>{TITLE}</H1><P>{FIRST}<P>{SECOND}<P>{LAST}</DIV></FORM>""",
}


@pytest.fixture(scope="module")
def model(spark, sample) -> PageModel:
    return fit_page_model(
        label_by_markup(spark.read.parquet(f"{sample}/pages.parquet"), max_pages=100)
    )


def extract_article_text(page: str) -> str:
    blocks = re.split(
        "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@given(st.lists(st.integers(-5, 5), max_size=20))
@settings(database=None)
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_extracts_every_sample_article_exactly(spark, sample):
    articles = [
        (page, extract_article_text(page["html"]))
        for page in read_rows(sample, "pages")
    ]
    expected = {
        (page["page_id"], page["url"], text, len(text)): 1 for page, text in articles
    }
    assert count_row_tuples(page_main_texts(spark, sample), "*") == expected


def test_fitted_model_extracts_articles_without_article_tags(sample, model):
    pages = [page["html"] for page in read_rows(sample, "pages")]
    exact_matches = sum(
        extract_article(page.replace("article>", "div>"), model)
        == extract_article_text(page)
        for page in pages
    )
    assert exact_matches >= 0.98 * len(pages)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(model, layout):
    assert extract_article(LAYOUTS[layout], model).split("\n") == [
        TITLE,
        FIRST,
        SECOND,
        LAST,
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<div><h1>{TITLE}</h1><div>{f'<div><b>Someone</b><p>{FIRST}</p></div>' * 3}</div></div>",
        f"<div><h1>{TITLE}</h1><p>{FIRST}</p><div>{f'<div><h2>A section</h2><p>{SECOND}</p></div>' * 3}</div></div>",
        f"<article><p>{FIRST}</p><div>{f'<div><b>And then?</b><p>{SECOND}</p></div>' * 3}</div></article>",
        f"<div><h1>{TITLE}</h1><p>{FIRST}</p><div>{f'<div><b>Next step</b><p>{SECOND}</div>' * 3}</div><p>{LAST}</div>",
    ],
    ids=["forum", "sections", "interview", "steps within the text"],
)
def test_keeps_repeated_containers_that_are_not_comments(model, page):
    assert extract_article(f"{page}<footer>{NOISE}", model) == extract_article_text(
        f"<article>{page}</article>"
    )


def test_training_labels_determine_main_text(spark):
    def make_labelled_page(seed: int) -> tuple[str, str]:
        item_text = prose(seed + 100, 20)
        return (
            f"<div><p>{prose(seed, 50)}</div><div></div><div><ul><li>{item_text}</ul></div>",
            item_text,
        )

    rows = [*map(make_labelled_page, range(1, 40)), (None, "x"), ("<p>x", None)]
    labelled_df = table(spark, rows, html=pa.string(), main_text=pa.string())
    unseen_page, expected = make_labelled_page(99)
    assert (
        extract_article(unseen_page, PageModel())
        != expected
        == extract_article(unseen_page, fit_page_model(labelled_df))
    )


def test_handles_entities_whitespace_and_malformed_markup(model):
    page = """<title>t</title><script>a = "<p>no</p>"</script><article title="a > b"><!-- <p>no -->
        <p>caf&eacute; &amp;lt; &#x41;&nbsp;1 < 2 un<b>bro</b>ken
        <a href=x>link</a>.<style>p {}</style><ul><li>one<li>two</ul></i></p>end <p class="""
    assert (
        extract_article(page, model)
        == "café &lt; A 1 < 2 unbroken link.\none\ntwo\nend"
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' x&",
                "<a href>",
                *"<p> </p> <li> <nav> </nav> <article> <!--".split(),
            ]
        )
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_arbitrary_markup_yields_trimmed_nonempty_lines(parts):
    text = extract_article("".join(parts), PageModel())
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_handles_edge_case_pages(spark):
    large_page = "<div>" * 20_000 + "<article>" + "<p>more words</p>" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>menu</nav>"),
        (None, "bare  text"),
        (4, large_page),
        (5, "<p>x"),
        (5, "<p>x"),
    ]
    texts = ["", "", "", "bare text", "\n".join(["more words"] * 20_000), "x", "x"]
    for input_rows, expected in [(rows, texts), ([], [])]:
        pages_df = table(spark, input_rows, page_id=pa.int64(), html=pa.string())
        extracted_df = pages_df.select(
            main_text("html", fit_page_model(label_by_markup(pages_df)))
        )
        assert sorted(text for (text,) in extracted_df.collect()) == sorted(expected)
