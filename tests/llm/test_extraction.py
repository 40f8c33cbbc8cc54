"""Test main text extraction on held-out pages. All pages, names and comments are synthetic."""

import html
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.dom import parse_page
from orderloom.llm.extraction import (
    extract_main_text,
    generate_synthetic_pages,
    train_extraction_model,
    predict_main_texts,
    pseudo_label_pages,
)
from orderloom.llm.page_layouts import invented_page
from orderloom.sources.storage import checkpoint
from tests.llm.support import prose, with_conflicting_columns
from tests.support import get_executed_plan, collect_sorted_rows

ONE, TWO, THREE, OTHER = (prose(n_words, n_words) for n_words in (45, 27, 36, 18))
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
COMMENT = f"<div><div><b>Kati</b> 2 May</div><p>{OTHER}</p></div>"
STORY = f"<h1>A title</h1><p>{ONE}</p><p>{TWO}</p>"

# Hand-written page layouts, each paired with its expected article text blocks.
PAGES = {
    "semantic tags": (
        f"""<title>A title - Site</title><header><h1><a href=/>Site</a></h1><nav><ul>{MENU}</ul></nav></header>
        <main><article><header><h1>A title</h1></header><p>{ONE}<p>Yes.<aside>{OTHER}</aside><h2>More</h2>
        <ul><li>salt<li>oil</ul><p>{TWO}</p><footer>Filed under food</footer></article>
        <section id="comments"><h2>Comments</h2>{f"<article><p>{THREE}</p></article>" * 3}</section></main>
        <aside><p>{THREE}</p></aside><footer><p>{OTHER}</p></footer>""",
        ["A title", ONE, "Yes.", "More", "salt", "oil", TWO],
    ),
    "class names": (
        f"""<div id="cookieNotice">{THREE}<button>OK</button></div><div class="top-menu"><ul>{MENU}</ul></div>
        <div class="wrap has-sidebar"><div class="post tag-cookies">{STORY}<div class="ad-slot">{OTHER}</div>
        <blockquote>{THREE}</blockquote></div><div class="sidebar"><h3>About</h3><p>{OTHER}</p></div></div>
        <form><p>{OTHER}</p><label>Mail</label><input></form><div class="site-footer">{OTHER}</div>""",
        ["A title", ONE, TWO, THREE],
    ),
    "no names at all": (
        f"""<div class="x1"><ul>{MENU}</ul></div><div class="x2">{STORY}<p>No.</p><p>{THREE}</p></div>
        <div class="x3">{COMMENT * 4}</div><div class="x4">&copy; 2026 <a href=/>Site</a></div>""",
        ["A title", ONE, TWO, "No.", THREE],
    ),
    "layout table": (
        f"""<TABLE><TR><TD><UL>{MENU}</UL><TD><H1>A title</H1>{ONE}<BR><BR>{TWO}</TABLE>
        <CENTER>Copyright &copy; Site</CENTER>""",
        ["A title", ONE, TWO],
    ),
    "comments known by their caption": (
        f"<nav>{MENU}</nav><article>{STORY}</article><section><h3>2 replies</h3><p>{THREE}<p>{OTHER}</section>",
        ["A title", ONE, TWO],
    ),
    "one comment inside the article": (
        f"<article>{STORY}<section><h2>Kommentare (1)</h2><article><header>Kati</header><p>{THREE}</article></section>",
        ["A title", ONE, TWO],
    ),
    "generated names": (
        f'<ul>{MENU}</ul><div><h1>A title</h1><p class="e3ad91f">{ONE}<p id="7ad4">{TWO}<p class="ad300x250">{OTHER}',
        ["A title", ONE, TWO],
    ),
    "names that are no roles": (
        f"""<nav>{MENU}</nav><article>{STORY}<h2 id="social-life">Social life</h2><p>{THREE}
        <h2 class="section-header"><span id="Reactions">Reactions</span></h2><pre><i class="comment"># add</i></pre>""",
        ["A title", ONE, TWO, "Social life", THREE, "Reactions", "# add"],
    ),
    "a label for screen readers": (
        f'<div role="main">{STORY}<div aria-label="Advertisement">{OTHER}</div><p>{THREE}</p></div>',
        ["A title", ONE, TWO, THREE],
    ),
    "an article in two boxes": (
        f"""<ul>{MENU}</ul><div class="x2">{STORY}</div><div class="sponsored">{OTHER}</div>
        <div class="x2"><p>{THREE}</p></div><div class="x4">&copy; 2026 <a href=/>Site</a></div>""",
        ["A title", ONE, TWO, THREE],
    ),
    "one class for all boxes": (
        "".join(
            f'<div class="row">{row}</div>'
            for row in (f"<ul>{MENU}</ul>", STORY, COMMENT * 3, f"&copy; {OTHER}")
        ),
        ["A title", ONE, TWO],
    ),
    "sections named after their headings": (
        f"""<nav>{MENU}</nav><article>{STORY}<section id="history"><h2>History</h2><p>{THREE}</section>
        <section id="legal-status"><h2>2. Legal status</h2><p>{ONE}</section>
        <section id="comments"><h2>Comments</h2><p>{OTHER}</section></article>""",
        ["A title", ONE, TWO, "History", THREE, "2. Legal status", ONE],
    ),
    "a lone box named after its heading": (
        f'<article>{STORY}<div id="newsletter"><h2>Newsletter</h2><p>{OTHER}</div></article>',
        ["A title", ONE, TWO],
    ),
    "all in one form": (
        f"<form><nav>{MENU}</nav><div>{STORY}</div><footer>{OTHER}</footer>",
        ["A title", ONE, TWO],
    ),
    "thousands of comments": (
        f'<article>{STORY}<div class="comments">{COMMENT * 3000}</div></article>',
        ["A title", ONE, TWO],
    ),
    "a table and code": (
        f"<nav>{MENU}</nav><article>{STORY}<table><tr><th>a<th>b<tr><td>1<td>2</table><pre>x =\n  1</pre></article>",
        ["A title", ONE, TWO, "a", "b", "1", "2", "x = 1"],
    ),
    "very long": (
        f"<nav>{MENU}</nav><article>{STORY}{f'<p>{THREE}<p>Ok' * 10_000}</article><footer>{OTHER}</footer>",
        ["A title", ONE, TWO, *[THREE, "Ok"] * 10_000],
    ),
    "very deep": (
        f"<nav>{MENU}</nav><article>{STORY}{f'<div>{THREE}' * 3000}",
        ["A title", ONE, TWO, *[THREE] * 3000],
    ),
    "one paragraph": (f"<html><body><p>{OTHER}</p></body></html>", [OTHER]),
    "a short article": (
        f"<nav>{MENU}</nav><article><p>Hi</p></article><footer>{ONE}</footer>",
        ["Hi"],
    ),
    "no markup": (f" {ONE}\n", [ONE]),
    "no article": (
        f'<nav>{MENU}</nav><div class="ad">{OTHER}</div><article></article><footer>{TWO}</footer>',
        [],
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extraction_model(checkpoint(generate_synthetic_pages(spark)))


def extract_texts(model, pages) -> list[str]:
    return (
        predict_main_texts(pa.array([page.encode() for page in pages]), model, 0.5)
        .field("text")
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n&nbsp; &amp;lt; &#x5b57;&copy<p>1 < 2",
            ["a bc &lt; 字©", "1 < 2"],
        ),
        (
            'a<script>"</p>"</SCRIPT >b<!-- <p>c --><style>p{}</style><a title="x>y">d</a>',
            ["abd"],
        ),
        (
            '<p hidden>a<p>b<span style="display: none">c</span><select><option>d</select>e<svg/>f',
            ["bef"],
        ),
        (
            "\ufeff<!DOCTYPE html></div><h1>a</h2>b<br/>c<img alt=d><script>e",
            ["a", "b", "c"],
        ),
        (
            "&am<b>p;</b> &#" + "0" * 9000 + "65; &#" + "9" * 9000 + ";<p class='cut",
            ["&amp; A �"],
        ),
        (
            "<a name=top><b><p>a</b> b <a href=/>c</a> d</p>e<button><div>f</button>g",
            ["a b c d", "e", "g"],
        ),
        (
            "<p>a <local-time>b</local-time> c<site-footer>d</site-footer></p><my-card>e</my-card>f",
            ["a b c", *"def"],
        ),
    ],
    ids=[
        "references",
        "raw text",
        "hidden",
        "stray tags",
        "broken",
        "misnested",
        "custom elements",
    ],
)
def test_parses_page_into_text_blocks(source, blocks):
    assert list(filter(None, parse_page(source).texts)) == blocks


@pytest.mark.parametrize(
    "scrap",
    [
        "<",
        "<a ",
        "<!--",
        "<b>x",
        "</i>",
        "<p a='",
        "<ul><li>x",
        "&#1",
        "<div id=x>x",
        "<b><nav id=ad></b>x",
    ],
)
def test_parses_malformed_html_in_linear_time(scrap):
    start_time = time.process_time()
    parse_page(scrap * 50_000)
    assert time.process_time() - start_time < 10


@settings(deadline=None, max_examples=200)
@given(
    parts=st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <h1> <b> </b> <br> <nav> a b".split()
        )
    )
)
def test_parsing_tag_soup_preserves_all_text_in_order(model, parts):
    page = "".join(parts)
    blocks = list(filter(None, parse_page(page).texts))
    assert "".join(blocks) == re.sub("<.*?>", "", page)
    assert set(extract_texts(model, [page])[0].split()) <= set(blocks)


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_from_hand_written_page(model, name):
    page, blocks = PAGES[name]
    assert extract_texts(model, [page])[0].splitlines() == blocks


def test_accuracy_on_held_out_synthetic_pages(model):
    pages, texts = zip(*map(invented_page, range(10_000, 10_400)))
    assert np.mean(np.array(extract_texts(model, pages)) == texts) > 0.92


def test_handles_null_empty_and_duplicate_pages(spark, model):
    rows = [(1, None), (2, ""), (None, STORY), (None, STORY)]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    result = extract_main_text(pages.withColumnRenamed("key", "text"), model)
    actual = result.collect()
    assert [row.text for row in actual] == ["", "", *[f"A title\n{ONE}\n{TWO}"] * 2]
    assert all(0.9 < row.confidence <= 1 and row.row == "mine" for row in actual)
    assert (
        "Exchange" not in get_executed_plan(result)
        and collect_sorted_rows(extract_main_text(pages.limit(0), model)) == []
    )


def test_training_labels_determine_extracted_content(spark):
    def make_page(seed):
        return f"<article><h1>Title</h1><p>{prose(30, seed)}</article><aside><p>{prose(9, seed)}<p>Note</aside>"

    rows = [(make_page(seed), f"{prose(9, seed)}\nNote") for seed in range(20)] * 2 + [
        (None, "text"),
        (make_page(0), None),
    ]
    labelled_df = with_conflicting_columns(
        spark.createDataFrame(rows, "html string, main_text string")
    )
    assert extract_texts(
        train_extraction_model(labelled_df, sample_pages=10), [make_page(99)]
    ) == [f"{prose(9, 99)}\nNote"]
    assert extract_texts(
        train_extraction_model(labelled_df.limit(0)), [make_page(99)]
    ) == [""]


def test_pseudo_labels_only_unambiguous_pages(spark):
    unambiguous_page = f"<nav>{MENU}</nav><article>{STORY}<p class=ad>{OTHER}</article>"
    pages = spark.createDataFrame(
        [
            (unambiguous_page,),
            (unambiguous_page,),
            (f"{unambiguous_page}<div>{THREE}</div>",),
            (STORY,),
            (None,),
        ],
        "html string",
    )
    assert collect_sorted_rows(pseudo_label_pages(pages)) == [
        (unambiguous_page, f"A title\n{ONE}\n{TWO}")
    ]


def test_extracts_exact_article_from_every_sample_page(spark, sample_data):
    def get_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    data_dir = str(sample_data / "sf0.1")
    result = queries.extract_page_texts(spark, data_dir)
    pages = collect_sorted_rows(queries.read_table(spark, data_dir, "pages"))
    assert result.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert collect_sorted_rows(result) == [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    ]
