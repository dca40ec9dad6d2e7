"""Tests for main text extraction on synthetic layouts the decision tree was not trained on."""

import pytest

from forumscope.llm import html_examples, queries
from forumscope.llm.html_extraction import extract_main_text, fit_block_tree
from tests.llm.corpora import make_random_text, write_tables
from tests.support import assert_same_rows, collect_sorted_rows

FIRST = make_random_text(0, 45)
SECOND = make_random_text(1, 30)
OTHER = make_random_text(2, 50)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">All the news</a></ul>'
BODY = f"<h1>The title</h1><p>{FIRST}</p><p>{SECOND}</p>"
TEXT = f"The title\n{FIRST}\n{SECOND}"

PAGES = {
    f"""<html><head><title>Site</title><style>p {{}}</style><script>a = "</p>";</script></head>
    <body class="sidebar"><header><h1>Site</h1>{MENU}</header><main><article>{BODY}
    <div class="ad-slot">{OTHER}</div><footer>Filed under news</footer></article>
    <section id="comments"><article><p>{OTHER}</p></article></section></main>
    <aside><p>{OTHER}</p></aside><form><label>Your name</label><input></form>""": TEXT,
    f"""<div class="page has-sidebar"><div id="topNav">{MENU}</div><div class="cookie-bar">{OTHER}
    </div><div class="post-body">{BODY}</div>
    <div class="comment"><div class="content">{OTHER}""": TEXT,
    f"<form><div>{MENU}</div><div id='content'>{BODY}</div><div>{OTHER}</div></form>": TEXT,
    f"<div id='content'>{BODY}</div>{MENU}<div class='post'><a>An older story</a></div>": TEXT,
    f"<div id='content'>{BODY}<div class='story'>A box</div></div>": f"{TEXT}\nA box",
    f"<div>{MENU}</div><div>{BODY}</div><h3>2 Comments</h3><p>{OTHER}<p>{OTHER}": TEXT,
    f"<main>{BODY}<div><b>Kommentare (1)</b></div><p>{OTHER}</p></main>": TEXT,
    f"<main><p>2 comments</p>{BODY}</main>": f"2 comments\n{TEXT}",
    f"<article>{BODY}<h2>Comments</h2><p>{OTHER}</article>": f"{TEXT}\nComments\n{OTHER}",
    f"<table><tr><td>{MENU}<td>{BODY}<tr><td>{MENU}<td>Made in 2009</table>": TEXT,
    f"<article>{BODY}<p hidden>{OTHER}<div style='display: none'>{OTHER}</div>{MENU}": TEXT,
    "<article><p> a &amp;\n\t<b>b</b>old &#233;&lt;p&gt;<!-- <p>no --><p><b>x<br>y</i></article>": (
        "a & bold é<p>\nx\ny"
    ),
    f"<article><p>{FIRST} <a href='/'>a source</a> {SECOND}<![odd]><a href='cut": (
        f"{FIRST} a source {SECOND}"
    ),
    "<article>"
    + "<div><p>\U0001f600 word" * 10_000: "\n".join(["\U0001f600 word"] * 10_000),
    f"<nav>{MENU}</nav><article></article><footer>{OTHER}</footer>": "",
    FIRST: FIRST,
    " ": "",
    "": "",
    None: "",
}


def test_extracts_main_text_from_pages(spark, tmp_path):
    pages = [(page_id, f"url{page_id}", html) for page_id, html in enumerate(PAGES)]
    pages += [pages[0], (None, None, pages[1][2])]
    result_df = queries.html_extraction(spark, write_tables(tmp_path, pages=pages))
    expected = [
        (page_id, url, PAGES[html], len(PAGES[html])) for page_id, url, html in pages
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("holder", ["main", "div id='content'", "div"])
def test_extraction_resumes_after_comments_heading(spark, tmp_path, holder):
    last_paragraph = make_random_text(3, 40)
    sections = [
        f"<section><h2>Comments</h2><p>{OTHER}</p></section>",
        f"<div><div><b>Comments</b></div><p>{OTHER}</p></div>",
        f"<div><h2>Comments</h2><div class='comment'>{OTHER}</div></div>",
        f"<h2>Comments</h2><h3>A reader</h3><p>{OTHER}</p><h2>More</h2>",
        f"<h3>Comments</h3><p>{OTHER}</p><h2>More</h2>",
        "<table><tr><th>Name</th><th>Comments</th></tr><tr><td>a</td><td>b</td></tr></table>",
        "<table><tr><th>Name<th>Comments<tr><td>a<td>",
    ]
    suffix = f"<p>{last_paragraph}</p><h2>2 Comments</h2><p>{OTHER}</p>"
    pages = [
        (n, None, f"<{holder}>{BODY}{section}{suffix}")
        for n, section in enumerate(sections)
    ]
    rows = queries.html_extraction(spark, write_tables(tmp_path, pages=pages)).collect()
    actual = {
        row.page_id: [part in row.text for part in (SECOND, last_paragraph, OTHER)]
        for row in rows
    }
    assert actual == dict.fromkeys(range(len(sections)), [True, True, False])


def test_block_classifier_generalizes_to_held_out_pages(spark):
    tree = fit_block_tree(html_examples.default_examples(spark))
    held_out_df = html_examples.default_examples(spark, seed=1)
    pages_df = held_out_df.selectExpr("0 AS page_id", "main_text AS url", "html")
    intersection_size = union_size = 0
    for row in extract_main_text(pages_df, tree).collect():
        actual = set(row.text.split("\n"))
        expected = set(row.url.split("\n"))
        intersection_size = intersection_size + len(actual & expected)
        union_size = union_size + len(actual | expected)
    assert intersection_size / union_size >= 0.97


def test_fit_rejects_examples_without_text(spark):
    with pytest.raises(ValueError, match="no text"):
        fit_block_tree(html_examples.default_examples(spark, pages=0))
