from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm import jobs
from pricewright.llm.html_extraction import extract_main_text, extract_article
from tests.llm.building import collect_sorted

LINES = [
    "The harbour was quiet that morning, and the boats, still wet with rain, lay side by side along the quay.",
    "Short one.",
    "By noon the market had opened, with fish, bread and fruit, and nobody spoke of the storm any more.",
]
BODY = "".join(f"<p>{line}</p>" for line in LINES)
LINKS = "".join(
    f'<li><a href="/{n}">Another story, number {n}, that you might also like to read</a>'
    for n in range(9)
)
COMMENTS_HTML = (
    "<p>Great piece, thanks, really, I loved it, and my aunt, who lives there, says that it is all true.</p>"
    * 9
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><aside>{COMMENTS_HTML}</aside>",
    "classes": f'<div id="topMenu">Home</div><div class="post">{BODY}</div><div class="comment-list">{COMMENTS_HTML}</div>',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div></div><div>All ours, 2020</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Small print</table>",
    "split": f'<div class="c">{BODY[: BODY.rindex("<p>")]}</div><div class=ad>Buy!</div><div class="c"><p>{LINES[2]}',
    "insets": f'<main><p>{LINES[0]}<div class="advert">Buy, now</div><p>{LINES[1]}<form>Mail, please<input></form>'
    f"<p hidden>Secret<p>{LINES[2]}<button>Share</button></p><ul>{LINKS}</ul></main>",
    "wrapped": f'<body class="sidebar-left"><form><div class="has-sidebar"><main>{BODY}</main></div></form>',
    "commented": f'<article>{BODY}<section id="comments"><article>{COMMENTS_HTML}</article></section></article>',
    "headed thread": f"<div>{BODY}</div><div><h3>9 Comments</h3>{COMMENTS_HTML}</div>",
    "sections": f"<div><section><p>{LINES[0]}</section><p>{LINES[1]}<section><p>{LINES[2]}</section></div>",
    "breaks": f"<div>{'<br> <br>'.join(LINES)}</div><footer>{COMMENTS_HTML}</footer>",
    "scripts": f'<title>T</title><script>a="</p><p>b"</script><!-- <p>c --><div title="a > b">{BODY}<style>p{{}}',
    "deep": "<div>" * 20_000 + BODY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article(LAYOUTS[layout]).split("\n") == LINES


def test_excludes_comments_with_bylines_regardless_of_class_name():
    posts = f'<div class="k7"><div>Made-up Reader, 3 May</div>{COMMENTS_HTML}</div>' * 3
    assert extract_article(f"<div><h1>Title</h1>{BODY}</div><div>{posts}</div>").split(
        "\n"
    ) == ["Title", *LINES]


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<article><header><h1> A &amp;lt; B </h1></header>"
    page += "<p>caf&eacute;\n\t<b>bold</b>ly<br>1 < 2&#33;<ul><li>x<li>y"
    assert extract_article(page) == "A &lt; B\ncafé boldly 1 < 2!\nx\ny"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' a,&",
                *re.findall("<[^>]*>", "".join(LAYOUTS.values()))[:400],
                "<!--",
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_article("".join(fragments)).split("\n")
    )


def test_handles_edge_cases_and_long_pages(spark):
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav><footer>End</footer>",
        "plain 😀",
        f"<article>{BODY * 5000}",
    ]
    rows = collect_sorted(
        extract_main_text(
            spark.createDataFrame(enumerate(pages), "page_id long, html string")
        ),
        "page_id",
    )
    texts = ["", "", "", "plain 😀", "\n".join(LINES * 5000)]
    assert [(row["text"], row["n_chars"]) for row in rows] == [
        (text, len(text)) for text in texts
    ]


def test_article_job_extracts_every_text_block(spark, medium_data):
    pages = collect_sorted(
        spark.read.parquet(f"{medium_data}/pages.parquet"), "page_id"
    )
    for page, row in zip(
        pages,
        collect_sorted(jobs.page_articles(spark, medium_data), "page_id"),
        strict=True,
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        assert row["text"] == "\n".join(filter(None, blocks))
