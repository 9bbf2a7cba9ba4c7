"""The main text of pages with helpful, missing and misleading names.  All pages are made up for the tests."""

import pytest

from adcredit.llm import page_text

ARTICLE = [
    "Owls in the old mill",
    "Two barn owls have moved into the old mill by the weir, and the miller's family has left the roof open for them.",
    "They hunt at dusk.",
    "The young should fly in the first days of July, and until then the yard is closed to visitors with dogs.",
]
NOTICE = "This site remembers what you read. Go on if you agree to that."
COMMENTS = ["We saw them last night from the bridge, what a sight!", "Please leave them in peace."]


def page(article: str, notice: str, comments: str, comment: str) -> str:
    title, *paragraphs = ARTICLE
    return (
        f"<html><body><div{notice}><p>{NOTICE}</p></div><div><a href='/'>Home</a> <a href='/n'>Nature</a></div>"
        f"<div{article}><h1>{title}</h1>{''.join(f'<p>{p}</p>' for p in paragraphs)}</div>"
        f"<div{comments}>{''.join(f'<div{comment}><p>{c}</p></div>' for c in COMMENTS)}</div></body></html>"
    )


@pytest.mark.parametrize(
    "names",
    [
        ("", "", "", ""),
        (" class='post tags-politics'", "", "", ""),
        (" class='content legal'", " class='a1'", " id='b'", " class='c'"),
        (" class='social-widget'", " class='main'", " class='text'", " class='entry'"),
        (" class='entry'", " class='cookie-notice'", " id='comments'", " class='comment'"),
    ],
)
def test_structure_decides_whatever_the_names(names):
    assert page_text.main_texts([page(*names)]) == ["\n".join(ARTICLE)]


def test_comments_within_an_article_go():
    paragraphs = "".join(f"<p>{p}</p>" for p in ARTICLE)
    comments = "".join(f"<div class='comment'><p>{c}</p></div>" for c in COMMENTS)
    made_up = f"<article>{paragraphs}<div class='comments'>{comments}</div></article>"
    assert page_text.main_texts([made_up]) == ["\n".join(ARTICLE)]


def test_deep_and_long_pages_are_read_whole():
    deep = "<div>" * 20_000 + "<p>One line of text in a very deep page.</p>"
    long = "<article>" + "<p>The same words again and again, in one very long page.</p>" * 20_000 + "</article>"
    first, second = page_text.main_texts([deep, long])
    assert first == "One line of text in a very deep page." and second.count("\n") == 19_999


def test_tables_with_odd_rows(spark):
    rows = [(1, "<article><p>A &lt; B</p></article>", "old"), (1, "<article><p>A &lt; B</p></article>", "old"), (None, None, None), (2, "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = page_text.with_main_text(pages)
    assert got.columns == ["page_id", "text"]
    assert sorted(r.text for r in got.collect()) == ["", "", "A < B", "A < B"]
    assert page_text.with_main_text(pages.limit(0)).collect() == []
