"""Tests that article text is extracted intact from a variety of HTML page layouts."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import prose
from zonelab.llm import queries
from zonelab.llm.html_extraction import extract_main_text, main_text, surges_and_dives


def make_sentence(seed: int, n_words: int) -> str:
    return " ".join(prose(seed, n_words).split())


TITLE, *PARAGRAPHS = [
    "A <title> & more",
    make_sentence(1, 60),
    "Short.",
    make_sentence(2, 90),
    "End.",
]
HEADLINE = f"<h1>{html.escape(TITLE)}</h1>"
SUBHEAD = HEADLINE.replace("h1>", "h2>")
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{make_sentence(n, 4)}</a>" for n in range(6))
    + "</ul>"
)
NOISE = make_sentence(3, 20)
LONG_NOISE = make_sentence(4, 400)

PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>
        <header>{HEADLINE}<p>By someone</header>{BODY}<footer>{NOISE}</footer></article>
        <section id="comments"><article><p>{LONG_NOISE}</article></section></main>
        <aside><p>{LONG_NOISE}</aside>""",
    "named classes": f"""<div class="page has-sidebar"><div class=cookieNotice>{NOISE}</div>
        <div class="post">{HEADLINE}{BODY}</div><div class="user-comments">
        <div><p>{LONG_NOISE}</div><div><p>{NOISE}</div></div>
        <form><p>{NOISE}<input></form></div>""",
    "nameless classes": f"""<div class="q">{LINKS}</div><div class="w">{NOISE}</div>
        <div class="e">{HEADLINE}{BODY}</div><div class="r"><p>{LONG_NOISE}</p></div>
        <div class="t">{NOISE}</div>""",
    "no classes": f"""<div><div>{NOISE}</div><div>{HEADLINE}{BODY}</div>
        <div><h3>Replies</h3><div><p>{LONG_NOISE}</p></div></div><div><p>{NOISE}</p></div></div>""",
    "table layout": f"""<table><tr><td colspan=2>{NOISE}<tr><td><h3>About</h3><p>{NOISE}
        <td>{HEADLINE}{BODY}<tr><td>{NOISE}</table>""",
    "headline apart": f"<div>{NOISE}</div><div id=a><div>{HEADLINE}</div><div>{BODY}</div></div>",
    "other articles": f"""<article>{HEADLINE}{BODY}<article><p>{NOISE}</article></article>
        <article><h2>Next</h2><p>{LONG_NOISE}</article>""",
    "articles as comments": f"<div>{HEADLINE}{BODY}</div><article><p>{LONG_NOISE}</article>",
    "interrupted": f"<div>{HEADLINE}"
    + f"<div class='ad'>{NOISE}</div>{LINKS}<script>a = '</p><p>x'</script>".join(
        f"<p>{text}" for text in PARAGRAPHS
    ),
    "divisions": f"<div class=a>{HEADLINE}{''.join(f'<div>{t}</div>' for t in PARAGRAPHS)}</div>",
    "line breaks": f"<td>{LINKS}</td><td>{HEADLINE}{'<BR/><br>'.join(PARAGRAPHS)}</td>",
    "all in a form": f"<form><nav>{NOISE}</nav>{HEADLINE}{BODY}<p hidden>{NOISE}</form>",
    "header in a name": f"""<div class="page fixed-header"><div>{LINKS}</div>
        <article>{HEADLINE}{BODY}</article><div>{NOISE}</div></div>""",
    "header around all": f'<div class="page fixed-header">{HEADLINE}{BODY}</div><div>{NOISE}</div>',
    "sidebar in a name": f"""<div class="content-sidebar-wrap"><div>{SUBHEAD}{BODY}</div>
        <div class="sidebar"><p>{LONG_NOISE}</div></div><div><p>{NOISE}</div>""",
    "site name as headline": f"""<div><h1>Site</h1><p>All the news that fits.</div>
        <div>{SUBHEAD}{BODY}</div><div><p>{NOISE}</div>""",
    "lead apart": f"""<div><p>{NOISE}</div><div class=top>{HEADLINE}<p>{PARAGRAPHS[0]}</div>
        <div class=share>Share</div><div class=rest><p>{"<p>".join(PARAGRAPHS[1:])}</div>""",
    "title above article": f"<div>{NOISE}</div><div>{HEADLINE}<article>{BODY}</article></div>",
    "layout as a name": f"""<div class="wrapper left-sidebar"><div>{SUBHEAD}{BODY}</div>
        <div id=sidebar><p>{LONG_NOISE}</div></div><div><p>Made by someone</div>""",
    "header of a post": f"<div class=post><header>{HEADLINE}<p>By someone</header>{BODY}</div>",
    "title in a box": f"<div>{NOISE}</div><div class=a>{SUBHEAD}</div><div class=b>{BODY}</div>",
    "comments by heading": f"<div>{HEADLINE}{BODY}</div><div><h3>2 Comments</h3>{BODY}</div>",
    "comments in article": f"""<article>{HEADLINE}{BODY}<div class="comment-list"><p>{LONG_NOISE}
        </div></article>""",
    "parts of comments": f"""<article>{HEADLINE}{BODY}<div class="comment-body"><p>{LONG_NOISE}
        </div><ol class=commentlist><li>{NOISE}</ol><p class="advert-label">Advert</article>""",
    "counted thread": f"""<article>{HEADLINE}{BODY}<section><h2>12 comments</h2>
        <ol><li><p>{NOISE}<li><p>{NOISE}</ol></section></article>""",
    "thread of boxes": f"""<main>{HEADLINE}{BODY}<h2>Comments</h2><div><h4>Ann</h4><p>{NOISE}</div>
        <div><p>{LONG_NOISE}</div></main>""",
}


def make_page(layout: str, nesting_depth: int = 0) -> str:
    head = f"<!DOCTYPE html><html><head><title>{NOISE}</title></head><body>"
    return head + "<div>" * nesting_depth + PAGE_LAYOUTS[layout]


def naive_content_spans(
    lengths: list[float], window: int, threshold: float
) -> list[slice]:
    """Find windows whose text length reaches the threshold and expand each up to empty windows."""
    spans, line = [], 0
    while line < len(lengths):
        if sum(lengths[line : line + window]) >= threshold:
            start = line
            while start > 0 and sum(lengths[start - 1 : start - 1 + window]) > 0:
                start -= 1
            while lengths[start] == 0:
                start += 1
            while sum(lengths[line : line + window]) > 0:
                line += 1
            spans.append(slice(start, line))
        line += 1
    return spans


def naive_main_text(page: str) -> str:
    """Return the longest content span, treating container tags as blank lines and ignoring links."""
    page = re.sub(r"(?s)<(head|script)>.*?</\1>|<a .*?</a>", "", page)
    page = re.sub(r"(</?(p|h1|br)>)+", "\0", page)
    page = re.sub(r"</?(div|nav|article|footer)\b[^>]*>", "\0" * 3, page)
    lines = [
        " ".join(html.unescape(re.sub("<[^>]*>", "", x)).split())
        for x in page.split("\0")
    ]
    spans = naive_content_spans([len(line) for line in lines], 3, 80)
    return max(("\n".join(filter(None, lines[span])) for span in spans), key=len)


@pytest.mark.parametrize("wrappers", [0, 200])
@pytest.mark.parametrize("design", PAGE_LAYOUTS)
def test_extracts_article_from_every_layout(design, wrappers):
    assert main_text(make_page(design, wrappers)).split("\n") == [TITLE, *PARAGRAPHS]


@pytest.mark.parametrize(
    "around", ["<article>{}</article>", "<div class=post>{}</div>", "{}"]
)
def test_keeps_article_content_with_boilerplate_like_class_or_id(around):
    sections = f"""<section id="related-work"><h2 class="section-header">Earlier</h2><p>{NOISE}
        </section><section id="social-impact"><p>the <span class="brand">Acme</span> kettle"""
    page = f"<div class=ad>{NOISE}</div>{around.format(HEADLINE + BODY + sections)}"
    assert main_text(page).split("\n") == [
        TITLE,
        *PARAGRAPHS,
        "Earlier",
        NOISE,
        "the Acme kettle",
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"{HEADLINE}<div>{BODY}</div><h2>More</h2><div>{BODY}</div>",
        f"<div class=one>{HEADLINE}{BODY}</div><div class=two><h2>More</h2>{BODY}</div>",
        f"<div>{SUBHEAD}{BODY}<div class=box><h3>More</h3></div>{BODY}</div>",
        f"<div>{SUBHEAD}<div class=p>{BODY}</div><div>More</div><div class=p>{BODY}</div></div>",
    ],
    ids=["bare", "numbered parts", "box within", "caption between"],
)
def test_extracts_article_split_across_containers(page):
    assert main_text(page).split("\n") == [TITLE, *PARAGRAPHS, "More", *PARAGRAPHS]


@pytest.mark.parametrize("section", [BODY, f"<div>{BODY}</div><h2>More</h2>"], ids=len)
def test_keeps_article_section_titled_comments(section):
    lines = main_text(
        f"<article>{HEADLINE}{BODY}<h2>Comments</h2>{section}</article>"
    ).split("\n")
    assert lines[:10] == [TITLE, *PARAGRAPHS, "Comments", *PARAGRAPHS]


def test_keeps_blockquote_footer_as_attribution():
    page = f"<article>{BODY}<blockquote><p>So.<footer>Someone</footer></blockquote><footer>Tags"
    assert main_text(page).split("\n") == [*PARAGRAPHS, "So.", "Someone"]


def test_page_title_distinguishes_headline_from_site_name():
    page = f"<title>{html.escape(TITLE)} | Site</title><h1>Site</h1><p>{NOISE}<div>{SUBHEAD}{BODY}"
    assert main_text(page).split("\n") == [TITLE, *PARAGRAPHS]


def test_boilerplate_class_downweights_text_without_excluding_it():
    assert main_text(f"<div class=sidebar><p>{NOISE}</div>") == ""
    assert (
        main_text(f"<div class=sidebar>{f'<p>{LONG_NOISE}' * 3}</div>").count(
            LONG_NOISE
        )
        == 3
    )


def test_keeps_all_spans_of_equal_weight():
    page = f"<article>{BODY}</article><div><p>{NOISE}</div><article>{BODY}</article>"
    assert main_text(page).split("\n") == PARAGRAPHS * 2


@given(
    st.lists(st.sampled_from([0, 0, 0, 0, 1, 30, 60, 90]), max_size=40),
    st.integers(1, 5),
)
def test_content_spans_match_naive_implementation(lengths, window):
    assert list(surges_and_dives(lengths, window, 80)) == naive_content_spans(
        lengths, window, 80
    )


def test_long_sample_pages_match_naive_extraction(spark, sample_dir):
    pages = (
        queries.read_table(spark, sample_dir, "pages")
        .where("length(html) > 2000")
        .collect()
    )
    assert len(pages) > 50
    assert [main_text(row.html) for row in pages] == [
        naive_main_text(row.html) for row in pages
    ]


def test_boilerplate_remains_without_span_detection(spark, sample_dir, monkeypatch):
    pages = [
        row.html for row in queries.read_table(spark, sample_dir, "pages").collect()
    ]
    pages += [
        make_page(layout) for layout in PAGE_LAYOUTS if layout.endswith("classes")
    ]
    articles = [main_text(page) for page in pages]
    monkeypatch.setattr(
        "zonelab.llm.html_extraction.surges_and_dives", lambda *_: [slice(None)]
    )
    assert all(len(main_text(page)) > len(text) for page, text in zip(pages, articles))


def test_uses_text_density_without_markup_hints():
    page = f"<div class=a><p>Hello</div><div class=b>{BODY}</div><div class=c><p>{NOISE}</div>"
    assert main_text(page).split("\n") == PARAGRAPHS


def test_keeps_article_sections_lists_tables_and_bylines():
    page = f"""<div><div>{HEADLINE}<p>By someone</div><section>{BODY}<ul><li>one<li>two</ul>
        </section><section><table><tr><td>1<td>2</table><p><a href=x>A link</a><p>End.</section>"""
    trailing_lines = ["one", "two", "1", "2", "A link", "End."]
    assert main_text(page).split("\n") == [
        TITLE,
        "By someone",
        *PARAGRAPHS,
        *trailing_lines,
    ]


def test_content_spans_extend_to_surrounding_empty_windows():
    lengths = [9, 0, 0, 0, 5, 60, 0, 0, 70, 30, 2, 0, 0, 0, 20, 0, 0, 0, 90]
    assert list(surges_and_dives(lengths, 3, 80)) == [slice(4, 11), slice(18, 19)]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t b <b>c</b>d <a href=x>e</a> f g h </p>", "a b cd e f g h"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy &unknown;",
            "<p> &amp; é😀 © &unknown;",
        ),
        ("<p>1 < 2 <!-- <p>no --> <img alt='a > b'>yes", "1 < 2 yes"),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("no markup at all", "no markup at all"),
        ("<p>cut off <a href='", "cut off"),
        ("<p>kept</p><script>never closed <p>", "kept"),
        (f"<div>{NOISE}</div><article><h1>Hi</h1><p>Hi</article>", "Hi\nHi"),
        (f"<nav>{LINKS}</nav><footer>{NOISE}</footer>", ""),
    ],
)
def test_small_pages(page, text):
    assert main_text(page) == text


@given(
    st.lists(
        st.sampled_from(re.findall("<[^>]*>", "".join(PAGE_LAYOUTS.values())))
        | st.text()
    )
)
def test_arbitrary_markup_yields_normalized_nonempty_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_null_empty_long_and_duplicate_pages(frame):
    long_page = "<div><p><b>\U0001f600 word" * 50_000
    rows = [
        (None, "x", None),
        ("", None, 1),
        (long_page, "", 2),
        *[("<p>twin", "x", 3)] * 2,
    ]
    schema = "html string, TEXT string, n_chars int"
    expected = ["", "", "\n".join(["\U0001f600 word"] * 50_000), "twin", "twin"]
    actual = extract_main_text(frame(schema, rows)).drop("html").collect()
    assert actual == [(text, len(text)) for text in expected]
    assert extract_main_text(frame(schema, [])).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in queries.read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == sorted(expected)
