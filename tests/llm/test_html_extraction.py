"""Test wrapper inference and main-text extraction on synthetic sites."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oresift.llm.html_extraction import Site, extract_main_text
from tests.comparison import assert_rows_equal
from tests.llm.made_up import generate_text
from tests.llm.made_up_sites import SyntheticSite

PAGES_SCHEMA = "page_id bigint, url string, html string"

LAYOUTS = {
    "semantic tags": """<!DOCTYPE html><html><head><title>{title}</title><script>var t="</p>";</script></head><body>
        <header><h1>The site</h1></header><nav>{menu}</nav><div class="ad">{advert}</div>
        <article><header><h1>{title}</h1></header>{body}<aside>{teaser}</aside><form><p>Write to us</p></form></article>
        <section id="comments">{comments}</section><footer>&copy; {teaser}</footer>""",
    "telling classes": """<div id="topbar">{menu}</div><div class="page with-sidebar"><div class="post"><h1>{title}</h1>
        {body}<div class="shareButtons">Share {title}</div></div><div class="sidebar">{teaser}</div></div>
        <div class="cookie-notice">We use cookies</div>""",
    "meaningless classes": """<div class="qx"><h1>The site</h1>{menu}</div><div class="zk"><div class="vb">
        <h1>{title}</h1><div class="mm">{advert}</div>{body}<p class="tt">Subscribe today.</p><div>{menu}</div></div>
        <div class="rw">{comments}</div></div><div class="pl">Every right is ours</div>""",
    "bare blocks": """<div>{menu}</div><div>A notice that every page shows</div><div><h1>{title}</h1>{body}</div>
        <div>{comments}</div><div>{advert}</div>""",
    "headline apart": """<div class="qx">{menu}</div><div class="zk"><div class="hd"><h1>{title}</h1></div>
        <div class="bd">{body}</div></div><div class="pl">{teaser}</div>""",
    "two headers": """<div class="site-header"><h1>The site</h1></div><div class="entry"><div class="entry-header">
        <h1>{title}</h1><p>{teaser}</p></div>{body}</div><div class="comments">{comments}</div>""",
    "table": """<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>{teaser}<tr><td>The same last line</table>""",
}


def page(layout, seed):
    """Return the HTML of a synthetic page and its expected article text."""
    rng = random.Random(seed)
    title = generate_text(f"title{seed}", 5)
    paragraphs = [
        f"{generate_text(f'{seed}.{n}', rng.randint(20, 60))} <&> é"
        for n in range(rng.randint(1, 6))
    ]
    comments = (
        f"<div><b>reader</b><p>{generate_text(f'c{seed}.{n}', 15)}</p></div>"
        for n in range(rng.randint(0, 4))
    )
    markup = LAYOUTS[layout].format(
        title=title,
        body="".join(
            f"<p>\n{html.escape(text).replace(' ', '  <em> </em>', 1)}</p>"
            for text in paragraphs
        ),
        menu="".join(
            f'<a href="/{word}">{word}</a> '
            for word in generate_text(seed, rng.randint(3, 6)).split()
        ),
        advert=generate_text(f"advert{seed % 3}", 8),
        teaser=generate_text(f"teaser{seed}", 10),
        comments="".join(comments),
    )
    return markup, "\n".join([title, *paragraphs])


def test_infers_slots_optionals_and_repeats_from_mismatches():
    site = Site(
        [
            "<h1>Books</h1><p>Ann</p><dl><dt>a<dd>1</dl>",
            "<h1>Books</h1><div class=new7>New</div><p>Bo</p><dl><dt>b<dd>2<dt>c<dd>3</dl><ul><li>x<li>y</ul>",
            "<h1>Books</h1><p>Cy</p><dl><dt>d<dd>4</dl><ul></ul>",
        ]
    )
    assert str(site.wrapper) == (
        "<body><h1>Books</>(<div.new>New</>)?<p>#text</><dl>(<dt>#text</><dd>#text</>)+</>(<ul>(<li>#text</>)*</>)?</>"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(layout):
    pages, articles = zip(*(page(layout, page_id) for page_id in range(20)))
    assert Site(pages).main_texts() == list(articles)


def test_supports_multiple_templates_per_host():
    pages, articles = zip(
        *(
            page(layout, 100 * i + n)
            for n in range(12)
            for i, layout in enumerate(LAYOUTS)
        )
    )
    assert Site(pages).main_texts() == list(articles)


def test_high_precision_and_recall_on_random_layouts():
    actual, expected = Counter(), Counter()
    for seed in range(1000, 1100):
        pages, articles = zip(*map(SyntheticSite(seed).page, range(16)))
        for word_counts, texts in (
            (actual, Site(pages).main_texts()),
            (expected, articles),
        ):
            word_counts.update(
                (seed, page_id, word)
                for page_id, text in enumerate(texts)
                for word in text.split()
            )
    assert (actual & expected).total() >= max(
        0.99 * actual.total(), 0.999 * expected.total()
    )


@pytest.mark.parametrize("names", ["meaningless", "none"])
@pytest.mark.parametrize("comments", ["beside", "within"])
def test_detects_comments_and_teasers_by_structure(names, comments):
    site = SyntheticSite(
        1, names=names, comments=comments, title="h2", sidebar="before", advert="none"
    )
    pages, articles = zip(*map(site.page, range(20)))
    assert Site(pages).main_texts() == list(articles)


@pytest.mark.parametrize(
    ("part", "intro_words"),
    [
        ("<section><h2>{}</h2><p>{}</p></section>", 60),
        ("<tr><th>{}<td>{}</tr>", 60),
        ("<div><div class=who>{}</div><p>{}</p></div>", 2),
    ],
    ids=["sections", "table rows", "posts of a forum"],
)
def test_preserves_content_with_repeated_structure(part, intro_words):
    pages, articles = [], []
    for page_id in range(6):
        title = generate_text(f"title{page_id}", 4)
        intro = generate_text(f"intro{page_id}", intro_words)
        parts = [
            (
                generate_text(f"head{page_id}.{n}", 2),
                generate_text(f"body{page_id}.{n}", 40),
            )
            for n in range(4)
        ]
        pages.append(
            f"<h1>{title}</h1><p>{intro}</p><div>{''.join(part.format(*texts) for texts in parts)}</div>"
        )
        articles.append(
            "\n".join([title, intro, *(text for texts in parts for text in texts)])
        )
    assert Site(pages).main_texts() == articles


@pytest.mark.parametrize("n_pages", [1, 2, 3, 20])
@pytest.mark.parametrize(
    "body",
    [
        "<h2>Ingredients</h2><ul><li>{0}<li>Salt</ul><h2>Method</h2><p>Heat the oven.</p><ol><li>{1}</ol>",
        "<p>The <span class=search-term>{0}</span> closed at <span class=share-price>12.5</span> today.</p>",
        "<section id=side-effects><p>{0}</section><section id=related-work><p>{1}</section>"
        "<h2 id=search>Search</h2><p>{2}",
        "<ul><li>Install <a href=/tools>the command line tools</a></li></ul><p>{0}",
        "<div><div><div class=q>{0}</div><p>{1}</p></div><div><div class=q>Why?</div><p>{2}</p></div></div>",
        "<table><thead><tr><th>Name<th>Notes<tbody><tr><td><a href=/a>{0}</a><td>{1}</table>",
        "<section><header><h2>Summary</h2></header><p>{1}</p></section>",
    ],
    ids=[
        "headings",
        "named spans",
        "named sections",
        "linked item",
        "questions",
        "table head",
        "boxed heading",
    ],
)
def test_preserves_full_article_body(body, n_pages):
    pages, articles = [], []
    for page_id in range(n_pages):
        body_html = body.format(
            *(
                generate_text(f"{page_id}.{i}", n_words)
                for i, n_words in enumerate([3, 25, 25])
            )
        )
        article_html = f"<h1>{generate_text(page_id, 4)}</h1><p>{generate_text(f'intro{page_id}', 50)}</p>{body_html}"
        links = "".join(
            f"<li><a href=/{word}>{word}</a> (3)"
            for word in generate_text(f"links{page_id}", 4).split()
        )
        comment_html = (
            f"<div class=comment-list><p>{generate_text(f'remark{page_id}', 30)}</div>"
        )
        pages.append(
            f"<ul>{links}</ul><article>{article_html}<ul>{links}</ul>{comment_html}</article>"
        )
        articles.append(
            "\n".join(
                filter(
                    None,
                    re.split(
                        "<[^>]*>", re.sub("</?(a|span)\\b[^>]*>", "", article_html)
                    ),
                )
            )
        )
    assert Site(pages).main_texts() == articles


def test_wrapper_overrides_class_name_hints_and_drops_unlabelled_boilerplate():
    notices = [(generate_text(f"title{n}", 3), generate_text(n, 40)) for n in range(5)]
    layout = """<div>Town hall, room 4</div><h2>{}</h2><div class=notice><p>{}</p></div>
        <h3>See also</h3><div><a href=/>x</a></div>"""
    pages = [layout.format(*notice) for notice in notices]
    assert Site(pages).main_texts() == ["\n".join(notice) for notice in notices]
    assert Site(pages[:1]).main_texts() == [
        f"Town hall, room 4\n{notices[0][0]}\nSee also"
    ]


@pytest.mark.parametrize("depth", [125, 3000])
def test_nesting_depth_does_not_affect_extracted_text(depth):
    pages, articles = zip(*(page("semantic tags", page_id) for page_id in range(3)))
    assert Site(
        [markup.replace("<body>", "<div>" * depth) for markup in pages]
    ).main_texts() == list(articles)


def test_infers_repeated_group_of_any_length():
    group = "".join(f"<p class={name}>x" for name in "abcdefg")
    assert (
        str(Site([group, group * 3]).wrapper)
        == f"<body>({''.join(f'<p.{name}>x</>' for name in 'abcdefg')})+</>"
    )


def test_selects_first_article_on_tie():
    markup = (
        "<article><h1>One</h1><p>first</article><article><h1>Two</h1><p>other</article>"
    )
    assert Site([markup]).main_texts() == ["One\nfirst"]


def test_infers_template_when_pages_exceed_cohort_bytes(corpus):
    cases = [
        (n, "https://large.example/", *page("meaningless classes", n))
        for n in range(20)
    ]
    result = extract_main_text(
        corpus([case[:3] for case in cases], PAGES_SCHEMA), cohort_bytes=640
    )
    assert_rows_equal(result, [(page_id, url, text) for page_id, url, _, text in cases])


def test_preserves_article_split_by_advert():
    site = SyntheticSite(
        1, names="classes", title="missing", body="sections", advert="within"
    )
    pages, articles = zip(*map(site.page, range(20)))
    assert Site(pages).main_texts() == list(articles)


def test_duplicate_and_near_duplicate_articles_are_not_boilerplate():
    markup, article = page("semantic tags", 5)
    assert Site([markup] * 5).main_texts() == [article] * 5
    word = max(article.split("\n"), key=len).split()[5]
    variants = Site([markup.replace(word, f"{word}{n}") for n in range(5)])
    assert variants.main_texts() == [
        article.replace(word, f"{word}{n}") for n in range(5)
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("\ufeffplain &lt;b&gt; 1 < 2 &#233;&amp", "plain <b> 1 < 2 é&"),
        (
            "<P title='a>b'>un<B>closed<BR/>next<!-- <p>no --><p>cut <a href=",
            "unclosed\nnext\ncut",
        ),
        ("</div><p>a<span hidden>b</span><svg/>c</p><style>p{}", "ac"),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<form><h1>Title</h1><p>A whole page in a form</p></form>",
            "Title\nA whole page in a form",
        ),
        (
            "<article class='post has-comments'><h1>A</h1><p>b</article><p>Longer than the story",
            "A\nb",
        ),
    ],
    ids=[
        "no tags",
        "unclosed tags",
        "hidden parts",
        "deep nesting",
        "form around all",
        "misleading class",
    ],
)
def test_extracts_text_from_single_malformed_page(markup, text):
    assert Site([markup]).main_texts() == [text]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<pre><code>x = 1 <span class='token comment'># one</span></code></pre>",
            "x = 1 # one",
        ),
        ("<p>a <span class=ad><span>Buy</span> now</span> b", "a b"),
        ("<h2 class=section-header>Part</h2><p>Words", "Part\nWords"),
        ("<header><h1>The site</h1></header><p>Words", "Words"),
    ],
    ids=["coloured code", "nested advert", "section heading", "site heading"],
)
def test_interprets_class_names_in_context(markup, text):
    assert Site([markup]).main_texts() == [text]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> </p> <div> </div> <li> <h1> <td> <nav> <br> x y".split()
            )
        ),
        max_size=5,
    )
)
def test_arbitrary_markup_returns_one_text_per_page(token_lists):
    texts = Site([" ".join(tokens) for tokens in token_lists]).main_texts()
    assert len(texts) == len(token_lists) and set("".join(texts)) <= set("xy \n")


def test_handles_host_skew_and_edge_case_rows(corpus):
    paragraphs = [generate_text(n, 30) for n in range(6000)]
    cases = [
        (n, f"https://Hot.example:80/{n}", *page("meaningless classes", n))
        for n in range(150)
    ]
    cases += [
        (200, "https://single.example/", *page("semantic tags", 1)),
        (201, "https://hot.example/null", None, ""),
        (None, None, "", ""),
        (202, "not a url", "<p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
        *[(203, "https://repeated.example/", *page("telling classes", 2))] * 90,
    ]
    result = extract_main_text(
        corpus([case[:3] for case in cases], PAGES_SCHEMA), cohort_pages=40
    )
    assert_rows_equal(result, [(page_id, url, text) for page_id, url, _, text in cases])
    assert_rows_equal(extract_main_text(corpus([], PAGES_SCHEMA)), [])
