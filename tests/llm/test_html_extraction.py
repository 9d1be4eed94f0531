"""All HTML pages in this module are synthetic test data."""

import random
import re
from collections import Counter
from html import unescape

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strandline.llm import queries
from strandline.llm.html_blocks import split_blocks
from strandline.llm.html_extraction import extract_main_text
from tests.llm.samples import CONFLICTING_COLUMNS, bag, read_table_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

GOOD_PARAGRAPH = " ".join(
    ["It was the best of the rivers that we have seen in a long day on the road."] * 3
)
NEAR_GOOD_PARAGRAPH = (
    "This is one of the shorter notes that a reader of the page may well want to see."
)
NAV_LINKS_HTML = '<div><a href="/a">Home</a> | <a href="/b">Archive</a></div>'
KEYWORD_SPAM = "cheap flights hotels rental cars insurance tickets bargains discounts coupons vouchers"

CASES = [
    (None, ""),
    ("", ""),
    ("<nav>Menu</nav><footer>Foot", ""),
    (
        "<article><h1>A &amp; B</h1><p>x&lt;y&#33; <b>bo</b>ld<br>new\n\t line&nbsp;end",
        "A & B x<y! bold new line end",
    ),
    (
        '<title>T</title><script>a="</p><article>"</script><style>p{}</style><article>1 < 2<!-- <p>no -->',
        "1 < 2",
    ),
    (
        '<article><p title="a>b">One</p><div class="ad-slot">Buy</div><P>Two<span hidden>x</span></article>',
        "One Two",
    ),
    (
        f"<article><p>{NEAR_GOOD_PARAGRAPH}</p>{NAV_LINKS_HTML}<form><p>Mail</form></article><div>{GOOD_PARAGRAPH}</div>",
        f"{NEAR_GOOD_PARAGRAPH} {GOOD_PARAGRAPH}",
    ),
    (
        f'<article>Body</article><section id="comments"><article><p>{GOOD_PARAGRAPH}</article></section>',
        "Body",
    ),
    (
        "<header><h1>Site</h1></header><article><header><h1>Title</h1>by me</header>Body</article>",
        "Title Body",
    ),
    (
        '<article><p class="notice">Cookies<p>See <a href="/r">the whole long report</a>',
        "See the whole long report",
    ),
    (
        f'<body class="sidebar"><div class="post has-comments">Body</div><aside>{GOOD_PARAGRAPH}</aside>{KEYWORD_SPAM}',
        "Body",
    ),
    (f"<form>{NAV_LINKS_HTML}<article>Only text</article></form>", "Only text"),
    (
        f"{NAV_LINKS_HTML}<div>Menu</div><div>{GOOD_PARAGRAPH}</div><div>Short</div><div>{GOOD_PARAGRAPH}</div><div>Top</div>",
        f"{GOOD_PARAGRAPH} Short {GOOD_PARAGRAPH}",
    ),
    (
        f"<div>{GOOD_PARAGRAPH}</div><div>So</div><div>{NEAR_GOOD_PARAGRAPH}</div><div>Top</div>{NAV_LINKS_HTML}<div>{NEAR_GOOD_PARAGRAPH}</div>",
        f"{GOOD_PARAGRAPH} So {NEAR_GOOD_PARAGRAPH}",
    ),
    (
        f"<div>{KEYWORD_SPAM}</div><h2>Title</h2><p>{GOOD_PARAGRAPH}</p><p>&copy; Someone</p>",
        f"Title {GOOD_PARAGRAPH}",
    ),
    (f"{NAV_LINKS_HTML}<p>Just this.</p>{NAV_LINKS_HTML}", "Just this."),
    ("<article>" + "<div><b>deep </i>" * 30_000, " ".join(["deep"] * 30_000)),
]


def extract_article_text(html):
    article = html[html.index("<article>") : html.index("</article>")]
    return " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())


def test_extracts_text_from_semantic_generic_and_edge_case_html(spark):
    rows = [(n, f"u{n}", html, text) for n, (html, text) in enumerate(CASES)]
    rows += [rows[3], (None, None, *CASES[3])]
    pages = spark.createDataFrame([row[:3] for row in rows], PAGES_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit(1))
    )
    actual = bag(
        extract_main_text(pages.withColumn("text", F.lit(0))), "page_id", "url", "text"
    )
    assert actual == Counter((page_id, url, text) for page_id, url, _, text in rows)


def test_keeps_main_content_and_drops_article_tagged_teaser(spark):
    teaser = "<article><p>Read next</p></article>"
    cases = [
        (
            f"<main><h1>Title</h1><p>{GOOD_PARAGRAPH}</p></main>{teaser}",
            f"Title {GOOD_PARAGRAPH}",
        ),
        (f"<main><p>Brief.</p>{teaser}<div>{KEYWORD_SPAM}</div></main>", "Brief."),
        (
            f"{teaser}{NAV_LINKS_HTML}<div>{GOOD_PARAGRAPH}</div><div>{NEAR_GOOD_PARAGRAPH}</div><div>Top</div>",
            f"{GOOD_PARAGRAPH} {NEAR_GOOD_PARAGRAPH}",
        ),
        (
            f"<div><p>{NEAR_GOOD_PARAGRAPH}</p><p>{NEAR_GOOD_PARAGRAPH}</p></div>{NAV_LINKS_HTML}{teaser}",
            f"{NEAR_GOOD_PARAGRAPH} {NEAR_GOOD_PARAGRAPH}",
        ),
        (
            f"<p>Welcome</p><article><p>{GOOD_PARAGRAPH}</p></article><div>{NEAR_GOOD_PARAGRAPH}</div>",
            GOOD_PARAGRAPH,
        ),
    ]
    pages = spark.createDataFrame(
        [(n, "u", html) for n, (html, _) in enumerate(cases)], PAGES_SCHEMA
    )
    assert [row.text for row in sorted(extract_main_text(pages).collect())] == [
        text for _, text in cases
    ]


def test_keeps_articles_in_boilerplate_like_containers_and_drops_nested_boilerplate(
    spark,
):
    russian = " ".join(
        ["Мы шли по реке весь день, и к вечеру он сказал, что до дома уже не далеко."]
        * 3
    )
    chinese = "我们沿着河走了一整天，傍晚才到家。" * 12
    body_html = f"<h1>Title</h1><p>{GOOD_PARAGRAPH}</p>"
    body_text = f"Title {GOOD_PARAGRAPH}"
    cases = [
        (f'<article class="post comments-open">{body_html}</article>', body_text),
        (
            f'<div class="content-sidebar-wrap"><article>{body_html}</article><aside>{GOOD_PARAGRAPH}</aside></div>',
            body_text,
        ),
        (
            f'<div class="content-sidebar-wrap"><div>{body_html}</div><div id="sidebar">{GOOD_PARAGRAPH}</div></div>',
            body_text,
        ),
        (
            f'<form id="page">{NAV_LINKS_HTML}<div class="content">{body_html}</div><div>Send</div></form>',
            body_text,
        ),
        (
            f"<form>{NAV_LINKS_HTML}<div>{body_html}</div><div>Send</div></form>",
            body_text,
        ),
        (f"<div>{body_html}</div><form><p>Your mail address</p></form>", body_text),
        (
            f'<article>{body_html}<section id="side-effects"><h2>Risks</h2><li>Nausea</section>',
            f"{body_text} Risks Nausea",
        ),
        (
            f"<article><header><h1>A</h1><div>by me</div><p>Lead.</p></header><p>{GOOD_PARAGRAPH}</article>",
            f"A Lead. {GOOD_PARAGRAPH}",
        ),
        (f"{NAV_LINKS_HTML}<div>{russian}</div><div>Наверх</div>", russian),
        (f"{NAV_LINKS_HTML}<div>{chinese}</div><div>返回</div>", chinese),
        (
            f"<article>{body_html}<div>{KEYWORD_SPAM}</div><p>{NEAR_GOOD_PARAGRAPH}</p><p>© 2020 Site</p></article>",
            f"{body_text} {NEAR_GOOD_PARAGRAPH}",
        ),
        (
            f"<article>{body_html}{NAV_LINKS_HTML}<p>{KEYWORD_SPAM}</p></article>",
            body_text,
        ),
        (
            f'<article>{body_html}<div class="entry-footer">Filed</div></article><ol class="comment-list"><li>{GOOD_PARAGRAPH}',
            body_text,
        ),
        (f'<div class="sidebar"><article>{body_html}</article></div>', body_text),
        (
            f'<div class="ad">{GOOD_PARAGRAPH}</div><article></article><footer><p>{GOOD_PARAGRAPH}</footer>',
            "",
        ),
    ]
    pages = spark.createDataFrame(
        [(n, "u", html) for n, (html, _) in enumerate(cases)], PAGES_SCHEMA
    )
    assert [row.text for row in sorted(extract_main_text(pages).collect())] == [
        text for _, text in cases
    ]


def test_two_pass_classification_matches_reference(spark):
    # Map each fragment to its first-pass labels: without semantic markup, then inside an <article>.
    fragment_labels = {
        f"<div>{GOOD_PARAGRAPH}</div>": "gg",
        f"<div>{NEAR_GOOD_PARAGRAPH}</div>": "ng",
        "<div>Short</div>": "sn",
        "<p>Brief.</p>": "ng",
        f"<p>{KEYWORD_SPAM}</p>": "nn",
        f"<div>{KEYWORD_SPAM}</div>": "bb",
        "<p>© Someone</p>": "bb",
        NAV_LINKS_HTML: "bb",
    }

    def is_good(labels, index):
        sides = labels[:index][::-1] + "b", labels[index + 1 :] + "b"
        nearest_good_or_bad, nearest_non_short = (
            [side.lstrip(skipped)[0] for side in sides] for skipped in ("ns", "s")
        )
        return {
            "g": True,
            "b": False,
            "n": "g" in nearest_good_or_bad,
            "s": "g" in nearest_good_or_bad and "b" not in nearest_non_short,
        }[labels[index]]

    rng, rows, expected = random.Random(9), [], []
    for page_id in range(600):
        fragments, in_article = (
            rng.choices(list(fragment_labels), k=rng.randint(1, 9)),
            page_id % 2,
        )
        labels = "".join(
            fragment_labels[fragment][in_article] for fragment in fragments
        )
        labels = labels if "g" in labels else labels.replace("n", "g")
        rows.append((page_id, "u", "<article>" * in_article + "".join(fragments)))
        expected.append(
            [
                re.sub("<.*?>", "", fragment)
                for index, fragment in enumerate(fragments)
                if is_good(labels, index)
            ]
        )
    assert [
        row.blocks
        for row in sorted(
            extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
        )
    ] == expected


def test_query_returns_article_text_for_each_page(spark, corpus_dir):
    expected = Counter()
    for page_id, url, html in read_table_rows(
        corpus_dir, "pages", "page_id", "url", "html"
    ):
        text = extract_article_text(html)
        expected[page_id, url, text, len(text)] += 1
    assert bag(queries.html_extraction(spark, corpus_dir)) == expected


def test_block_rules_extract_articles_without_semantic_markup(spark, corpus_dir):
    pages = read_table_rows(corpus_dir, "pages", "page_id", "url", "html")
    container_pattern = re.compile(
        r"(</?)(?:article|aside|div|footer|header|main|nav|section)\b[^>]*"
    )
    generic_pages = spark.createDataFrame(
        [
            (page_id, url, container_pattern.sub(r"\1div", html))
            for page_id, url, html in pages
        ],
        PAGES_SCHEMA,
    )
    actual = Counter(
        (row.page_id, word)
        for row in extract_main_text(generic_pages).collect()
        for word in row.text.split()
    )
    expected = Counter(
        (page_id, word)
        for page_id, _, html in pages
        for word in extract_article_text(html).split()
    )
    assert expected <= actual and expected.total() > 0.99 * actual.total()


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "li",
                "a href=",
                '"',
                "<!--",
                "&",
                " x ",
                "<b>",
                "</p>",
                "/>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(fragments):
    assert all(
        block.text and block.text == block.text.strip()
        for block in split_blocks("".join(fragments))
    )


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).isEmpty()
