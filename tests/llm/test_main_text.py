"""Tests for main text extraction. The pages defined here are synthetic and not in the decision tree's training set."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from geoconflate.llm import jobs
from geoconflate.llm.corpus import SCHEMAS
from geoconflate.llm.html_tokens import EndTag, StartTag, tokens
from geoconflate.llm.main_text import (
    BlockClassifier,
    load_example_pages,
    extract_labelled_blocks,
)
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal, make_df, read_records, rows

LONG_PARAGRAPH = "The tide came in faster than anyone on the beach had expected, and the picnic ended on top of the dunes."
BOILERPLATE_HTML = [
    f"<header><h1>Site</h1><p>{LONG_PARAGRAPH}</p></header>",
    "<nav><a href=/a>One</a> <a href=/b>Two</a></nav>",
    f"<aside><article><p>{LONG_PARAGRAPH}</p></article></aside>",
    f'<div class="cookieBanner"><p>{LONG_PARAGRAPH}</div>',
    f'<div id="ad-slot">{LONG_PARAGRAPH}</div>',
    f"<form><p>{LONG_PARAGRAPH}</p><button>Send</button></form>",
    f'<section class="comments"><p>{LONG_PARAGRAPH}</p></section>',
    f'<div role="contentinfo">{LONG_PARAGRAPH}</div>',
    f'<p style="display: none">{LONG_PARAGRAPH}</p><p hidden>{LONG_PARAGRAPH}</p>',
    '<script>let a = "</p><p>no";</script><style>p {}</style><!-- <p>no</p> -->',
    "<ul><li><a href=/1>Another story that readers liked</a><li><a href=/2>And one more</a></ul>",
    f"<footer>{LONG_PARAGRAPH}</footer>",
    f'<div id="disqus_thread"><p>{LONG_PARAGRAPH}</p></div>',
    f'<ins class="ad">{LONG_PARAGRAPH}</ins>',
    f'<article class="comment"><p>{LONG_PARAGRAPH}</p></article>',
]


@pytest.fixture(scope="module")
def classifier(spark):
    return BlockClassifier.fit(extract_labelled_blocks(load_example_pages(spark)))


@pytest.fixture
def extract(spark, classifier):
    def extract_texts(*pages: str | None) -> list[str]:
        pages_df = make_df(
            spark,
            SCHEMAS["pages"],
            [(page_id, None, page) for page_id, page in enumerate(pages)],
        )
        extracted = sorted(
            rows(
                classifier.extract(with_clashing_columns(pages_df, "text", "blocks")),
                "page_id",
                "text",
                "n_chars",
            )
        )
        assert all(len(text) == n_chars for _, text, n_chars in extracted)
        return [text for _, text, _ in extracted]

    return extract_texts


def test_removes_boilerplate_around_and_inside_article(extract):
    around = [
        f"{snippet}<article><h1>Tide</h1><p>Wet.</p><p>{LONG_PARAGRAPH}</p></article>{snippet}"
        for snippet in BOILERPLATE_HTML
    ]
    inside = [
        f"<main><header><h1>Tide</h1></header><p>Wet.</p>{snippet}<p>{LONG_PARAGRAPH}</p></main>"
        for snippet in BOILERPLATE_HTML[1:]
    ]
    assert extract(*around, *inside) == [f"Tide\nWet.\n{LONG_PARAGRAPH}"] * (
        len(around) + len(inside)
    )


def test_extracts_article_inside_page_level_wrappers(extract):
    wrappers = [
        "<form>",
        '<div class="content-sidebar-wrap">',
        '<div class="has-sidebar">',
        '<body class="nav-open">',
    ]
    wrappers += [
        '<div class="container sidebar-left">',
        f'{BOILERPLATE_HTML[0]}{BOILERPLATE_HTML[3]}<div class="page menu-closed">',
    ]
    pages = (
        f"{wrapper}{BOILERPLATE_HTML[1]}<article><p>{LONG_PARAGRAPH}</article>{BOILERPLATE_HTML[2]}"
        for wrapper in wrappers
    )
    assert extract(*pages) == [LONG_PARAGRAPH] * len(wrappers)


def test_keeps_content_despite_misleading_classes_and_ids(extract):
    content = f"<h1>Tide</h1><p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH}</p>"
    menu = BOILERPLATE_HTML[1]
    pages = [
        f'{menu}<article class="post comments-open">{content}</article>',
        f'{menu}<div class="post comments-open">{content}</div>{BOILERPLATE_HTML[6] * 3}',
        f"<form>{menu}<div>{content}</div>{BOILERPLATE_HTML[11]}</form>",
        f'<article><h1>Tide</h1><section id="side-effects"><p>{LONG_PARAGRAPH}</section><p id="related-work">{LONG_PARAGRAPH}</article>',
        f'<article><h2 id="market-share">Tide</h2><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</article>',
        f'{menu}<div>{content}</div><div class="next-post"><a href=/n>The next story</a></div>',
        f'<div class="skip-to-content"><a href=#c>Skip</a></div>{menu}<div>{content}</div>',
    ]
    assert extract(*pages) == [f"Tide\n{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}"] * len(pages)


def test_boilerplate_only_page_yields_empty_text(extract):
    assert extract(
        *(
            f"{BOILERPLATE_HTML[1]}{BOILERPLATE_HTML[4]}{suffix}"
            for suffix in ("<article></article>", "")
        )
    ) == ["", ""]


def test_unspaced_cjk_text_is_not_treated_as_single_words(extract):
    line = "潮水涨得比海滩上所有人预料的都快，野餐最后只好搬到沙丘顶上继续进行。"
    assert extract(f"<div><a href=/>首页</a></div>{f'<div>{line}</div>' * 3}") == [
        "\n".join([line] * 3)
    ]


def test_column_expression_matches_tree_traversal_and_uses_neighbour_features(
    spark, classifier
):
    def traverse_tree(features):
        lines, line_index = classifier.tree.splitlines()[1:], 0
        while branch := re.fullmatch(
            r"( *)If \(feature (\d+) <= (\S+)\)", lines[line_index]
        ):
            if features[int(branch[2])] > float(branch[3]):
                line_index = next(
                    i
                    for i in range(line_index, len(lines))
                    if lines[i].startswith(f"{branch[1]}Else")
                )
            line_index += 1
        return lines[line_index].endswith("1.0")

    predictions = rows(
        extract_labelled_blocks(load_example_pages(spark)).select(
            "features", classifier.is_main(col("features"))
        )
    )
    assert all(traverse_tree(features) == is_main for features, is_main in predictions)
    assert any(
        traverse_tree([*features[:-4], 0, 0, 0, 0]) != is_main
        for features, is_main in predictions
    )


def test_keeps_short_blocks_inside_article(extract):
    lines = ["A", "B", "C d", "E", LONG_PARAGRAPH, "F", "G"]
    body = "".join(f"<p>{line}" for line in lines)
    pages = (
        f"{boilerplate}<article>{body}</article>{boilerplate}"
        for boilerplate in ("", BOILERPLATE_HTML[1], '<div class="ad">Buy</div>')
    )
    assert extract(*pages) == ["\n".join(lines)] * 3


def test_classifies_by_neighbouring_blocks_without_semantic_markup(extract):
    menu = "<div><a href=/>Home</a> <a href=/m>More stories</a></div>"
    content = f"<div>{LONG_PARAGRAPH}</div><div>Nobody minded.</div><div>{LONG_PARAGRAPH}</div>"
    page = f"{menu}<div>Sign in</div>{menu}{content}{menu}<div>Imprint</div>"
    assert extract(page) == [f"{LONG_PARAGRAPH}\nNobody minded.\n{LONG_PARAGRAPH}"]


def test_handles_entities_whitespace_and_malformed_markup(extract):
    page = "<article><P>  Fish &amp;amp;\n\t<b>ch<i>ips</b> &#x1F600;&lt;p&gt;<br>to go</span>"
    page += "<p>1 < 2 <a href=x>so</a> there"
    assert extract(page) == ["Fish &amp; chips 😀<p> to go\n1 < 2 so there"]


def test_malformed_declarations_and_entities_do_not_affect_surrounding_text(extract):
    expected_by_snippet = {
        "<![foo bar]>": "",
        "<![ >": "",
        "<?php echo 1 ?>": "",
        "<!-->": "",
        "<script src=x />": "",
        "<SCRIPT>a </scripts> b</Script >": "",
        f"<b title='>&#{'9' * 5000};'>": "",
        f"&#{'9' * 5000};": "\N{REPLACEMENT CHARACTER}",
        f"&#{'0' * 5000}65;": "A",
        "</br>": " ",
    }
    pages = (
        f"<article><p>{LONG_PARAGRAPH}{snippet}{LONG_PARAGRAPH}<a href='cut short"
        for snippet in expected_by_snippet
    )
    assert extract(*pages) == [
        f"{LONG_PARAGRAPH}{text}{LONG_PARAGRAPH}"
        for text in expected_by_snippet.values()
    ]


def test_drops_hidden_elements_without_affecting_surrounding_text(extract):
    bodies = [
        f"<p>{LONG_PARAGRAPH} <noscript><p>Turn on scripts.</p></noscript> {LONG_PARAGRAPH}",
        f"<p>{LONG_PARAGRAPH} <button><div>Share this</div></button> {LONG_PARAGRAPH}",
        f'<p>{LONG_PARAGRAPH} <span style="VISIBILITY: hidden">No</span> {LONG_PARAGRAPH}',
        f'<p>{LONG_PARAGRAPH} {LONG_PARAGRAPH}<div id="SIDEBAR"><p>{LONG_PARAGRAPH}</div>',
        f'<table><tr class="menu"><td>Home<tr><td><p>{LONG_PARAGRAPH} {LONG_PARAGRAPH}</table>',
    ]
    assert extract(*(f"<article>{body}</article>" for body in bodies)) == [
        f"{LONG_PARAGRAPH} {LONG_PARAGRAPH}"
    ] * len(bodies)


@pytest.mark.parametrize(
    "unclosed",
    ["<a ", "<a b='", '<a b="x>', "<!--", "<![", "</", "<", "&#1", "<style></style"],
)
def test_unclosed_markup_does_not_cause_quadratic_parsing(unclosed):
    start_time = time.process_time()
    list(tokens(unclosed * 100_000))
    assert time.process_time() - start_time < 10


@settings(deadline=None)
@given(st.text(), st.text())
def test_escaped_text_round_trips_with_any_suffix(text, suffix):
    actual = list(tokens(f'<P Class="a>b" hidden>.{html.escape(text)}</p>{suffix}'))
    assert actual[:3] == [
        StartTag("p", {"class": "a>b", "hidden": ""}),
        f".{text}",
        EndTag("p"),
    ]


def test_handles_empty_duplicate_and_very_long_pages(extract):
    nested_page = "<div>" * 20_000 + LONG_PARAGRAPH
    long_page = f"<article>{f'<p>{LONG_PARAGRAPH}' * 20_000}"
    assert extract(None, "", "<html></html>", nested_page, nested_page, long_page) == [
        "",
        "",
        "",
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        "\n".join([LONG_PARAGRAPH] * 20_000),
    ]
    assert extract() == []


def test_classifier_learns_from_training_labels(spark):
    labelled_df = make_df(
        spark,
        "html string",
        [
            (
                f"<p>¶ Short<p>{LONG_PARAGRAPH}<p>¶ Brief<p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}<p>¶ Tiny<p>¶ Wee",
            )
        ],
    )
    result_df = BlockClassifier.fit(extract_labelled_blocks(labelled_df)).extract(
        make_df(spark, "html string", [(f"<p>{LONG_PARAGRAPH}<p>Yes",)])
    )
    assert_rows_equal(result_df, [("Yes", 3)])
    with pytest.raises(ValueError, match="no labelled blocks"):
        BlockClassifier.fit(extract_labelled_blocks(labelled_df.limit(0)))


def test_extracts_article_text_from_corpus_pages(spark, data_dir):
    def get_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, block_texts))

    expected = [
        (page["page_id"], page["url"], get_article_text(page["html"]))
        for page in read_records(data_dir, "pages")
    ]
    assert_rows_equal(
        jobs.extract_main_text(spark, data_dir), expected, "page_id", "url", "text"
    )
