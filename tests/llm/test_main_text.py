"""Tests for article extraction on synthetic pages with various layouts."""

import html
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jobs, main_text, markup
from tests.llm.support import index_by_id, generate_text, table
from tests.support import read_source_rows, collect_sorted_tuples

TITLE = "A short headline"
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
ARTICLE = f"{TITLE}\n{FIRST}\n{SECOND}"
BODY = f"<h1>{TITLE}</h1>\n<p>{FIRST}</p>\n<p>{SECOND}</p>"
MENU = "<ul>" + "<li><a href='/'>Some other page</a></li>" * 8 + "</ul>"
HEAD = "<head><title>Site</title><style>p{}</style><script>let end = '</p> a b';</script></head>"
LONG_COMMENT = f"<div><span>reader</span><p>{generate_text(3, 200)}</p></div>"
SHORT_COMMENT = f"<div><b>reader</b><p>{generate_text(7, 40)}</p></div>"
LAYOUTS = {
    "marked": f"{HEAD}<nav>{MENU}</nav><p>{generate_text(4, 20)}</p><article>{BODY}</article><p>Imprint",
    "main": f"<header><h1>Site</h1></header><main>{BODY}<form>Sign up now</form></main>",
    "unmarked": f"<div><div>{MENU}</div></div><div>{BODY}</div><div>{MENU}<div>Small print</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{MENU}</table>",
    "comments": f"<div>{BODY}</div><div id='readerComments'>{LONG_COMMENT * 3}</div>",
    "unnamed comments": f"<div class=x1>{BODY}</div><div class=x2>{SHORT_COMMENT * 9}</div>",
    "headline apart": f"<div>{MENU}</div><div>{BODY.replace('</h1>', '</h1><div>')}</div></div>",
    "no paragraphs": f"{MENU}<div>{BODY.replace('p>', 'div>')}</div><div>Small print</div>",
    "advert inside": BODY.replace(
        "</p>\n", "</p><div class='ad-slot'><p>Buy this</p></div>"
    ),
    "teaser": f"<article><p>{generate_text(5, 12)}</p></article><article>{BODY}</article>",
    "wrapped": f"<form><div class='has-sidebar'>{BODY}<aside>{generate_text(6, 80)}</aside></div></form>",
    "described": f"<div class='post has-comments'>{BODY.replace('h1>', 'h2>')}</div>",
    "hidden": f"<p hidden>{FIRST}<p class=cookie>{SECOND}{BODY}<!-- {FIRST} -->",
    "menus alongside": f"<div>{MENU}{BODY}{MENU}</div>",
    "replies inside": f"<article>{BODY}<article>{LONG_COMMENT}</article>{MENU}</article>",
    "ends in a link": f"<div>{BODY.replace('p>', 'div>')[:-30]}<a href=x>{SECOND[-24:]}</a></div>",
    "cut off": BODY + "<!-- and so on " * 50_000,
    "unclosed": f"<nav>{MENU}<article><h1>{TITLE}</h1><p><b>{FIRST}<br><p>{SECOND}</i></span>",
    "in parts": f"<article><h1>{TITLE}</h1><p>{FIRST}</article><article><p>{SECOND}</article>",
    "parts in main": f"<main><h1>{TITLE}</h1><article>{FIRST}</article><article>{SECOND}</article>",
    "teaser after": f"<article>{BODY}</article><article><p>{generate_text(5, 12)}</p></article>",
    "reply after main": f"<main>{BODY}</main><article>{SHORT_COMMENT}</article>",
    "reply in main": f"<main>{BODY}<article>{SHORT_COMMENT}</article></main>",
    "only the headline marked": f"<article>{BODY.replace('</h1>', '</h1></article><div>')}</div>",
}


def _make_pages_df(spark, rows):
    return table(spark, "page_id bigint, url string, html string", rows)


@pytest.fixture(scope="module")
def weights(spark, sample):
    return main_text.train_token_weights(spark.read.parquet(f"{sample}/pages.parquet"))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-9, 9)))
def test_max_score_region_finds_maximum_subarray(scores):
    sums = [
        sum(scores[start:end]) for start, end in combinations(range(len(scores) + 1), 2)
    ]
    assert sum(scores[main_text.max_score_region(scores)]) == max([0, *sums])


def test_max_score_region_returns_first_region_on_tie():
    assert main_text.max_score_region([2, -5, 2]) == slice(0, 1)


def test_learned_weights_favour_words_and_penalize_layout_tags(weights):
    word_token = markup.WORD, "core"
    assert weights.weight(word_token) > main_text.TokenWeights().weight(word_token) > 0
    assert 0 > weights.weight(("p", "core")) > weights.weight(("#layout", "rim"))


@pytest.mark.parametrize("is_trained", [True, False])
def test_extracts_article_from_unseen_layouts(spark, weights, is_trained):
    pages_df = _make_pages_df(
        spark, [(0, name, page) for name, page in LAYOUTS.items()]
    )
    result_df = main_text.extract_main_text(
        pages_df, weights if is_trained else main_text.TokenWeights()
    )
    assert dict(collect_sorted_tuples(result_df, "url", "text")) == dict.fromkeys(
        LAYOUTS, ARTICLE
    )


@pytest.mark.parametrize("words", [15, 100])
def test_extracts_short_and_long_articles_despite_boilerplate_classes_and_ids(
    spark, weights, words
):
    layouts = [
        "<article><h1>{}</h1><div class='entry-content share-enabled'><p>{}<p>{}</div></article>",
        "<h1>{}</h1><div class='content sidebar-right'><p>{}<p>{}</div><p class=sidebar>A b</p>",
        "<div class='widget Blog'><article><h3>{}</h3><p>{}<p>{}</article></div>",
        "<form><div class=widget><h2>{}</h2><p>{}<p>{}</div><button>Send</button></form>",
        "<article><h1>{}</h1><p>{}<section id=related-work><p>{}</section></article>",
        "<article><h2 id=social-impact>{}</h2><p>{}<div class=share>Share it</div><p>{}</article>",
        "<div class='page comments-open'><h1>{}</h1><p>{}<p>{}</div>",
    ]
    blocks = TITLE, generate_text(1, words), generate_text(2, words)
    page_template = f"<nav>{MENU}</nav>{{}}<footer>Small print</footer>"
    pages_df = _make_pages_df(
        spark,
        [
            (0, layout, page_template.format(layout.format(*blocks)))
            for layout in layouts
        ],
    )
    result_df = main_text.extract_main_text(pages_df, weights)
    assert dict(collect_sorted_tuples(result_df, "url", "text")) == dict.fromkeys(
        layouts, "\n".join(blocks)
    )


def test_supervised_training_learns_site_specific_class_names(spark):
    # On this site, 'notice' marks article content and 'reklame' marks boilerplate.
    # All but one of the 'row' elements are boilerplate.
    boilerplate = "<div class=row>Small print</div>" * 30

    def make_page(seed):
        paragraphs = [generate_text(10 * seed + i, 20) for i in range(3)]
        inset_html = f"<p class=notice>{paragraphs[1]}<p class=reklame>{generate_text(-seed, 25)}"
        page_html = f"<article><p>{paragraphs[0]}{inset_html}<p class=row>{paragraphs[2]}</article>{boilerplate}"
        return seed, None, page_html, "\n".join(paragraphs)

    schema = "page_id bigint, url string, html string, truth string"
    labelled_df = table(spark, schema, map(make_page, range(1, 60)))
    trained_weights = main_text.train_token_weights(labelled_df, known_text="truth")
    for token_weights, should_match in (
        (trained_weights, True),
        (main_text.TokenWeights(), False),
    ):
        result_df = main_text.extract_main_text(
            table(spark, schema, [make_page(99)]), token_weights
        )
        assert (result_df.first().text == make_page(99)[-1]) == should_match


def test_learned_weights_affect_pages_with_semantic_markup(spark):
    pages_df = _make_pages_df(spark, [(0, "u", LAYOUTS["only the headline marked"])])
    for content_count, expected in ((1000, ARTICLE), (0, TITLE)):
        token_weights = main_text.TokenWeights(
            {(markup.WORD, "core"): (content_count, 1000)}
        )
        assert collect_sorted_tuples(
            main_text.extract_main_text(pages_df, token_weights), "text"
        ) == [(expected,)]


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + "<div><p>word</p>" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU}</nav><script>never closed"),
        (
            None,
            "u",
            "<p> Fish &amp;\n\t<i>ch</i>ips&#33; &lt;p&gt; 1 < 2 <![odd[ x ]]></p>",
        ),
        (4, "u", f"&#{'9' * 5000};"),
        *[(5, "u", "plain text")] * 2,
        (6, "u", long_page),
    ]
    pages_df = _make_pages_df(spark, rows)
    assert collect_sorted_tuples(
        main_text.extract_main_text(pages_df, main_text.train_token_weights(pages_df))
    ) == [
        (None, "u", "Fish & chips! <p> 1 < 2"),
        (1, None, ""),
        (2, "u", ""),
        (3, "u", ""),
        (4, "u", "\N{REPLACEMENT CHARACTER}"),
        *[(5, "u", "plain text")] * 2,
        (6, "u", "\n".join(["word"] * 20_000)),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = _make_pages_df(spark, [])
    assert (
        main_text.extract_main_text(
            empty_df, main_text.train_token_weights(empty_df)
        ).count()
        == 0
    )


def test_job_extracts_article_from_each_sample_page(spark, sample):
    expected = {}
    for page in read_source_rows(sample, "pages"):
        article_html = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected[page["page_id"]] = (text, len(text))
    assert index_by_id(jobs.page_texts(spark, sample), "text", "n_chars") == expected
