"""Tests for main text extraction. All HTML pages are synthetic."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftree.llm.main_text import (
    Weights,
    max_sum_subarray,
    extract_main_text,
    learn_weights,
    main_text,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text, with_clashing_columns

LAYOUTS = {
    "declared": "<header><h1>Site</h1>{menu}</header><article>{story}<footer>{line}</footer></article>"
    "<aside><p>{talk}</p></aside><section id=comments><article><p>{talk}</p></article></section><footer>{line}",
    "classes": '<div class="topNav">{menu}</div><div class="cookie-notice"><p>{talk}</p></div>'
    '<div class="page has-sidebar"><div class="post">{story}</div><div class="comment-list"><p>{talk}</p></div></div>',
    "unmarked comments": "<div>{menu}</div><div><div>{story}</div><div><div><p>{talk}</p></div></div></div>",
    "teaser": "<div>{story}</div><div><article><p>{line}</p></article></div>",
    "bare": "<div>{menu}</div><div>{line}</div><div>{story}</div><div>{menu}</div><div>{line}</div>",
    "table": "<table><tr><td>{menu}<td>{story}<td>{menu}</table><center>{line}</center>",
    "form": "<form><div>{menu}</div><div>{story}</div><div><button>{line}</button></div></form>",
}

TAGS = [
    f"<{name}>"
    for name in [
        *"article main h1 p b br li td div nav svg head title img".split(),
        "a href=x",
    ]
]


def generate_page(layout, seed):
    """Return a synthetic HTML page and its expected main text."""
    rng = random.Random(seed)
    title, *paragraphs = (
        generate_text(rng.random(), size)
        for size in [5, *rng.choices([2, 12, 40, 90], k=4), 30]
    )
    parts = {
        "menu": f"<ul>{''.join(f'<li><a href=/{n}>{generate_text(n, 2)}</a>' for n in range(rng.randint(3, 9)))}</ul>",
        "story": f"<h1>{title}</h1>\n{''.join(f'<p>{text}</p>' for text in paragraphs)}",
        "line": generate_text(rng.random(), 7),
        "talk": generate_text(rng.random(), 300),
    }
    html = f"<html><head><title>Site</title></head><body>{LAYOUTS[layout].format(**parts)}</body></html>"
    return html, "\n\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def weights(spark):
    return learn_weights(
        spark.createDataFrame(
            [generate_page("declared", seed)[:1] for seed in range(60)], "html string"
        )
    )


@settings(database=None)
@given(st.lists(st.integers(-9, 9), max_size=15))
def test_max_sum_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[max_sum_subarray(scores)]) == max_sum


def test_weights_are_positive_for_words_and_negative_for_tags(weights):
    features = [feature for feature in weights.shares if len(feature) == 3]
    assert len(features) > 10
    assert all(
        (weights.weight(feature) > 0) == (feature[0] == "word") for feature in features
    )
    assert all(map(weights.weight, features))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_weights_learned_from_article_tags_generalize_to_other_layouts(weights, layout):
    held_out = [generate_page(layout, seed) for seed in range(100, 130)]
    assert [main_text(html, weights) for html, _ in held_out] == [
        text for _, text in held_out
    ]


def test_supervised_training_corrects_prior_weights(spark):
    def make_labelled_page(seed):
        text = generate_text(seed, 40)
        return f"<p>{text}</p><ul><li>{generate_text(-seed, 20)}</li></ul>", text

    rows = [
        *map(make_labelled_page, range(1, 50)),
        (None, None),
        ("<p>no label</p>", None),
        ("<p>nothing</p>", ""),
    ]
    learned_weights = learn_weights(
        spark.createDataFrame(rows, "html string, wanted string"),
        "wanted",
        max_pages=40,
    )
    html, text = make_labelled_page(500)
    assert main_text(html, learned_weights) == text != main_text(html, Weights())


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        (
            "<p>Fish &amp; chips&nbsp;&#233;&#x1F642; &lt;b&gt; &amp;lt;</p>",
            "Fish & chips é🙂 <b> &lt;",
        ),
        (
            "<p> a\n\t <b>bo</b>ld <a href='>'>link</a>. </p><p>1 < 2</p>",
            "a bold link.\n\n1 < 2",
        ),
        (
            "<P><b>open<br>line<P>next<br> <br>part</i></div>",
            "open line\n\nnext\n\npart",
        ),
        ("<p>a<script>'</p>'</script><!-- <p>x --><style>p{}</style>b</p>", "ab"),
        (
            "<p>before</p><div class='ad'><p>buy this now</p></div><p hidden>no</p><p>after</p>",
            "before\n\nafter",
        ),
        (
            "<header><h1>T</h1></header><ul><li>x<li>y</ul><table><tr><td>1<td>2</table>",
            "T\n\nx\n\ny\n\n1\n\n2",
        ),
        (f"<p>&#{'9' * 5_000}; cut<a href='never closed", "\ufffd cut"),
    ],
    ids=[
        "references",
        "inline",
        "unclosed",
        "scripts",
        "insets",
        "structure",
        "cut off",
    ],
)
def test_strips_markup_and_preserves_content(weights, inner, text):
    assert main_text(f"<nav><a href=/>Home</a></nav><article>{inner}", weights) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<main><h1>{}</h1><article><p>{}<p>{}<p>{}</article></main>",
        "<div><div class=a><h1>{}</h1><p>{}<p>{}</div><div class=ad>buy</div><div class=a><p>{}</div></div>",
        "<div><div class=a><h1>{}</h1><p>{}</div><div class=b><p>{}<p>{}</div></div>",
    ],
    ids=["headline outside", "split by an advert", "lead apart"],
)
def test_extracts_full_article_split_across_elements(weights, layout):
    blocks = [generate_text(size, size) for size in (4, 40, 41, 42)]
    assert main_text(
        f"{layout.format(*blocks)}<div>All rights reserved</div>", weights
    ) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<a href='", "<!--", "<", "</x>", "<b><p>", "<script ", "<p a=b c ", "&"],
)
def test_pathological_markup_is_parsed_in_linear_time(weights, piece):
    start_time = time.process_time()
    main_text(piece * 50_000, weights)
    assert time.process_time() - start_time < 10


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *TAGS,
                *(tag.replace("<", "</") for tag in TAGS),
                "word ",
                "&#1;",
                "<",
                "\n",
            ]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(weights, fragments):
    text = main_text("".join(fragments), weights)
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_returns_one_row_per_edge_case_page(spark, weights):
    long_text = "\n\n".join(generate_text(seed, 50) for seed in range(2_000))
    long_page = (
        f"<main>{''.join(f'<p>{line}' for line in long_text.splitlines())}</main>"
    )
    boilerplate_page = (
        "<ul><li><a href=/>Home</a></ul><footer>All rights reserved</footer>"
    )
    rows = [
        (1, None, ""),
        (2, "", ""),
        (3, boilerplate_page, ""),
        (4, long_page, long_text),
        *[(None, "bare", "bare")] * 2,
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(
            [(*row[:2], "old") for row in rows], ["id", "html", "text"]
        )
    )
    extracted_df = extract_main_text(pages_df, weights)
    assert extracted_df.columns == pages_df.columns
    assert_same_rows(extracted_df.select("id", "html", "text"), rows)


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    pages_df = spark.createDataFrame([], "html string")
    assert learn_weights(pages_df).shares == pytest.approx(Weights().shares)
    assert extract_main_text(pages_df, Weights()).collect() == []
