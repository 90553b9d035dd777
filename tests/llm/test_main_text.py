"""Tests for article text extraction. The inline HTML pages are synthetic."""

import html
import re

import numpy as np
import pytest

from gradewood.llm import lstm
from gradewood.llm.html_blocks import extract_text_blocks
from gradewood.llm.main_text import BlockLabeller
from gradewood.llm.page_layouts import SyntheticPageGenerator
from gradewood.llm.tables import read_corpus
from gradewood.sources.tables import create_local_df
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    random_words,
    add_conflicting_columns,
)

FIRST, SECOND, THIRD, OTHER = (" ".join(random_words(45, seed)) for seed in range(4))
ARTICLE_HTML = f"<h1>Rain at last</h1><p>{FIRST}<p>It fell.<h2>Fields</h2><p>{SECOND}<p>{THIRD}</p>"
ARTICLE_TEXT = f"Rain at last {FIRST} It fell. Fields {SECOND} {THIRD}"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>World news</a><li><a href=/b>Sport</a></ul>"


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return BlockLabeller.fit_unlabelled(read_corpus(spark, small_dir, "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a<b>b</b>\n\tc<br>d &amp;lt; &#233;&eacute;<p> </p>e",
            ["ab c d &lt; éé", "e"],
        ),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></b>d</p>e</br>f",
            [*"abcd", "e f"],
        ),
        ("<b><p>a</b> b</p><![if x]>c<![bad[", ["a b", "c"]),
        ("<div>" * 30_000 + "</i>" * 30_000 + "deep", ["deep"]),
    ],
    ids=["inline", "unrendered", "unclosed", "misnested", "deep"],
)
def test_splits_page_into_leaf_text_blocks(page, texts):
    assert [
        block.text.removesuffix("<![bad[") for block in extract_text_blocks(page)
    ] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 5, 0, 1, 3])
    weights = {
        name: 5 * w.astype(float) for name, w in lstm.init_weights(3, 2, rng).items()
    }
    features = rng.normal(size=(11, 3))
    labels = rng.random(11) < 0.5

    def compute_loss():
        logits = lstm.compute_logits(weights, features, lengths)
        return np.logaddexp(0, np.where(labels, -logits, logits)).mean()

    for name, gradient in lstm.compute_gradients(
        weights, features, lengths, labels
    ).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_extracts_exact_article_text_from_unseen_crawl_pages(
    spark, medium_dir, labeller
):
    extracted_df = labeller.extract(read_corpus(spark, medium_dir, "pages"))
    assert "Exchange" not in get_physical_plan(extracted_df)
    for row in extracted_df.collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_block_label_accuracy_on_unseen_layouts(labeller):
    generator = SyntheticPageGenerator(random_words(5000, seed=9), seed=7)
    pages, labels = zip(*[generator.labelled_blocks() for _ in range(300)])
    assert np.mean(labeller.label(pages) == np.concatenate(labels)) > 0.97


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>The Paper</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
        f"<section id=comments><article><p>{OTHER}</article></section></main>"
        f"<aside><p>{OTHER}</aside><form><p>Get our mail<input></form><footer><p>{OTHER}</footer>",
        f"<div id=cookieNotice>{OTHER}</div><div class='wrap has-sidebar'><div class=entry>{ARTICLE_HTML}"
        f"<div class=ad-slot>{OTHER}</div></div><div class=sidebar><p>{OTHER}</div></div>"
        f"<div class=comment-list><div class=comment><p>{OTHER}</div></div><p hidden>{OTHER}</p>",
        f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3><h3>More</h3>{NAV_LINKS_HTML}"
        "</div><div class=x4>All rights reserved.</div>",
        ARTICLE_HTML,
    ],
    ids=["semantic", "named", "plain", "bare"],
)
def test_extracts_article_across_markup_styles(labeller, page):
    assert labeller.main_texts([page]) == [ARTICLE_TEXT]


def test_handles_null_empty_boilerplate_only_and_long_pages(spark, labeller):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{FIRST}' * 5000}</article><footer>Bye</footer>"
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (3, f"<nav>{NAV_LINKS_HTML}"),
        (4, long_page),
    ]
    extracted_df = labeller.extract(
        add_conflicting_columns(
            create_local_df(spark, rows, "text bigint, html string")
        )
    )
    assert_rows(
        extracted_df.select("text"), [("",)] * 4 + [(" ".join([FIRST] * 5000),)]
    )
    assert_extra_columns_preserved(extracted_df, replaced=[])
