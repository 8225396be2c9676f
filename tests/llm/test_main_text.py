"""Tests for main text extraction. All inline HTML pages are synthetic."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest

from cartlens.llm.html_blocks import BIT, extract_blocks
from cartlens.llm.html_examples import LayoutGenerator
from cartlens.llm.lstm import BiLstm
from cartlens.llm.main_text import block_features, fit_block_labeller
from cartlens.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import make_df, tuples


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    pages = read_corpus_table(spark, sample_dir, "pages")
    return fit_block_labeller(pages.filter("page_id % 2 = 0"))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "a<p> b \n <b>c</b>d<br>e&nbsp;&amp;lt;&#x41;</p>f",
            ["a", "b cd e &lt;A", "f"],
        ),
        (
            '<title>t</title><script>"</p>"</script><STYLE>x</style ><!-- <p>no -->yes',
            ["yes"],
        ),
        ('<a href="a>b" title=\'"\'>1 < 2</a><', ["1 < 2<"]),
        (
            '<p hidden>no<p>yes<div style="DISPLAY: none"><p>no</div><svg/>yes',
            ["yes", "yes"],
        ),
        (
            "</div></b><ul><li>a<li><i>b</ul><select><option>no</select>c",
            ["a", "b", "c"],
        ),
        ("a<!-- never closed", ["a"]),
        (
            '<p>a <span class="ad">no</span> <a class="ad">b</a> <ins class="ad"/>c',
            ["a b c"],
        ),
        ("&#" + "9" * 5_000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 50_000 + "deep" + "</b></p>" * 50_000 + "<a x=" * 50_000, ["deep"]),
    ],
    ids=range(9),
)
def test_extract_blocks(page, blocks):
    assert [block.text for block in extract_blocks(page)] == blocks


def test_block_path_respects_implied_end_tags():
    page = '<body class="sidebar"><p class="topAd">a<p class="has-ads">b <a>c</a>'
    ad_block, text_block = extract_blocks(page)
    assert (ad_block.path & BIT[".advert"], text_block.path) == (
        BIT[".advert"],
        BIT["p"],
    )
    assert text_block.link_share == pytest.approx(1 / 3)


def test_form_only_page_retains_form_flag():
    blocks = extract_blocks("<form><p>Sign in</p><label>Name</label></form>")
    assert [bool(block.path & BIT["form"]) for block in blocks] == [True, True]


def test_gradient_matches_finite_differences():
    np_rng = np.random.default_rng(0)
    network = BiLstm(
        *(np_rng.standard_normal(param.shape) for param in BiLstm.untrained(3, 2))
    )
    features = np_rng.standard_normal((8, 3))
    offsets = np.array([0, 1, 1, 5, 8])
    labels = np.array([1, 0, np.nan, 1, 1, 0, 0, 1])

    def compute_loss():
        logits = network.logits(features, offsets)
        return np.nanmean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradients in zip(network, network.gradient(features, offsets, labels)):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_logits_use_bidirectional_context_within_sequence_only():
    network = BiLstm.untrained(3, 4)
    offsets = np.array([0, 2, 7])
    features = np.ones((7, 3), np.float32)
    base_logits = network.logits(features, offsets)
    features[4] = 5
    assert (network.logits(features, offsets) != base_logits).tolist() == [
        False
    ] * 2 + [True] * 5


def test_extracts_exact_article_text_from_held_out_pages(spark, sample_dir, labeller):
    pages = read_corpus_table(spark, sample_dir, "pages").filter("page_id % 2 = 1")
    for page, text in tuples(pages.select("html", labeller.main_text("html"))):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert text == "\n".join(filter(None, lines))


@pytest.mark.parametrize(
    "layout",
    [
        """<header><h1>{short}</h1><nav>{links}</nav></header><div id="cookie-bar">{long}</div>
        <main><article>{start}<div class="advert">{long}</div>{end}</article>
        <section class="comments"><h2>Comments</h2><article><p>{long}</p></article></section></main>
        <aside><p>{long}</p></aside><form><label>{short}</label></form><footer>{short}</footer>""",
        """<div class="menu">{links}</div><div class="wrap"><div class="sidebar"><p>{long}</p></div>
        <div class="post-body">{start}{end}</div><div class="comment"><div class="content">
        <p>{long}</p></div></div></div><div id="footer"><p>{long}</p></div>""",
        """<div>{links}</div><div>{start}{end}</div><div><h3>{short}</h3>{links}</div>
        <div>© {short}</div>""",
        """<form id="page"><nav>{links}</nav><div class="content">{start}{end}</div>
        <div class="newsletter"><p>{long}</p></div><footer>{short}</footer></form>""",
        """<nav>{links}</nav><div class="content-sidebar-wrap"><div role="main">{start}{end}</div>
        <aside><p>{long}</p></aside></div><footer>{short}</footer>""",
        """<nav>{links}</nav><div><a name="top"/>{start}{end}</div><footer>{short}</footer>""",
    ],
    ids=["elements", "classes", "nothing", "in a form", "in a wrapper", "open anchor"],
)
def test_extracts_main_text_from_out_of_corpus_layouts(labeller, rng, layout):
    lines = [
        generate_text(rng, 6),
        *(f"{generate_text(rng, n_words)}." for n_words in (70, 2, 45, 90)),
    ]
    page = layout.format(
        short=generate_text(rng, 3),
        long=f"{generate_text(rng, 40)}.",
        links="".join(
            f'<li><a href="/">{generate_text(rng, 2)}</a></li>' for _ in range(4)
        ),
        start="<h1>{}</h1><p>{}</p><p>{}</p>".format(*lines),
        end="<p>{}</p><p>{}</p>".format(*lines[3:]),
    )
    assert labeller.extract(pa.array([page])).to_pylist() == ["\n".join(lines)]


def test_accuracy_on_unseen_generated_layouts(labeller, rng):
    generator = LayoutGenerator(generate_text(rng, 5_000, "ol").split(), seed=1)
    pages, labels = zip(*(generator.example() for _ in range(300)))
    predictions = labeller._network.logits(*block_features(pages)) > 0
    assert np.mean(predictions == np.concatenate(labels)) > 0.95


def test_main_text_handles_edge_cases(spark, labeller):
    lines = [f"Paragraph number {n} of a very long article." for n in range(5_000)]
    long_page = (
        "<nav>menu</nav><article>"
        + "".join(f"<p>{line}" for line in lines)
        + "</article>"
    )
    rows = list(
        enumerate([long_page, long_page, "<script>x</script>", *EDGE_CASE_TEXTS])
    )
    pages = make_df(spark, rows, "text int, html string")
    extracted = dict(tuples(pages.select("text", labeller.main_text("html"))))
    assert [extracted[n] for n in range(6)] == ["\n".join(lines)] * 2 + [""] * 4
    assert len(extracted) == len(rows) and None not in extracted.values()
