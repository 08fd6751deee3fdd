import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import long_text, random_text
from tests.support import collect_tuples
from voltlake.llm.dom import Forest, node_features
from voltlake.llm.main_text import extract_main_text, fit_extractor, sum_product


def make_synthetic_page(rng):
    """Return ``(html, main_text)`` for an article with a menu, ad, comments and footer, marked only by class or ID."""
    blocks = [
        random_text(rng, rng.choice([1, 10, 60])) for _ in range(rng.randint(2, 6))
    ]
    paragraphs = [f"<p>{block}" for block in blocks[1:]]
    paragraphs.insert(
        rng.randint(0, len(paragraphs)), f'<div class="ad">{random_text(rng, 12)}</div>'
    )
    menu = "".join(
        f'<li><a href="/">{random_text(rng, 1)}</a>' for _ in range(rng.randint(2, 6))
    )
    comments = "".join(
        f"<div><p>{random_text(rng, 2)}<p>{random_text(rng, 80)}</div>"
        for _ in range(rng.randint(0, 4))
    )
    article = f'<div class="post"><h1>{blocks[0]}</h1>{"".join(paragraphs)}</div>'
    return (
        f'<ul>{menu}</ul>{article}<div id="comments">{comments}</div><div>{random_text(rng, 8)}</div>',
        "\n\n".join(blocks),
    )


def make_labelled_pages(spark, rows):
    return spark.createDataFrame(rows, "html string, main_text string")


def extract_text_blocks(html):
    return [text for text in Forest.parse([html]).text if text]


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parent = np.array([0, 0, 1, 1, 0, 5])
    depth = np.array([0, 1, 2, 2, 1, 0])
    node_scores = rng.normal(size=(6, 3))
    edge_scores = rng.normal(size=(6, 3, 3))
    expected = np.zeros((6, 3))
    for states in map(np.array, product(range(3), repeat=6)):
        edges = edge_scores[range(6), states[parent], states][depth > 0]
        expected[range(6), states] += np.exp(
            node_scores[range(6), states].sum() + edges.sum()
        )
    marginals, _, log_partition = sum_product(parent, depth, node_scores, edge_scores)
    assert marginals == pytest.approx(expected / expected[0].sum())
    assert log_partition == pytest.approx(np.log(expected[0].sum()))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- c -->x",
            ["x"],
        ),
        (
            "<p>a &amp; &#x42;&copy;\n <b>c<br>d<p>un<i>broken</i></div>",
            ["a & B© c d", "unbroken"],
        ),
        (
            "<div>a<ul><li>b<li>c</ul>d<hr>e</div><button>go</button>",
            ["a", "b", "c", "d", "e"],
        ),
        ("<![odd]>1 < 2 &amp", ["1 < 2 &"]),
        ('<p>cut <a href="of', ["cut"]),
        (
            "<nav><button>menu</nav><div><button><div>go</div>on</button>text</div>",
            ["text"],
        ),
        (
            "<x-card>a</x-card><x-card><p>at <x-time>noon</x-time> today</p></x-card>",
            ["a", "at noon today"],
        ),
    ],
)
def test_extracts_text_blocks(html, expected):
    assert extract_text_blocks(html) == expected


def test_unclosed_link_ends_with_parent_element():
    forest = Forest.parse(
        ['<nav><a href="/">home</nav><p>story</p><a href="/"><p>teaser</p></a>']
    )
    assert {text: n for text, n in zip(forest.text, forest.n_linked) if text} == {
        "home": 4,
        "story": 0,
        "teaser": 6,
    }


@pytest.mark.parametrize(
    ("name", "inner"),
    [
        ("comments", "<h3>12 Comments</h3><p>first"),
        ("advert", "<p>- Anzeige -<p>shoes"),
        ("notice", "<p>This site uses cookies."),
    ],
)
def test_boilerplate_keywords_yield_same_features_as_element_id(name, inner):
    with_id, without_id = (
        Forest.parse([f"<p>story</p><div{id_attr}>{inner}</div>"])
        for id_attr in (f' id="{name}"', "")
    )
    assert (node_features(with_id) == node_features(without_id)).all()


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <td> <input> <svg> </svg> <a <![ <!-- &# x > </html>".split()
        )
    )
)
def test_features_are_finite_for_malformed_html(parts):
    assert np.isfinite(
        node_features(Forest.parse(["".join(parts), " ".join(parts)]))
    ).all()


def test_extracts_main_text_from_held_out_and_edge_case_pages(spark):
    rng, long_body = random.Random(0), long_text()
    extractor = fit_extractor(
        make_labelled_pages(
            spark,
            [
                *(make_synthetic_page(rng) for _ in range(80)),
                (None, None),
                ("<p>x", None),
            ],
        )
    )
    nested_html = f'<div class="post"><h1>Title</h1><p>{long_body}</p></div><div id="comments">{"<div>" * 5000}a reply'
    rows = [
        *(make_synthetic_page(rng) for _ in range(50)),
        (None, ""),
        ("", ""),
        (nested_html, f"Title\n\n{long_body}"),
    ]
    pages = make_labelled_pages(spark, rows + rows[:1]).selectExpr("*", "0 AS text")
    assert all(
        row == (row[0], row[0], len(row[0]))
        for row in collect_tuples(extract_main_text(pages, extractor))
    )


def test_untrained_extractor_keeps_all_blocks(spark):
    extractor = fit_extractor(make_labelled_pages(spark, []))
    assert (
        extract_main_text(
            make_labelled_pages(spark, [("<nav>a</nav><p>b", "")]), extractor
        )
        .first()
        .text
        == "a\n\nb"
    )
    assert extract_main_text(make_labelled_pages(spark, []), extractor).count() == 0
