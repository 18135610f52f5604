import itertools
import random
import time

import numpy as np
import pytest

from fitserve.llm.html_extraction import (BlockField, _expectations, blocks, features, fit, main_text)
from fitserve.llm.markup import visible_text

PAGES = "page_id long, url string, html string, text string"


def invented_page(rng):
    """A made-up page with its main text; words are alike everywhere, elements are not."""
    def words(most):
        return " ".join(rng.choice(["ka", "to", "mi", "re"]) for _ in range(rng.randint(1, most)))
    main = [words(30) for _ in range(rng.randint(1, 5))]
    other = [f"<{tag}>{words(30)}</{tag.split()[0]}>" for tag in
             rng.sample(["nav", "footer", "aside", 'div class="ad"', 'div id="comments"'], 3)]
    article = "<article>" + "".join(f"<p>{text}" for text in main) + "</article>"
    return "".join([*other[:2], article, other[2]]), "\n".join(main)


@pytest.fixture(scope="module")
def field(spark):
    rng = random.Random(1)
    return fit(spark.createDataFrame([invented_page(rng) for _ in range(150)], "html string, text string"))


def test_held_out_pages(spark, field):
    rng = random.Random(2)
    pages = [(number, "u", *invented_page(rng)) for number in range(200)]
    found = {row.page_id: row for row in main_text(spark.createDataFrame(pages, PAGES), field).collect()}
    assert sum(found[number].text == text for number, _, _, text in pages) >= 196
    assert all(row.n_chars == len(row.text) for row in found.values())


def test_leaf_blocks_of_broken_markup():
    html = ("<!doctype html><title>no</title><style>p{}</style><script>'</p>'</script ><!-- <p>no -->"
            "lead<p>One &amp; <b>two</b><br>three\n four<p>five<ul><li>a<li>b &lt;c</ul><td>x</div>"
            "<img alt='>'>y<p class=\"Big-Note x\">z < 3 <textarea>no</textarea>end")
    page = blocks(html)
    assert [block.text for block in page] == [
        "lead", "One & two three four", "five", "a", "b <c", "x", "y", "z < 3 end"]
    assert (page[7].element.name, page[7].element.words) == ("p", ("big", "note", "x"))
    assert page[3].element.marks == {"in ul", "in li"}
    assert blocks("") == [] == blocks("<p> &nbsp; </p><script>open")


@pytest.mark.parametrize("name", ["object", "canvas", "svg", "noscript", "iframe", "template", "select"])
def test_text_after_an_unclosed_element_stays(name):
    page = blocks(f"<p>one<{name}>no</{name}> two<{name} id=x><p>three<{name}><p>four")
    assert [block.text for block in page] == ["one two", "three", "four"]


@pytest.mark.parametrize("html, texts", [
    ("<p title=it's>Hello world</p><p>I don't stop</p><p>end</p>", ["Hello world", "I don't stop", "end"]),
    ('<p class="a"">Hello world</p>', ["Hello world"]),
    ("<p a='>' b = \">\" c=/>one</p ' x='>'>two", ["one", "two"]),
    ('<p>one<a href="x>two</a><p>three', ["onetwo", "three"]),
    ("<p>one<!-->two<!--->three<!-- > --!>four<?no x>five</ no>six<p", ["onetwothreefourfivesix"]),
    ("<p>one &#0000065;&#" + "9" * 5000 + ";&#" + "0" * 5000 + "66; &eacute", ["one A\ufffdB é"]),
    ("<svg>no</svgs></svg >one<script>no</scripts></SCRIPT/>two", ["onetwo"])])
def test_tags_are_read_as_browsers_do(html, texts):
    assert [block.text for block in blocks(html)] == texts


@pytest.mark.parametrize("part", [
    "<a ", "<div>x", "<div class=c{}>x", "<b>", "<b><p>x", "</p ", "</svg ", "<svg>", "<svg </svg ", "<script ",
    "<!--", "<a b='", '<a b="\'', "<li>x<ul>", "&#1", "<", "<p =", "<a b  "])
def test_long_broken_pages_take_seconds(part):
    html = "".join(part.format(number) for number in range(1_000_000 // len(part)))
    start = time.process_time()
    features(blocks(html))
    visible_text(html)
    assert time.process_time() - start < 20


def test_formulas_are_text():
    page = blocks("<p>Let <math><mi>x</mi><mo>=</mo><msup><mn>2</mn><mi>n</mi></msup></math> hold.")
    assert [block.text for block in page] == ["Let x=2n hold."]


def test_viterbi_and_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    page = blocks("<p>one.</p><h1>two</h1><div>three<a>four</a></div><p>five</p>")
    names = sorted(set().union(*features(page)))
    for _ in range(20):
        model = BlockField(dict(zip(names, rng.normal(size=len(names)))), rng.normal(size=(2, 2)) * 2)
        own = [sum(model.weights[name] for name in found) for found in features(page)]
        scores = {labels: sum(score * label for score, label in zip(own, labels))
                  + sum(model.steps[pair] for pair in itertools.pairwise(labels))
                  for labels in itertools.product((0, 1), repeat=len(page))}
        assert tuple(model.label(page)) == max(scores, key=scores.get)
        emitted = np.array([[[0.0, score] for score in own]])
        marginal, _ = _expectations(emitted, model.steps, np.ones((1, len(page)), dtype=bool))
        total = sum(np.exp(score) for score in scores.values())
        for place in range(len(page)):
            share = sum(np.exp(score) for labels, score in scores.items() if labels[place]) / total
            assert abs(marginal[0, place] - share) < 1e-9


def test_nulls_and_an_empty_table(spark, field):
    rows = main_text(spark.createDataFrame([(None, None, None, None), (1, None, "", "x")], PAGES), field)
    assert {tuple(row) for row in rows.collect()} == {(None, None, "", 0), (1, None, "", 0)}
    assert main_text(spark.createDataFrame([], PAGES), field).count() == 0
