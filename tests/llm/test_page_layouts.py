"""Article text from pages laid out as common site themes do. The pages are made up for the test and share no text
with the classifier's examples: A marks a block of the article, X one that stands beside it."""

import re

import pytest

from ontograde.llm import html_text

LONG = "The river had risen overnight and the lower meadows stood under water, so the path was closed to walkers until spring"
PAGES = {
    "blog theme": """<body class="single has-sidebar"><div id="page"><header id="masthead" class="site-header"><p>X Hill Diary</p>
        <nav id="site-navigation"><ul><li><a href="/">X Home</a></li><li><a href="/about">X About</a></li></ul></nav></header>
        <main id="primary"><article id="post-12" class="post type-post"><header class="entry-header"><h1>A High water</h1></header>
        <div class="entry-content"><p>A {L}.</p><section id="related-work"><h2>A Related work</h2><p>A {L} again.</p></section>
        <p>A See also:</p><ul><li><a href="/1">A Flood maps</a></li><li><a href="/2">A River levels</a></li></ul></div>
        <div class="sharedaddy social"><ul><li><a href="#">X Tweet</a></li><li><a href="#">X Mail</a></li></ul></div></article>
        <div id="comments" class="comments-area"><h2>X 2 thoughts</h2><p>X {L}, I remember it well.</p></div></main>
        <aside id="secondary"><h2>X Archive</h2><a href="/3">X March</a></aside><footer><p>X Proudly run by us</p></footer></div>""",
    "title in a header of its own": """<body><div class="top-nav"><a href=/>X Start</a></div><div class="article-header"><h1>A High water</h1>
        <p>A By Ann</p></div><div class="article-body"><p>A {L}.</p><p>A Short one.</p></div><div class="article-comments"><p>X {L}!</p></div>""",
    "paper": """<body><nav><a href="/">X Journal</a></nav><article><h1>A Meadows</h1><section class="discussion"><h2>A Discussion</h2>
        <p>A {L}.</p></section><section id="notice"><p>X We use cookies.</p></section><h2 id="comments">A Comments on method</h2><p>A {L}.</p></article>""",
    "handbook": """<body><div role="navigation"><ul><li><a href="a">X Install</a></li><li><a href="b">X Use</a></li></ul></div>
        <div role="main"><h1>A Install</h1><p>A Run this:</p><pre>A make install</pre><table><tr><td>A flag</td><td>A meaning</td></tr></table></div>
        <div class="footer">X Built yesterday</div>""",
    "unmarked": """<body><table><tr><td><ul><li><a href="a">X News</a></li><li><a href="b">X Sport</a></li><li><a href="c">X Weather</a></li></ul></td>
        <td><h1>A High water in the lower meadows</h1><p>A {L}.</p><p>A Nobody was hurt.</p><p>A {L} or summer.</p></td></tr></table>
        <div><a href="d">X Terms</a></div><div><a href="e">X Privacy</a></div>""",
    "letter": "<p>A Dear all,<p>A {L}.<p>A Yours, Ann",
}


@pytest.fixture(scope="module")
def tree(spark):
    return html_text.train(spark)


@pytest.mark.parametrize("name", PAGES)
def test_exactly_the_article_is_kept(tree, name):
    page = PAGES[name].replace("{L}", LONG)
    wanted = [re.sub(r"\s+", " ", text) for text in re.findall(r">(A [^<]*)", page)]
    assert html_text.main_text(page, tree).split("\n") == wanted


def test_lengths_links_and_neighbours_decide_where_markup_does_not(tree):
    used = set()

    def walk(node):
        if not isinstance(node, bool):
            used.add(html_text.FEATURES[node[0]])
            walk(node[2])
            walk(node[3])

    walk(tree)
    assert {"words", "link_density", "standing"} <= used and used & {"link_density_before", "link_density_after"}
    blocks = [(text in article, text in html_text.main_text(html, tree).split("\n"))
              for html, article in html_text.example_pages(seed=2) for text, *_ in html_text.blocks(html)]
    assert sum(truth == kept for truth, kept in blocks) >= 0.99 * len(blocks)
