"""Main text of web pages, by classifying flat text blocks.

A page is cut into blocks of text at its block-level tags. Each block is described by its word
count and link density, those of the blocks before and after it, and by the kind of element it
stands in. A decision tree, trained on the blocks of a small labelled table of example pages, tells
which blocks belong to the article.

Where a page marks its article, everything in it stays, link lists too, but for what is marked as
standing beside the text. Word counts and link densities decide on pages without such marks, and where
a name fits a section of the article as well as page furniture, as `related` or `discussion` do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import count, product
from random import Random

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr "
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
    "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: Elements of a formula that hold its symbols; a space keeps them apart, as in fractions.
FORMULA_PARTS = frozenset("mi mn mo ms mtext".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page. What RAW ones hold isn't markup. Without an end
#: tag, ENDLESS ones reach to the end of the page, while of others only the tag is left out.
ENDLESS = frozenset({"script", "style"})
RAW = ENDLESS | {"title", "iframe", "textarea"}
SILENT = RAW | frozenset("noscript template svg object canvas select button annotation annotation-xml".split())
MAIN_TAGS = frozenset({"article", "main"})
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog fieldset".split())
#: Words in an element's class or id that tell what it holds.
ARTICLE_WORDS = frozenset("article entry post story".split())
MAIN_WORDS = ARTICLE_WORDS | frozenset("content main body text".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer form gdpr header login masthead modal nav navbar navigation newsletter notice "
    "popup promo promoted promotion replies reply respond sidebar signup sponsor sponsored subscribe".split()
)
#: Words that name sections of articles as well as what stands beside them.
EITHER_WORDS = frozenset("discussion menu related share sharing social toolbar widget".split())
#: In an article, the ids of these elements are targets of links and say nothing about furniture.
ANCHORS = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd".split())
MAIN, ASIDE, EITHER = 1, -1, 2
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE) for tag in RAW}
#: A slash that ends the tag, not the value of an attribute.
_SELF_CLOSED = re.compile(r"(?:^|[\s\"'])[^\s\"'=]*/\Z")
_HINT = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+")
#: What an element has beside it doesn't tell what it is: `content has-sidebar` holds content.
_BESIDE = re.compile(r"\b(?:has|with|no)-[\w-]+", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
#: `standing` grows with what the markup says for the article: -2 in an aside, -1 beside the page's
#: article, 0 on a page that marks none, 1 in an article but in an element whose name fits both, 2 in
#: an article.
FEATURES = [
    "words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after", "standing",
]


def _role(tag: str, rest: str, in_article: bool) -> int:
    """MAIN for an element that holds an article, ASIDE for one that stands beside it, EITHER for one
    whose name fits both, else 0."""
    if tag in ("body", "head", "html"):
        return 0
    hints: set[str] = set()
    for kind, value in _HINT.findall(rest) if "=" in rest else ():
        words = {w.lower() for w in _HINT_WORD.findall(_BESIDE.sub("", value))}
        # The id of a section tells its topic: `related-work` is no list of related pages.
        if in_article and kind.lower() == "id" and (
                tag in ANCHORS or words - ASIDE_WORDS - EITHER_WORDS - MAIN_WORDS):
            continue
        hints |= words
    own_header = "header" in hints | {tag} and hints & ARTICLE_WORDS
    if own_header:
        hints.discard("header")
    if tag in ASIDE_TAGS and not (tag == "header" and own_header) or hints & ASIDE_WORDS:
        return ASIDE
    if hints & EITHER_WORDS:
        return EITHER
    return MAIN if tag in MAIN_TAGS or hints & MAIN_WORDS else 0


def _tokens(html: str) -> list[tuple[int, int, re.Match | None, str]]:
    """The comments and tags of a page in order: (start, end, match, name of the silent element). Each
    silent element is one token from its start tag to its end tag; the match is then None."""
    found: list[tuple[int, int, re.Match | None, str]] = []
    #: Where silent elements that are still open stand in `found`, and raw ones that end nowhere below.
    opened: dict[str, list[int]] = {}
    endless: set[str] = set()
    at = 0
    while token := _TOKEN.search(html, at):
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag not in SILENT:
            found.append((token.start(), at, token, ""))
        elif token["close"]:
            start = token.start()
            if opened.get(tag):
                place = opened[tag][-1]
                start = found[place][0]
                del found[place:]
                for places in opened.values():
                    while places and places[-1] >= place:
                        places.pop()
            found.append((start, at, None, tag))
        elif _SELF_CLOSED.search(token["rest"]):
            found.append((token.start(), at, None, tag))
        elif tag in RAW:
            end = None if tag in endless else _RAW_END[tag].search(html, at)
            if end:
                at = end.end()
            elif tag in ENDLESS:
                at = len(html)
            else:
                endless.add(tag)
            found.append((token.start(), at, None, tag))
        else:
            opened.setdefault(tag, []).append(len(found))
            found.append((token.start(), at, None, tag))
    return found


#: A text block: text, words, words in links, in_article, in_aside, in_either.
Block = tuple[str, int, int, int, int, int]


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order.

    Character references are decoded and white space is made single spaces. Unclosed and stray tags
    are tolerated: an end tag closes the nearest open element of its name, if there is one.
    """
    found: list[Block] = []
    open_tags: list[tuple[str, int]] = []
    parts: list[str] = []
    link_parts: list[str] = []
    in_link = False

    def flush() -> None:
        text = _SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            # A form may wrap a whole page, and a header within an article is the article's own.
            inner = max((i for i, (tag, role) in enumerate(open_tags) if tag in MAIN_TAGS and role > 0), default=-1)
            roles = [role for i, (tag, role) in enumerate(open_tags)
                     if not (tag == "form" and i < inner or tag == "header" and i > inner >= 0)]
            linked = len(unescape("".join(link_parts)).split())
            found.append((text, text.count(" ") + 1, linked, *(int(role in roles) for role in (MAIN, ASIDE, EITHER))))
        parts.clear()
        link_parts.clear()

    at = 0
    for start, end, token, silent in _tokens(html):
        if start > at:
            parts.append(html[at:start])
            if in_link:
                link_parts.append(html[at:start])
        at = end
        if token is None or not token["tag"]:
            if silent and silent not in ("svg", "annotation", "annotation-xml"):
                flush()
            continue
        tag, closing = token["tag"].lower(), bool(token["close"])
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
                link_parts.append(" ")
            elif tag in ("br", "img") or tag in FORMULA_PARTS and not closing:
                parts.append(" ")
            continue
        flush()
        if closing:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == tag:
                    del open_tags[depth:]
                    break
        elif tag not in VOID and not token["rest"].endswith("/"):
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()
            in_article = any(role == MAIN for _, role in open_tags)
            open_tags.append((tag, _role(tag, token["rest"], in_article)))
    parts.append(html[at:])
    flush()
    return found


def features(page: list[Block]) -> list[list[float]]:
    """The values of FEATURES for each block of a page; beyond its ends there are no words."""
    sizes = [(float(words), linked / words) for _, words, linked, *_ in page]
    around = [(0.0, 0.0), *sizes, (0.0, 0.0)]
    marked = any(main and not aside for *_, main, aside, _ in page)

    def standing(main: int, aside: int, either: int) -> float:
        if aside:
            return -2.0
        return 2.0 - either if main else -float(marked)

    return [[*around[i + 1], *around[i], *around[i + 2], standing(*block[3:])] for i, block in enumerate(page)]


def example_pages(seed: int = 1) -> Iterator[tuple[str, set[str]]]:
    """The labelled table: made-up pages, each with the texts of its article's blocks.

    Every page combines a way to mark up the article, or none, with things that stand around it, marked
    or not. Names that fit both stand on sections of articles and on furniture alike, so there only
    lengths, links and neighbours tell them apart.
    """
    sizes, made = Random(seed), count()

    def text(least: int, most: int) -> str:
        return " ".join([f"block{next(made)}", *(f"w{i}" for i in range(sizes.randint(least, most) - 1))])

    def links() -> str:
        return "".join(f'<li><a href="/{i}">{text(1, 6)}</a></li>' for i in range(sizes.randint(2, 8)))

    def paragraphs() -> list[str]:
        """Mostly long paragraphs, with a short one here and there."""
        return [text(*((15, 150) if sizes.random() < 0.9 else (5, 14))) for _ in range(sizes.randint(2, 7))]

    marked = ["<article>{}</article>", "<main>{}</main>", '<div class="post-content">{}</div>',
              '<div id="content"><div>{}</div></div>', '<table><tr><td class="story">{}</td></tr></table>']
    unmarked = ["<section>{}</section>", "<div>{}</div>", "<table><tr><td>{}</td></tr></table>"]
    def like_article() -> str:
        """Text that only its mark tells from an article: what readers comment can be as long."""
        return "".join(f"<p>{text(1, 200)}</p>" for _ in range(sizes.randint(1, 5)))

    asides = [
        lambda: f'<aside class="sidebar">{like_article()}<ul>{links()}</ul></aside>',
        lambda: f'<div id="comments"><div class="comment-body">{like_article()}</div></div>',
        lambda: f'<div class="cookie-notice">{like_article()}</div><div class="ad">{text(1, 90)}</div>',
        lambda: f'<form class="newsletter">{like_article()}</form>',
    ]
    for frame, aside, name, _ in product(marked + unmarked, asides, sorted(EITHER_WORDS), range(2)):
        title, body, section = text(1, 14), paragraphs(), [text(1, 8), text(15, 150), text(15, 150)]
        article = [title, *body, *section]
        inside = f"<h1>{title}</h1>" + "".join(f"<p>{p}</p>" for p in body)
        inside += f'<section class="{name}"><h2>{section[0]}</h2><p>{section[1]}</p><p>{section[2]}</p></section>'
        furniture = f'<div class="{name}"><p>{text(1, 5)}</p><ul>{links()}</ul></div>'
        before, after = f"<div><ul>{links()}</ul></div>", f"<div><ul>{links()}</ul><p>{text(3, 12)}</p></div>"
        if frame in marked:
            listed = [text(1, 8) for _ in range(3)]
            article += listed
            inside += "<ul>" + "".join(f'<li><a href="/">{item}</a></li>' for item in listed) + "</ul>"
            inside += furniture + (aside() if "article" in frame or "main" in frame else "")
            before += f"<div>{like_article()}</div>"
        yield (
            f"<body><header><p>{text(1, 20)}</p></header><nav><ul>{links()}</ul></nav>{before}"
            f"{frame.format(inside)}{furniture}{aside()}{after}<footer><p>{text(2, 15)}</p></footer></body>"
        ), set(article)
    for _ in range(40):
        lines = [text(1, 40) for _ in range(sizes.randint(1, 4))]
        yield "".join(f"<p>{line}</p>" for line in lines), set(lines)


Tree = tuple | bool


def train(spark: SparkSession, max_depth: int = 8) -> Tree:
    """Trains the decision tree on the blocks of the example pages. Returns it as nested tuples
    (feature, threshold, tree if at most the threshold, tree if above) with True for article."""
    rows = []
    for html, article in example_pages():
        page = blocks(html)
        rows += [(float(b[0] in article), Vectors.dense(f)) for b, f in zip(page, features(page), strict=True)]
    table = spark.createDataFrame(rows, ["label", "features"])
    model = DecisionTreeClassifier(maxDepth=max_depth, minInstancesPerNode=5, seed=1).fit(table)
    lines = iter(model.toDebugString.splitlines()[1:])

    def node() -> Tree:
        line = next(lines).strip()
        if line.startswith("Predict"):
            return float(line.split()[-1]) == 1.0
        feature, threshold = re.search(r"feature (\d+) <= ([-\d.eE]+)", line).groups()
        below = node()
        next(lines)
        return int(feature), float(threshold), below, node()

    return node()


def main_text(html: str | None, tree: Tree) -> str:
    """The article's blocks, one per line; empty when the page has none or is null or empty."""
    page = blocks(html or "")
    kept = []
    for block, values in zip(page, features(page), strict=True):
        at = tree
        while not isinstance(at, bool):
            at = at[2] if values[at[0]] <= at[1] else at[3]
        if at:
            kept.append(block[0])
    return "\n".join(kept)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Adds the main text of each page to its row; an existing column of that name is replaced."""
    tree = train(pages.sparkSession)

    @F.arrow_udf("string")
    def texts(htmls: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py(), tree) for html in htmls], pa.string())

    return pages.withColumn(text_col, texts(F.col(f"`{html_col}`").cast("string")))
