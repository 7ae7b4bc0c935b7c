"""Main text of web pages from a tree-structured graphical model.

Every block element of a page is a node that is either content or page furniture.
Its tag and attribute words speak for one or the other, and a parent and child
prefer the same answer. A node without a known word has the answer of its parent,
however deep it lies. Messages up and down the tree (sum-product) give each node's
probability of content. Both kinds of weights are learned from labelled pages.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from featurelake.session import read_table

BLOCKS = frozenset("""address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
HIDDEN = frozenset("head title script style template noscript iframe svg select button textarea object".split())
#: Elements that stand in a page's head; any other one, or text, begins the body even if the head wasn't closed.
IN_HEAD = frozenset("html head title base link meta script style template noscript".split())
#: A class name with one of these words tells how an element is set up and not what it holds: has-menu, comments-open.
STATES = frozenset("has no with without open opened closed enabled disabled".split())
#: Tags that say where a text belongs; the others stand in content and furniture alike and follow their parent.
TELLING = frozenset("address article aside dialog footer form header main menu nav section".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An open element that a start tag of the listed kinds ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

#: Containers of labelled pages. They are made up to teach the model; a space parts the tag from its class words.
CONTENT = ("article", "main", "div content", "div post", "div entry content", "div article body", "section story", "div main text", "section", "div")
FURNITURE = ("nav", "header", "footer", "aside", "form", "div ad", "div ads", "div advert", "div advertisement", "div banner", "div sponsored", "div promo",
             "div sidebar", "div menu", "ul menu", "div navigation", "div cookie", "div consent", "div notice", "div comments", "div comment",
             "section comments", "ol comment list", "div reply", "div share", "div social", "div related", "div breadcrumb", "div newsletter",
             "div subscribe", "div footer", "div header", "div popup", "div login", "div search", "div widget", "div copyright",
             "div navbar", "div nav", "ul nav", "div topbar", "div toolbar", "div gdpr", "div cookies", "div privacy", "div modal", "div disqus thread",
             "div disqus", "div respond", "div discussion", "div sponsor", "div adsense", "div pagination", "div pager", "div breadcrumbs", "div masthead")


class Page(HTMLParser):
    """Block elements of a page (parent, words of tag and attributes) and its text blocks (node, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.features = [-1], [()]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.hidden: list[str] = []
        self.texts: list[tuple[int, list[str]]] = [(0, [])]
        self.feed(html)
        self.close()

    def _cut(self) -> None:
        self.texts.append((self.open[-1][1], []))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.hidden.clear()
        elif tag not in IN_HEAD and "head" in self.hidden:
            self.hidden.remove("head")
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "br":
            self.texts[-1][1].append(" ")
        if tag not in BLOCKS:
            return
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name == "p" or tag in ENDED_BY.get(name, ()):
                del self.open[at:]
                break
            if name in ("ul", "ol", "dl", "table") or name not in ("p", "li", "dt", "dd", "td", "th"):
                break
        if tag not in VOID:
            names = [re.findall(r"[a-z]+", name) for key, value in attrs if key in ("class", "id", "role") for name in (value or "").lower().split()]
            words = [word for name in names if STATES.isdisjoint(name) for word in name]
            self.parents.append(self.open[-1][1])
            self.features.append((*[f"<{tag}>"] * (tag in TELLING), *dict.fromkeys(words)))
            self.open.append((tag, len(self.parents) - 1))
        self._cut()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            del self.hidden[self.hidden.index(tag) :]
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                self._cut()
                break

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden.clear()
        if not self.hidden:
            self.texts[-1][1].append(data)


def labelled_pages(pages: int = 300, seed: int = 4) -> Iterator[tuple[Page, list[bool]]]:
    """Made-up pages with the answer for each node, from the containers above."""
    rng = random.Random(seed)

    def tag(kind: str, inner: str, content: bool) -> str:
        name, *words = kind.split()
        return f"<{name} class='{' '.join(words)}' id='{'y' if content else 'n'}{rng.randrange(9)}'>{inner}</{name}>"

    def filled(content: bool) -> str:
        kinds = rng.choices(("p", "h1", "h2", "ul", "div", "blockquote"), (6, 1, 2, 3, 1, 1), k=rng.randint(2, 8))
        return "".join(tag(kind, "".join(tag("li", "x", content) for _ in range(3)) if kind == "ul" else "x", content) for kind in kinds)

    for _ in range(pages):
        furniture = [tag(kind, filled(False), False) for kind in rng.sample(FURNITURE, 7)]
        inside = rng.choice(furniture[:3]) if rng.random() < 0.4 else ""
        body = filled(True) if rng.random() < 0.2 else tag(rng.choice(CONTENT), filled(True) + inside + filled(True), True)
        page = Page(f"{''.join(furniture[3:5])}{body}{''.join(furniture[5:])}")
        answers = [True] + [words[-1] == "y" for words in page.features[1:]]
        page.features = [words[:-1] for words in page.features]
        yield page, answers


class Model:
    """Weights for each word and for agreement of parent and child, as log odds of content."""

    def __init__(self, pages: Iterator[tuple[Page, list[bool]]], rounds: int = 30):
        cases, pairs = [], defaultdict(lambda: 1.0)
        for page, answers in pages:
            cases += zip(page.features, answers, strict=True)
            for parent, answer in zip(page.parents[1:], answers[1:], strict=True):
                pairs[answers[parent], answer] += 1
        self.pair = [[pairs[a, b] / (pairs[a, False] + pairs[a, True]) for b in (False, True)] for a in (False, True)]
        self.words: dict[str, float] = defaultdict(float)
        share = 0.0  # log odds of content before any word speaks; the tree accounts for it
        for _ in range(rounds):
            for words, answer in cases:
                off = answer - 1 / (1 + math.exp(-share - sum(self.words[w] for w in words)))
                share += 0.01 * off
                for w in words:
                    self.words[w] += 0.05 * (off - 0.01 * self.words[w])
        self.words = dict(self.words)

    def content(self, page: Page) -> list[float]:
        """Probability of content for each node."""
        n, pair = len(page.parents), self.pair
        own = [(0.0, 1.0)]  # the page itself is there for its content
        same = [0]  # the node whose answer each node has
        for i, words in enumerate(page.features[1:], 1):
            known = [self.words[w] for w in words if w in self.words]
            same.append(i if known else same[page.parents[i]])
            odds = math.exp(max(-20.0, min(20.0, sum(known))))
            own.append((1 / (1 + odds), odds / (1 + odds)))
        telling = [i for i in range(1, n) if same[i] == i]
        up, message = [list(x) for x in own], [(1.0, 1.0)] * n
        for i in reversed(telling):  # children come after their parents
            no, yes = up[i]
            a, b = pair[0][0] * no + pair[0][1] * yes, pair[1][0] * no + pair[1][1] * yes
            a = min(a, b)  # furniture inside a node is no sign against it: articles hold adverts too
            message[i] = (a / (a + b), b / (a + b))
            above = up[same[page.parents[i]]]
            no, yes = above[0] * message[i][0], above[1] * message[i][1]
            above[0], above[1] = no / (no + yes), yes / (no + yes)
        belief = [tuple(up[0])] * n
        for i in telling:
            parent = belief[same[page.parents[i]]]
            no, yes = parent[0] / message[i][0], parent[1] / message[i][1]
            a, b = (no * pair[0][0] + yes * pair[1][0]) * up[i][0], (no * pair[0][1] + yes * pair[1][1]) * up[i][1]
            belief[i] = (a / (a + b), b / (a + b))
        return [belief[i][1] for i in same]


def page_text(html: str, model: Model) -> str:
    """The content blocks of a page, one line each."""
    page = Page(html)
    content = model.content(page)
    blocks = (" ".join("".join(parts).split()) for node, parts in page.texts if parts and content[node] >= 0.5)
    return "\n".join(block for block in blocks if block)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Append a struct column ``main`` with ``text`` and its length ``n_chars`` to every row.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    left out, as are scripts and styles. Character references are decoded, white
    space inside a block becomes one space, and blocks stand in page order, one
    on each line. NULL, empty and text-free pages give an empty text.
    """
    position, model = len(pages.columns), Model(labelled_pages())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(value.as_py() or "", model) for value in batch.column(position)]
            main = pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["text", "n_chars"])
            yield pa.RecordBatch.from_arrays([*batch.columns[:position], main], [*batch.schema.names[:position], "main"])

    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in pages.schema]
    return pages.select("*", pages[html].alias("main")).mapInArrow(run, ", ".join([*fields, "main struct<text:string,n_chars:bigint>"]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    pages = read_table(spark, root, "pages")
    return extract_main_text(pages).select("page_id", "url", "main.text", "main.n_chars")
