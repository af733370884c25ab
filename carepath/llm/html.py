"""The main text of web pages.

A page is parsed into its block elements.  Boosted trees judge each of them by
its tag, the words in its class, id and role, its depth, the density of text and
of links below it, and its siblings.  The page keeps the most likely set of
elements in which nothing is kept inside an element that goes.

The trees learn from pages put together from common page parts whose role is
known, with and without telling names.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carepath.llm.boosting import BoostedTrees

#: A comment, another declaration, or a tag with its attributes.  A quote opens a value only after an equals sign.  What
#: isn't closed reaches to the end of the page, so every match begins where the one before ended.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: What these hold isn't text of the page.  A head isn't among them: its end tag may be missing, and any text of its own
#: stands in one of these.  Annotations repeat a formula in another notation.
UNREAD = frozenset("script style template noscript iframe object svg annotation annotation-xml canvas audio video select textarea button title".split())
#: These hold characters only, so a tag inside them is none.
RAW = frozenset("script style textarea title".split())
#: An element that a new one of the given kind ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
VOID = frozenset({"hr"})

ASIDE_TAGS = ("nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset")
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright disqus footer form gdpr header login masthead menu message modal nav navbar navigation newsletter notice overlay pagination popup promo promoted recommended related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar warning widget".split()
)
MAIN_WORDS = frozenset("article body content entry main post story text page".split())


@cache
def _mentions(tag: str) -> re.Pattern:
    """The next end tag of this kind, or start tag too where the element isn't raw text."""
    return re.compile(rf"</{'' if tag in RAW else '?'}{tag}(?=[\s/>])", re.I)


class Page:
    """Block elements of a page in their order, and its blocks of text."""

    def __init__(self, html: str):
        self.tags, self.names, self.parents, self.marks = ["html"], [""], [-1], [""]
        self.blocks: list[tuple[int, str]] = []  # the element that holds a block, and its text
        self.linked = [0]  # characters in links, by element
        stack, text, links, link, unread, closed, at, end = [0], [], 0, False, "", True, 0, len(html)

        def finish() -> None:
            nonlocal text, links
            joined = " ".join("".join(text).split())
            if joined:
                self.blocks.append((stack[-1], joined))
                self.linked[stack[-1]] += min(links, len(joined))
            text, links = [], 0

        def read(piece: str) -> None:
            nonlocal links
            if piece and not unread:
                piece = unescape(piece) if "&" in piece else piece
                text.append(piece)
                links += len(piece) if link else 0

        while at < end:
            found = MARKUP.search(html, at)
            if not found:
                read(html[at:])
                break
            read(html[at : found.start()])
            at = found.end()
            tag = (found[2] or "").lower()
            if not tag:
                continue
            if unread and (closed or tag not in BLOCKS):
                unread = "" if found[1] and tag == unread else unread
                continue
            unread = ""
            if tag in UNREAD:
                if not found[1] and not found[3].endswith("/"):
                    unread = tag
                    following = _mentions(tag).search(html, at)
                    if tag in RAW:
                        at = following.start() if following else end
                    # Without an end tag of its own it ends where the next block does or begins.
                    closed = bool(following and following[0][1] == "/")
                continue
            if tag == "a":
                link = not found[1]
            if tag == "br":
                text.append(" ")
            if tag not in BLOCKS:
                continue
            finish()
            if found[1]:
                for depth in range(len(stack) - 1, 0, -1):
                    if self.tags[stack[depth]] == tag:
                        del stack[depth:]
                        break
                continue
            if self.tags[stack[-1]] == "p":
                stack.pop()
            while len(stack) > 1 and self.tags[stack[-1]] in ENDS.get(tag, ()):
                stack.pop()
            self.tags.append(tag)
            self.names.append(" ".join(NAMED.findall(found[3])) if found[3] else "")
            self.marks.append(found[3])
            self.parents.append(stack[-1])
            self.linked.append(0)
            if tag not in VOID:
                stack.append(len(self.tags) - 1)
        finish()


@cache
def _named(names: str) -> tuple[int, int]:
    words = {w.lower() for w in WORD.findall(names)}
    return len(words & ASIDE_WORDS), len(words & MAIN_WORDS)


def features(page: Page) -> np.ndarray:
    """What the trees see of each block element."""
    count, parents = len(page.tags), page.parents
    chars, linked, tags, marks, own, children, depth, place, above, inside = np.zeros((10, count)).tolist()
    paragraphs, titles = ([float(t == tag) for t in page.tags] for tag in ("p", "h1"))
    for holder, text in page.blocks:
        chars[holder] += len(text)
        own[holder] += len(text)
        marks[holder] += text.count(",") + text.count(".")
    for i in range(count):
        linked[i] = float(page.linked[i])
    for i in range(count - 1, 0, -1):
        up = parents[i]
        for what in (chars, linked, marks, paragraphs, titles):
            what[up] += what[i]
        tags[up] += tags[i] + 1
    rows = []
    for i, (tag, names) in enumerate(zip(page.tags, page.names, strict=True)):
        up = parents[i]
        aside, main = _named(names) if names else (0, 0)
        aside_tag = float(tag in ASIDE_TAGS)
        if i:
            depth[i], place[i] = depth[up] + 1, children[up]
            children[up] += 1
            above[i] = max(above[up], float(aside > 0), aside_tag)
            inside[i] = max(inside[up], float(main > 0), float(tag in ("article", "main")))
        rows.append(
            [aside_tag, tag in ("article", "main"), tag[0] == "h" and tag[1:].isdigit(), tag == "p", tag in ("li", "ul", "ol"), aside, main, above[i], inside[i], depth[i], chars[i], own[i], linked[i] / (chars[i] + 1)]
            + [chars[i] / (tags[i] + 1), marks[i] / (chars[i] + 1), paragraphs[i], place[i], chars[i] / (chars[up] + 1) if i else 1, linked[up] / (chars[up] + 1) if i else 0, tags[up] if i else 0, titles[i], titles[up] if i else 0]
        )
    return np.array(rows, np.float64)


def kept_elements(parents: list[int], odds: np.ndarray) -> list[bool]:
    """The most likely choice of elements in which each one's parent is kept too."""
    keeps, goes = np.log1p(np.exp(-odds)), np.log1p(np.exp(odds))  # cost of each choice
    keep, go = keeps.tolist(), goes.tolist()
    for i in range(len(parents) - 1, 0, -1):
        go[parents[i]] += go[i]
        keep[parents[i]] += min(keep[i], go[i])
    chosen = [True] * len(parents)  # the page itself
    for i in range(1, len(parents)):
        chosen[i] = chosen[parents[i]] and keep[i] <= go[i]
    return chosen


def _training_page(draw: random.Random) -> str:
    """A page of known parts; data-main tells for each part whether it is main text."""
    letters = "etaoinshrdlu"

    def words(low: int, high: int) -> str:
        found = ["".join(draw.choices(letters, k=draw.randint(1, 9))) for _ in range(draw.randint(low, high))]
        return " ".join(w + draw.choice(["", "", "", "", "", "", ",", "."]) for w in found).capitalize() + "."

    def named(options: str) -> str:
        name = draw.choice([*options.split(), "", f"{draw.choice('abcxyz')}{draw.randint(1, 99)}"])
        return f' {draw.choice(["class", "id"])}="{name}"' if name else ""

    def part(tags: str, names: str, inside: str, main: int = 0) -> str:
        tag = draw.choice(tags.split())
        return f"<{tag}{named(names)} data-main={main}>{inside}</{tag}>"

    links = lambda low, high: "<ul>" + "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(draw.randint(low, high))) + "</ul>"
    paragraphs = lambda low, high, size: "".join(f"<p>{words(1 if draw.random() < 0.15 else 6, size)}</p>" for _ in range(draw.randint(low, high)))
    asides = [
        lambda: part("nav div ul", "nav menu navbar breadcrumb", links(3, 9)),
        lambda: part("header div", "header masthead banner", f"<h2>{words(1, 4)}</h2>" + draw.choice(["", links(2, 5)])),
        lambda: part("aside div section", "sidebar related widget recommended promoted", f"<h3>{words(1, 4)}</h3>" + draw.choice([links(2, 8), paragraphs(1, 3, 25)])),
        lambda: part("div aside section", "ad ads advert sponsored promo", draw.choice([words(3, 40), paragraphs(1, 2, 30)])),
        lambda: part("div section dialog", "cookie-notice consent alert notice popup", f"<p>{words(5, 40)}</p>"),
        lambda: part("form div", "newsletter subscribe login search signup", f"<form><label>{words(1, 6)}</label><input></form>"),
    ]
    short = draw.random() < 0.3
    body = f"<h1>{words(1, 14)}</h1>" * (draw.random() < 0.9) + (paragraphs(1, 3, 12) if short else paragraphs(1, 12, draw.choice([30, 120, 300])))
    if not short and draw.random() < 0.4:
        body += draw.choice([f"<h2>{words(2, 6)}</h2>{paragraphs(1, 4, 90)}", f"<blockquote><p>{words(8, 40)}</p></blockquote>", f"<ul>{''.join(f'<li>{words(4, 25)}</li>' for _ in range(4))}</ul>", f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>"])
    if draw.random() < 0.3:
        cut = body.index("</p>") + 4
        body = body[:cut] + draw.choice(asides[2:])() + body[cut:]
    main = part("article article article main div section", "article content post entry-content story-body main", body, 1)
    comments = part("section div ol", "comments replies respond discussion comment-list", "".join(part("div li article", "comment reply", paragraphs(1, 2, 60)) for _ in range(draw.randint(1, 6))))
    foot = part("footer div", "footer copyright contentinfo", draw.choice([f"&copy; {words(2, 20)}", f"<p>{words(3, 30)}</p>{links(2, 6)}"]))
    before = [a() for a in draw.sample(asides, draw.randint(0, 4))]
    after = [a() for a in draw.sample(asides[2:], draw.randint(0, 2))] + [comments] * (draw.random() < 0.5) + [foot] * (draw.random() < 0.9)
    inner = "".join([*before, main, *after])
    return f"<html><body data-main=1>{f'<div{named("wrapper page container")} data-main=1>{inner}</div>' if draw.random() < 0.5 else inner}</body></html>"


def train_page_model(pages: int = 1500, seed: int = 1) -> BoostedTrees:
    """Learn from this many made pages; ``seed`` settles them."""
    draw = random.Random(seed)
    seen, answers = [], []
    for _ in range(pages):
        page = Page(_training_page(draw))
        main = [1]
        for mark, parent in zip(page.marks[1:], page.parents[1:], strict=True):
            told = re.search(r"data-main=(\d)", mark)
            main.append(int(told[1]) if told else main[parent])
        seen.append(features(page))
        answers += main
    return BoostedTrees().fit(np.concatenate(seen), np.array(answers))


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """The main text of each page; blocks are joined by an empty line."""
    parsed = [Page(p) for p in pages]
    seen = [features(p) for p in parsed]
    odds = np.split(model.score(np.concatenate(seen)), np.cumsum([len(s) for s in seen])[:-1]) if seen else []
    result = []
    for page, own in zip(parsed, odds, strict=True):
        kept = kept_elements(page.parents, own)
        result.append("\n\n".join(text for holder, text in page.blocks if kept[holder]))
    return result


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Adds ``text``, the main text of each page's ``html``, to ``pages``.

    Character references are decoded, white space inside a block is one space.
    A page that is NULL, empty or without main text has an empty text.  A column
    ``text`` is replaced; the other columns, without ``html``, pass through.
    """
    rows = pages.drop("text")
    others = [c for c in rows.columns if c != "html"]
    known = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                own = batch.slice(at, 200)
                texts = main_texts([h or "" for h in own["html"].to_pylist()], known.value)
                yield pa.RecordBatch.from_arrays([*(own[c] for c in others), pa.array(texts, pa.string())], [*others, "text"])

    return rows.mapInArrow(run, rows.select(*others).schema.add("text", "string"))
