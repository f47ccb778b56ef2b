"""Main text of web pages, by the page layout that the pages of a host agree on.

Each page scores its containers and votes for the path of the best one: the
tags and classes from the root down, without numbers. Spark adds up the votes
of a host, and every page is read again at the path that won.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.session import new_work_dir, shared_dir

_NAME = r"[A-Za-z][^\s/>]*+"
_ATTRIBUTES = r"""(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+"""
#: A comment, an element whose content is no markup, a declaration, or a tag.
_MARKUP = re.compile(rf"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe|noscript|template|svg)\b{_ATTRIBUTES}>.*?(?:</\1\b[^>]*+>|\Z)|<[!?][^>]*+>|<(/?)({_NAME})({_ATTRIBUTES})(?:>|\Z)""",
                     re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Blocks that are too small to be the container of an article.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote table thead tbody tfoot tr td th caption figure figcaption address".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A new one of these ends the open one, if no other block stands between them.
_ENDED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Elements, and words in the names of classes, ids and roles, that mark what is not the article.
ASIDE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
ASIDE_WORDS = ("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header masthead menu modal nav navbar "
               "navigation newsletter notice pagination popup promo related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget")
_ASIDE = re.compile(rf"(?:^|[\s_-])(?:{'|'.join(ASIDE_WORDS.split())})(?:$|[\s_-])", re.IGNORECASE)
#: How much the markup itself says for a container, beside its share of the page's prose.
TAG_BONUS = {"article": 0.6, "main": 0.4}
FADING = 0.8


class Page:
    """The containers of a page and its blocks of text outside menus, notices and the like.

    ``parents`` has the number of each container's parent (the page itself is
    number 0), ``places`` the number of its path, and ``blocks`` each block's
    container, text and number of characters outside links.
    """

    def __init__(self, html: str, by_name: bool = True):
        self.places, self.parents, self.tags, self.blocks = [0], [-1], [""], []
        self._steps: dict[tuple[int, str], int] = {}  # number of a path, by that of the path above and the last step
        self.by_name, self._pieces, self._prose, self._linked = by_name, [], 0, False
        # Open elements: tag, number of the container, and whether text counts ("header" lets only headings count).
        self._open, self._counts = [("", 0, True)], {}
        end = 0
        for found in _MARKUP.finditer(html):
            self._text(html[end:found.start()])
            end = found.end()
            if found[3]:
                tag = found[3].lower()
                self._close(tag) if found[2] else self._start(tag, found[4])
        self._text(html[end:])
        self._flush()

    def _text(self, text: str) -> None:
        if text and self._open[-1][2] is True:
            text = unescape(text)
            self._pieces.append(text)
            if not self._linked:
                self._prose += len(text)

    def _flush(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append((self._open[-1][1], text, min(self._prose, len(text))))
        self._pieces, self._prose = [], 0

    def _pop(self, size: int) -> None:
        for tag, _, _ in self._open[size:]:
            self._counts[tag] -= 1
        del self._open[size:]

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            self._flush() if tag == "hr" else self._pieces.append(" ")
            return
        if tag == "a":
            self._linked = True
        if tag not in INLINE:
            self._flush()
            self._linked = False
            self._end_open(tag)
        names = {x[1].lower(): x[2] or x[3] or x[4] or "" for x in _NAMES.finditer(attributes)} if "=" in attributes else {}
        _, container, counts = self._open[-1]
        if counts is True:
            counts = self._counts_in(tag, names)
        elif counts == "header" and tag in HEADINGS:
            counts = True
        if tag not in INLINE and tag not in LEAVES:
            first = names.get("class", "").split()[:1] if tag not in ("html", "body") else []
            step = self.places[container], ".".join([tag, *first]).translate(_NOT_IN_PATHS)
            self.places.append(self._steps.setdefault(step, len(self._steps) + 1))
            self.parents.append(container)
            self.tags.append("article" if "articleBody" in names.get("itemprop", "") else "main" if names.get("role") == "main" else tag)
            container = len(self.places) - 1
        self._open.append((tag, container, counts))
        self._counts[tag] = self._counts.get(tag, 0) + 1

    def _counts_in(self, tag: str, names: dict[str, str]) -> bool | str:
        """Whether text in a new element counts as part of the article."""
        if tag in ASIDE_TAGS:
            return False
        if tag == "header":
            return "header" if self._counts.get("article") or self._counts.get("main") else False
        if not self.by_name or tag in ("html", "body"):
            return True
        given = [names.get(x, "") for x in ("class", "id", "role")]
        if tag in ("article", "main"):  # these list a page's topics and features too
            return not any(x.lower() in ASIDE_WORDS.split() for name in given for x in name.split())
        return not any(_ASIDE.search(name) for name in given if name)

    def _end_open(self, tag: str) -> None:
        """End the paragraph, list item or cell that a new block ends by itself."""
        ended = _ENDED_BY_NEXT.get(tag, set())
        for i in range(len(self._open) - 1, 0, -1):
            above = self._open[i][0]
            if above == "p" or above in ended:
                self._pop(i)
                if above == "p" and ended:
                    continue
                return
            if above not in INLINE:
                return

    def _close(self, tag: str) -> None:
        if tag == "a":
            self._linked = False
        if tag not in INLINE:
            self._flush()
            self._linked = False
        if not self._counts.get(tag):
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                self._pop(i)
                return
            if tag in INLINE and self._open[i][0] not in INLINE:
                return

    def best(self) -> tuple[int, float]:
        """The container with the best score, the innermost of equals, and that score.

        The score is the container's share of all prose, and a bonus for its tag.
        Prose counts less from one container to the next around it, so that an
        outer one wins only if its best part lacks much of the text.
        """
        prose = [0] * len(self.places)
        for container, text, unlinked in self.blocks:
            prose[container] += unlinked + 0.01 * len(text)
        total = sum(prose) or 1
        for i in range(len(prose) - 1, 0, -1):
            prose[self.parents[i]] += FADING * prose[i]
        scores = [(x / total + TAG_BONUS.get(tag, 0), i) for i, (x, tag) in enumerate(zip(prose, self.tags))]
        score, container = max(scores)
        return container, score

    def path(self, container: int) -> str:
        """Tags and first classes from the root down to a container."""
        names = {place: step for step, place in self._steps.items()}
        steps, place = [], self.places[container]
        while place:
            place, name = names[place]
            steps.append(name)
        return "/".join(reversed(steps))

    def find(self, path: str) -> int | None:
        """The number of a path, None if the page does not have it."""
        place = 0
        for name in path.split("/") if path else []:
            place = self._steps.get((place, name))
        return place

    def text_at(self, place: int) -> str:
        """All blocks within the containers at the path of this number."""
        inside = [own == place for own in self.places]
        for i in range(1, len(inside)):
            inside[i] |= inside[self.parents[i]]
        return "\n\n".join(text for container, text, _ in self.blocks if inside[container])


#: Numbers tell pages apart, not layouts; a slash parts the steps.
_NOT_IN_PATHS = {ord(c): None for c in "0123456789/"}


def parse(html: str) -> Page:
    """The page's parts. Names count for nothing if they leave no text of a page that marks no article."""
    page = Page(html)
    return page if page.blocks or {"article", "main"} & set(page.tags) else Page(html, by_name=False)


@F.pandas_udf(T.StructType([T.StructField("path", T.StringType()), T.StructField("score", T.DoubleType())]))
def _vote(pages: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for htmls in pages:
        votes = []
        for html in htmls:
            page = parse(html or "")
            container, score = page.best()
            votes.append((page.path(container), score) if page.blocks else (None, 0.0))
        yield pd.DataFrame(votes, columns=["path", "score"])


@F.pandas_udf(T.StringType())
def _read(pages: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for htmls, paths in pages:
        texts = []
        for html, agreed in zip(htmls, paths):
            page = parse(html or "")
            places = (page.find(path) for path in (agreed if agreed is not None else []))
            place = next((x for x in places if x is not None), None)
            texts.append(page.text_at(page.places[page.best()[0]] if place is None else place))
        yield pd.Series(texts, dtype=object)


def host_of(url: Column) -> Column:
    """The host of a web address in lower case, null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def host_paths(pages: DataFrame, least_share: float = 0.05) -> DataFrame:
    """(host, paths): the container paths that win on such a share of a host's pages at least, most votes first."""
    votes = pages.select(host_of(F.col("url")).alias("host"), _vote("html").alias("vote")).where("host IS NOT NULL AND vote.path IS NOT NULL")
    paths = votes.groupBy("host", "vote.path").agg(F.sum("vote.score").alias("votes"))
    total = paths.groupBy("host").agg(F.sum("votes").alias("total"))
    won = paths.join(total, "host").where(F.col("votes") >= least_share * F.col("total"))
    ranked = won.groupBy("host").agg(F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path"))).alias("ranked"))
    return ranked.select("host", F.col("ranked.path").alias("paths"))


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article of every page, from its ``url`` and ``html``.

    Blocks of text are joined by an empty line, with single spaces for the white
    space within them. A page takes the path with the most votes of its host
    among those it has, and its own best container where it has none or no host.
    Null and empty pages and those without an article get empty text. Repeated
    pages each get a vote and a row. A column named text is replaced; others stay.
    """
    shared_dir(pages.sparkSession)
    # A written table has a known size, so that Spark sends it to all tasks only if it is small.
    folder = new_work_dir(pages.sparkSession, "host-paths")
    host_paths(pages).write.parquet(folder)
    agreed = pages.sparkSession.read.parquet(folder)
    each = pages.select(F.struct("*").alias("page"), host_of(F.col("url")).alias("host"))
    read = each.join(agreed, "host", "left").select("page.*", _read("page.html", "paths").alias("_text"))
    return read.drop("text").withColumnRenamed("_text", "text")
