"""Main text of web pages, with paths of containers that the pages of a host agree on.

Every page scores its containers by their own text and votes with it.  Over
all pages of a host, the text of an article differs from page to page, while
site names, log-in boxes and imprints repeat.  The smallest container that holds
all text that differs wins for the host; beside it, containers whose text
repeats are left out when the pages are read again.

Names such as ``sidebar`` mark other parts, but layouts carry them too.  So a
part with such a name is kept where it holds a main or article element, where a
page without these has most of its text in it, or where the host's path leads
through it.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featloom.llm.frames import saved, slices

CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "center"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "pre", "blockquote",
                       "figure", "figcaption", "th", "thead", "tfoot", "hr", "br", "address", "details", "summary", "header", "hgroup"}
EMPTY = {"br", "hr", "img", "input", "meta", "link", "wbr", "area", "base", "col", "embed", "source", "track", "param"}
# Parts of a page that are not its main text, by tag and by the words of their class, id or role.
OTHER_TAGS = {"nav", "footer", "aside", "form", "button", "select", "noscript", "template", "iframe", "svg", "object", "dialog", "menu", "head"}
OTHER_NAMES = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|sidebar|comments?|commentlist|commentform|replies|disqus|menu|menubar|nav|"
    r"navbar|navigation|breadcrumbs?|footer|masthead|share|sharing|social|related|recommended|newsletter|subscribe|popup|modal|widget|toolbar|"
    r"complementary|contentinfo|search|dialog|alertdialog")
# Words that may follow these without a change of meaning: a share-bar shares, a share-price does not.
LAYOUT_WORDS = set(
    "area articles bar block bottom box button buttons column container content count counts feed form group holder icon icons image inner item "
    "items label left link links list message module news outer overlay panel posts right row section slot stories text title toggle top topics "
    "unit widget wrap wrapper".split())
STATES = {"has", "no", "with", "without"}
ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|xmp)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*>", re.S | re.I)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
COMMON = 10  # containers on fewer than one in so many pages of a host have no say


@dataclass
class Part:
    """A part of a page whose name says that it is not main text; the first one is the page itself."""

    around: int
    path: str
    has_main: bool = False
    size: int = 0


def named_other(names: Iterable[str], in_article: bool = False) -> bool:
    """Whether a class, id or role names another part, and not only a state such as ``has-sidebar``.

    Headers are other parts outside of articles only.
    """
    for name in (n for text in names for n in text.split()):
        words = re.findall(r"[^\W_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
        while words and (words[-1] in LAYOUT_WORDS and len(words) > 1 or words[-1].isdigit()):
            words.pop()
        if words and words[0] not in STATES and (OTHER_NAMES.fullmatch(words[-1]) or words[-1] == "header" and not in_article and words[0] not in ARTICLE_WORDS):
            return True
    return False


def blocks(html: str, agreed: str | None = None, repeated: Collection[str] = ()) -> list[tuple[str, str]]:
    """The text blocks of a page outside of other parts: path of the container, text.

    ``agreed`` is the path that the pages of the host voted for, and
    ``repeated`` holds those whose text is that of other pages.
    """
    found: list[tuple[int, int, str]] = []  # part, container, text
    containers = ["/"]
    parts = [Part(-1, "")]
    stack: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, container, part; -1 is a part that its tag rules out
    text: list[str] = []
    at = 0

    def end_block() -> None:
        if text and (whole := " ".join(unescape("".join(text)).split())):
            found.append((stack[-1][2], stack[-1][1], whole))
        text.clear()

    for tag in _TAG.finditer(html):
        if stack[-1][2] >= 0 and tag.start() > at:
            text.append(html[at:tag.start()])
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if name in BLOCKS or name in OTHER_TAGS:
            end_block()
        if tag["close"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    if stack[i][2] != stack[i - 1][2]:
                        end_block()
                    del stack[i:]
                    break
                if stack[i][0] in CONTAINERS and name not in CONTAINERS and name not in OTHER_TAGS:
                    break  # an end tag never reaches beyond the container it stands in
            continue
        if name in EMPTY or tag["rest"].endswith("/") and name not in BLOCKS:
            continue
        if name in BLOCKS:  # a new block ends an open paragraph
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in CONTAINERS or stack[i][0] in OTHER_TAGS:
                    break
                if stack[i][0] == "p":
                    del stack[i:]
                    break
        _, around, part = stack[-1]
        path = containers[around]
        named = {k.lower(): a or b or c for k, a, b, c in _NAMED.findall(tag["rest"])} if "=" in tag["rest"] else {}
        in_article = "/article" in path or "/main" in path
        kind = "".join(f".{re.sub(r'[0-9]+', '#', c)}" for n in ("class", "id") for c in named.get(n, "").lower().replace("/", "").split())
        if part >= 0 and name in ("main", "article"):
            parts[part].has_main |= not part or not named_other(named.values(), True)  # comments may be articles, too
        elif part >= 0 and name not in ("html", "body"):
            if name in OTHER_TAGS or name == "header" and not in_article:
                part = -1
            elif named_other(named.values(), in_article):
                end_block()
                parts.append(Part(part, f"{path}{name}{kind}/"))
                part = len(parts) - 1
        if name in CONTAINERS and part >= 0:
            containers.append(f"{path}{name}{kind}/")
            around = len(containers) - 1
        stack.append((name, around, part))
    if stack[-1][2] >= 0:
        text.append(html[at:])
    end_block()

    for part, _, whole in found:
        parts[part].size += len(whole)
    for part in parts[:0:-1]:  # inner parts follow those around them
        parts[part.around].size += part.size
        parts[part.around].has_main |= part.has_main
    page, kept = parts[0], [True]
    for part in parts[1:]:
        main = part.has_main or not page.has_main and 2 * part.size > page.size or (agreed or "").startswith(part.path)
        kept.append(kept[part.around] and main)
    told = [(containers[container], whole) for part, container, whole in found if kept[part]]
    # Repeated text is left out beside the agreed container, if the page has that one.
    if agreed and any(path.startswith(agreed) for path, _ in told):
        told = [(path, whole) for path, whole in told if path.startswith(agreed) or path not in repeated]
    return told


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def scores(html: str) -> list[tuple[int, str, int]]:
    """A page's votes: a number for all of its text, and each container's path with a number for its own text."""
    own: dict[str, list[str]] = {}
    for path, text in blocks(html):
        own.setdefault(path, []).append(text)
    page = _hash("\0".join(f"{path}\0{' '.join(texts)}" for path, texts in own.items()))
    return [(page, path, _hash(" ".join(texts))) for path, texts in own.items()]


def agreed_paths(votes: DataFrame) -> DataFrame:
    """For every host the path ``agreed`` on and the paths whose text is ``repeated``.

    ``votes`` has host, page, path and text as of :func:`scores`.  A text repeats
    when more than half of the pages with its path share it; copies of a page
    count once there, so that they don't make an article repeated.  The agreed
    path is the smallest that holds all others that most pages have.  A host's
    list stays short, as its paths are on a tenth of its pages at least.
    """
    votes = votes.groupBy("host", "page", "path", "text").agg(F.count(F.lit(1)).alias("n"))
    total = votes.groupBy("host", "page").agg(F.max("n").alias("n")).groupBy("host").agg(F.sum("n").alias("total"))
    paths = votes.groupBy("host", "path", "text").agg(F.count("n").alias("same"), F.sum("n").alias("n")).groupBy("host", "path").agg(
        F.sum("same").alias("different"), F.max("same").alias("same"), F.sum("n").alias("pages"))
    repeats = (F.col("same") > 1) & (2 * F.col("same") > F.col("different"))
    differs = F.when(~repeats & (2 * F.col("pages") > F.col("total")), F.col("path"))
    return paths.join(total, "host").where((F.col("total") > 1) & (COMMON * F.col("pages") >= F.col("total"))).groupBy("host").agg(
        F.min(differs).alias("first"), F.max(differs).alias("last"), F.collect_list(F.when(repeats, F.col("path"))).alias("repeated")).where("first is not null")


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and text, the main text of every page; empty where there is none.

    White space inside a block becomes one space, and blocks are joined by one.
    Pages without a host in their url vote among themselves.  Every row is a
    page, repeated ones too.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(host, *score) for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for score in scores(html)]
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))], ["host", "page", "path", "text"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = []
            for html, first, last, repeated in zip(*(c.to_pylist() for c in batch.columns[2:])):
                # All paths between the first and the last one start with what these two have in common.
                agreed = first and commonprefix([first, last]).rpartition("/")[0] + "/"
                texts.append(" ".join(text for _, text in blocks(html, agreed, repeated or ())))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, page long, path string, text long")
    # Written first, so that Spark knows its size: a small table goes to where the pages are, and else hot hosts are split.
    winners = saved(agreed_paths(votes), "winners")
    return pages.join(winners, "host", "left").select("page_id", "url", "html", "first", "last", "repeated").mapInArrow(
        extract, "page_id long, url string, text string")
