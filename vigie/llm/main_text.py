"""Main text of web pages: the article without menus, adverts, forms, reader comments and other furniture.

Parser events cut a page into lines, one for each block of text.  A line's text is
divided by its tags, and this ratio is smoothed over neighbouring lines with a
Gaussian.  Two-means clustering of the smoothed ratios gives the threshold above
which a line is content.  A content line brings along the rest of its region, so
short paragraphs between long ones stay.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol optgroup option p pre search section summary table"
    " tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown, or belongs to a control.
HIDDEN = frozenset(
    "audio button canvas datalist head iframe math noscript object script select style svg template textarea title video".split()
)
FURNITURE = frozenset("aside dialog footer form header menu nav search".split())
FURNITURE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Words of a class or id that name furniture.
FURNITURE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notification pager pagination"
    " popup promo promoted promotion related replies respond share sharing sidebar signup skyscraper social sponsor sponsored"
    " subscribe toolbar widget".split()
)
# "has-sidebar" describes the element's surroundings, not the element.
ABOUT_OTHERS = frozenset("has no with without".split())
# Elements whose lines belong together.
REGIONS = frozenset("article body center div main section td".split())
# An opening tag of the key ends an open element of these kinds.
IMPLIED_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
_NAME_PART = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]+")
_OPEN_TAG = re.compile(r"<[A-Za-z/]")
#: Standard deviation of the smoothing, in lines; further than three of them a line has no weight.
SMOOTHING = 1.0


@dataclass(slots=True)
class _Box:
    """An open element.  ``silent`` text is skipped; ``furniture`` text makes lines that are never content."""

    tag: str
    silent: bool = False
    furniture: bool = False
    region: int = 0
    article: int = 0
    main: bool = False


@dataclass(slots=True)
class _Line:
    text: str
    tags: int
    box: _Box


def _names_furniture(attributes: dict[str, str | None]) -> bool:
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        parts = [part.lower() for part in _NAME_PART.findall(name)]
        if not FURNITURE_NAMES.isdisjoint(parts) and parts[0] not in ABOUT_OTHERS:
            return True
    return False


def _is_invisible(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or "display:none" in (attributes.get("style") or "").replace(" ", "").lower()


class _Page(HTMLParser):
    """Collects a page's lines and the regions that hold them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.parents = [0]  # of each region; the first is the page itself
        self.articles = 0
        self.with_text: set[int] = set()  # articles that have a line
        self.boxes = [_Box("")]
        self.n_open: defaultdict[str, int] = defaultdict(int)
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        if not self.text:
            return
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            box = next(box for box in reversed(self.boxes) if box.tag in BLOCKS or not box.tag)
            self.lines.append(_Line(text, max(self.tags, 1), box))
            self.with_text.add(box.article)
            self.tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS or tag == "hr":
            self.end_line()
            if self.n_open["p"]:
                self._close("p", within=None)
            if self.n_open[tag]:
                for implied in IMPLIED_ENDS.get(tag, ()):
                    self._close(implied, within="ul ol dl table select".split())
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag not in VOID:
            self.boxes.append(self._box(tag, dict(attrs) if attrs else {}))
            self.n_open[tag] += 1

    def _box(self, tag: str, attributes: dict[str, str | None]) -> _Box:
        outer = self.boxes[-1]
        box = _Box(tag, outer.silent or tag in HIDDEN, outer.furniture, outer.region, outer.article, outer.main or tag == "main")
        furniture = tag in FURNITURE
        if attributes:
            role = (attributes.get("role") or "").strip().lower()
            box.main |= role == "main"
            furniture |= role in FURNITURE_ROLES
            if tag not in ("html", "body", "main") and role != "main":
                box.silent |= _is_invisible(attributes)
                furniture |= _names_furniture(attributes)
        if tag == "article" and outer.article in self.with_text and outer.article:
            furniture = True  # an article within the text of another is a reader's comment
        if tag in ("main", "article") and self.n_open["form"] and not furniture:
            box.furniture = False  # the form wraps the whole page
        if tag in BLOCKS:
            box.furniture |= furniture
        else:
            box.silent |= furniture
        if tag in REGIONS:
            self.parents.append(outer.region)
            box.region = len(self.parents) - 1
        if tag == "article":
            self.articles += 1
            box.article = self.articles
        return box

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("td", "th"):
            self.text.append(" ")
        if self.n_open[tag]:
            self._close(tag, within=None if tag in BLOCKS or tag in ("td", "th") else BLOCKS)

    def _close(self, tag: str, within: object) -> None:
        """Close the innermost such element and all in it, unless an element of ``within`` lies between."""
        for i in range(len(self.boxes) - 1, 0, -1):
            if self.boxes[i].tag == tag:
                for box in self.boxes[i:]:
                    self.n_open[box.tag] -= 1
                del self.boxes[i:]
                return
            if within and self.boxes[i].tag in within:
                return

    def handle_data(self, data: str) -> None:
        if not self.boxes[-1].silent:
            self.text.append(data)

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed; the standard parser counts them after each event."""
        return j

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Like browsers, take a comment without an end up to the end of the page."""
        end = self.rawdata.find("-->", i + 2)
        return len(self.rawdata) if end < 0 else end + 3

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """``<![...>`` is a comment in HTML; the standard parser raises on unknown kinds."""
        end = self.rawdata.find(">", i + 3)
        return len(self.rawdata) if end < 0 else end + 1


def _smoothed(ratios: np.ndarray) -> np.ndarray:
    reach = int(3 * SMOOTHING)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    padded = np.pad(ratios, reach, mode="edge")
    return np.convolve(padded, weights / weights.sum(), mode="valid")


def _threshold(values: np.ndarray) -> float:
    """Halfway between the means of the two clusters that it separates."""
    at = float(values.mean())
    for _ in range(50):
        above = values >= at
        if above.all():
            break
        moved = float(values[above].mean() + values[~above].mean()) / 2
        if abs(moved - at) < 1e-9:
            break
        at = moved
    return at


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line; empty where there is none."""
    if not html:
        return ""
    # A page that was cut off inside a tag ends before it.
    cut = _OPEN_TAG.search(html, html.rfind(">") + 1)
    page = _Page()
    page.feed(html[: cut.start()] if cut else html)
    page.close()
    page.end_line()
    lines = page.lines
    candidates = [i for i, line in enumerate(lines) if not line.box.furniture]
    # A page may mark its articles, or at least its main part.
    for marked in (lambda box: box.article > 0, lambda box: box.main):
        inside = [i for i in candidates if marked(lines[i].box)]
        if inside:
            candidates = inside
            break
    if not candidates:
        return ""
    ratios = _smoothed(np.array([len(line.text) / line.tags for line in lines]))
    least = min(_threshold(ratios), max(ratios[i] for i in candidates))
    content = [False] * len(page.parents)
    articles = set()
    for i in candidates:
        if ratios[i] >= least:
            content[lines[i].box.region] = True
            articles.add(lines[i].box.article)
    for region in range(1, len(content)):  # a region lies in one with a lower number
        content[region] |= content[page.parents[region]]
    kept = [
        i for i in candidates
        if content[lines[i].box.region] or (lines[i].box.article and lines[i].box.article in articles)
    ]
    if not any(lines[i].box.tag == "h1" for i in kept):  # the headline may stand before the region
        kept = [i for i in range(kept[0]) if lines[i].box.tag == "h1" and not lines[i].box.furniture][-1:] + kept
    return "\n\n".join(lines[i].text for i in kept)


def extract_main_text(html: Column) -> Column:
    """The main text of each page, from its whole markup.  A null page counts as empty and has none."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(html)
