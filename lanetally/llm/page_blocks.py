"""Parse an HTML page into text blocks and classify each block from its markup."""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

FURNITURE, DOUBTFUL, UNMARKED, ARTICLE = range(4)

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_BLOCK_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements with an optional end tag, mapped to the start tags that close them implicitly.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= {"td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_ADVERT_WORDS = set("ad ads advert advertisement adverts promo sponsored".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies footer masthead menu
    modal nav navbar navigation newsletter notice pagination popup related replies reply share
    sidebar social sponsor subscribe""".split()
)
# Words that keep a class/id unambiguous: "share-buttons" is boilerplate, "market-share" may not be.
_LAYOUT_WORDS = set(
    """area article articles bar block body bottom box button buttons container content form icons
    inline inner item items left link links list main page panel post posts reader right section
    signup site slot stories thread tools top unit user widget wrap wrapper""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_CONTENT_MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")


class Block(NamedTuple):
    tag: str
    text: str
    role: int


@dataclass(eq=False, slots=True)
class _Element:
    """A DOM element. ``furniture`` flags definite boilerplate, and ``suspect`` boilerplate unless it
    wraps the main content. ``doubtful`` flags content with only an ambiguous class/id keyword.
    """

    tag: str
    parent: "_Element | None" = field(default=None, repr=False)
    furniture: bool = False
    suspect: bool = False
    block: "_Element | None" = field(default=None, repr=False)
    article: "_Element | None" = field(default=None, repr=False)
    in_main: bool = False
    in_link: bool = False
    doubtful: bool = False
    chars: int = 0
    has_headline: bool = False


def extract_page_blocks(html: str) -> list[Block]:
    """Return unescaped, whitespace-normalised blocks in document order. Tolerates malformed HTML.

    A block is ``FURNITURE`` (boilerplate) if it is marked up as a menu, advert, form, comment or
    similar, is outside the main content, or is a list of links. Inside an article, a line of links
    or an ambiguous class/id is inconclusive, so the block is ``DOUBTFUL``. All other blocks are
    ``ARTICLE`` inside an article element and ``UNMARKED`` elsewhere.
    """
    page = _ParsedPage(html)
    page.settle_furniture()
    in_content = page.content_test()

    def classify_block(element: _Element, link_heavy: bool) -> int:
        link_heavy = link_heavy and element.tag != "h1"
        if (
            element.furniture
            or (link_heavy and not element.article)
            or not in_content(element)
        ):
            return FURNITURE
        if link_heavy or element.doubtful:
            return DOUBTFUL
        return ARTICLE if element.article else UNMARKED

    return [
        Block(element.tag, text, classify_block(element, link_heavy))
        for element, text, link_heavy in page.runs
    ]


class _ParsedPage:
    """A page's element tree and its text ``runs``, as ``(element, text, link_heavy)`` tuples."""

    def __init__(self, html: str):
        self._open = root = _Element("")
        root.block = root
        self._elements, self._depths = [root], {}
        self._parts, self._linked_chars = [], 0
        self.runs: list[tuple[_Element, str, bool]] = []

        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos, tag = markup.end(), (markup[2] or "").lower()
            if markup[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            elif tag:
                self._start(tag, markup[3])
        self._add_text(html[pos:])
        self._end_run()

    def settle_furniture(self) -> None:
        """Flag ``suspect`` elements as boilerplate unless they hold the headline and half the text."""
        for element in reversed(self._elements[1:]):
            element.parent.chars += element.chars
            element.parent.has_headline |= element.has_headline
        half_chars = self._elements[0].chars / 2
        for element in self._elements[1:]:
            wraps_content = element.has_headline and element.chars >= half_chars
            element.furniture |= element.parent.furniture or (
                element.suspect and not wraps_content
            )

    def content_test(self):
        """Return a predicate for being in the main content: the articles (preferring those with a
        headline), else the main element, else the headline's nearest ancestor with half the text.
        """
        candidates = [element for element, _, _ in self.runs if not element.furniture]
        if articles := {element.article for element in candidates if element.article}:
            articles = {
                article for article in articles if article.has_headline
            } or articles
            lacks_headline = not any(article.has_headline for article in articles)
            return lambda element: element.article in articles or (
                lacks_headline and element.tag == "h1"
            )
        if any(element.in_main for element in candidates):
            return lambda element: element.in_main

        root = self._elements[0]
        container = next(
            (element.parent for element in candidates if element.tag == "h1"), root
        )
        while container.chars < root.chars / 2:
            container = container.parent
        subtree = {container}
        for element in self._elements:
            if element.parent in subtree:
                subtree.add(element)
        return subtree.__contains__

    def _add_text(self, raw_text: str) -> None:
        if not raw_text:
            return
        element = self._open
        # Drop inline boilerplate, such as a button, without ending the current text run.
        if (
            element is not element.block
            and element.furniture
            and not element.block.furniture
        ):
            return
        self._parts.append(text := unescape(raw_text))
        self._linked_chars += len(text.strip()) if element.in_link else 0

    def _end_run(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._open.block
            self.runs.append((element, text, self._linked_chars >= 0.7 * len(text)))
            element.chars += 0 if element.furniture else len(text)
            element.has_headline |= element.tag == "h1"
        self._parts, self._linked_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_run()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open.block.tag, ()):
                self._end(self._open.block.tag)
        if tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return

        parent = self._open
        flags = _classify_start_tag(tag, attributes)
        in_content = bool(parent.article or parent.in_main)
        is_suspect = "suspect" in flags or (
            not in_content and bool(flags & {"header", "ambiguous"})
        )
        is_boilerplate = (
            parent.furniture
            or "furniture" in flags
            or ("advert" in flags and not is_block)
        )
        self._open = element = _Element(
            tag, parent, is_boilerplate, is_suspect and is_block
        )
        element.doubtful = parent.doubtful or (in_content and "ambiguous" in flags)
        element.block = element if is_block else parent.block
        element.article = parent.article or (element if "article" in flags else None)
        element.in_main = parent.in_main or "main" in flags
        element.has_headline = "main" in flags
        # Count suspect inline elements towards link density rather than dropping words mid-sentence.
        element.in_link = (
            parent.in_link or "link" in flags or (is_suspect and not is_block)
        )
        self._elements.append(element)
        self._depths[tag] = self._depths.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        """Close ``tag`` and its open descendants. An inline end tag never closes a block."""
        if tag in _BLOCK_TAGS:
            self._end_run()
        while self._depths.get(tag):
            element = self._open
            if element is element.block and tag not in _BLOCK_TAGS:
                if tag not in _BOILERPLATE_TAGS:
                    return
                self._end_run()
            self._depths[element.tag] -= 1
            self._open = element.parent
            if element.tag == tag:
                return


@lru_cache(maxsize=1024)
def _classify_start_tag(tag: str, attributes: str) -> frozenset[str]:
    """Return the classification flags implied by a start tag and its attributes."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    names = _CONTENT_MODIFIER_PATTERN.sub(
        "", f"{attrs.get('class', '')} {attrs.get('id', '')}"
    )
    names = [] if tag in ("html", "body") else [*map(_split_identifier, names.split())]
    words = set().union(*names)
    unambiguous_words = set().union(
        *(name for name in names if name <= _BOILERPLATE_WORDS | _LAYOUT_WORDS)
    )
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    is_hidden = is_hidden or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    flags = {
        "furniture": tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or is_hidden,
        "suspect": tag == "form" or unambiguous_words & _BOILERPLATE_WORDS,
        "advert": unambiguous_words & _ADVERT_WORDS,
        "ambiguous": words & _BOILERPLATE_WORDS,
        "header": tag == "header" or "header" in words,
        "article": tag == "article" or role == "article",
        "main": tag == "main" or role == "main",
        "link": tag == "a" and "href" in attrs,
    }
    return frozenset(name for name, applies in flags.items() if applies)


def _split_identifier(name: str) -> set[str]:
    return {
        word.lower() for word in _NAME_WORD_PATTERN.findall(name) if not word.isdigit()
    }
