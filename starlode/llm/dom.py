"""Parse a web page into a tree of layout elements (branches) and the text blocks they contain.

Only elements that affect page layout become branches. Inline tags are dropped, and plain
paragraphs, headings and list items become text blocks of the enclosing branch. Unclosed tags are
closed implicitly, as in a browser.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML elements grouped by their effect on text flow. All other elements are treated as inline.
_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote address caption figcaption summary".split()
)
_LAYOUT_TAGS = frozenset(
    "article main section div center figure details hgroup ul ol dl table tr td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside dialog form fieldset button select template svg".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PAGE_TAGS = frozenset(["html", "head", "body"])

# Maps a start tag to the open elements it implicitly closes. Any block element also closes a <p>.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or ARIA role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    nav navbar navigation newsletter notice pagination popup promo related share sidebar social
    sponsor sponsored subscribe toolbar""".split()
)
# The subset that marks containers of articles other than the page's main content.
_ASIDE_WORDS = frozenset("comment comments promo related sponsor sponsored".split())
# Generic words ignored when classifying a name: "ad-slot" is an ad, but "social-impact" is a topic.
_FILLER_WORDS = frozenset(
    """area articles bar block body bottom box buttons container content global icons inner item
    items left link links list main media page panel posts primary reader right secondary section
    site slot stories text thread top unit user widget wrap wrapper""".split()
)
# Prefixes of modifier names such as "has-sidebar" or "tag-social", which do not identify a role.
_QUALIFIERS = frozenset(["has", "with", "without", "no", "tag", "category"])

# Importance multipliers for explicit boilerplate markup and for a weak hint of it, respectively.
FURNITURE_PRIOR, HINT_PRIOR = 0.02, 0.7


class MarkupHints(NamedTuple):
    """Hints derived from an element's tag and attributes.

    If ``is_aside`` is set, articles nested inside the element are down-weighted too.
    """

    prior: float = 1.0
    is_article: bool = False
    is_aside: bool = False


_NO_HINTS = MarkupHints()


@dataclass(eq=False, slots=True)
class Branch:
    """A layout element. The same template position has the same ``path`` across a site's pages.

    ``style`` is the sequence of child labels, with consecutive duplicates collapsed.
    ``n_linked`` is the number of words in its text that are inside links.
    """

    path: int
    parent: "Branch | None" = None
    tag: str = ""
    declared: MarkupHints = MarkupHints()
    n_linked: int = 0
    style: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    n_children: dict[str, int] = field(default_factory=dict)


class Page:
    """A parsed HTML page.

    ``branches`` lists parents before their children. ``blocks`` holds ``(branch, text)`` pairs in
    document order.
    """

    def __init__(self, source: str):
        self.branches = [Branch(0)]
        self.blocks: list[tuple[Branch, str]] = []
        self._open = [("", self.branches[0])]
        self._n_open: Counter[str] = Counter()
        self._pending: list[str] = []
        self._in_link = False

        parts = _MARKUP_PATTERN.split(source)
        for text, closing_slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._pending.append(_unescape_html(text))
                if self._in_link:
                    self._open[-1][1].n_linked += len(text.split())
            if tag in ("a", "A"):
                self._in_link = not closing_slash and "href" in attributes.lower()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._pending.append(_unescape_html(parts[-1]))
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _PAGE_TAGS:
            if tag in ("br", "hr"):
                self._pending.append(" ")
            return
        label, hints = _describe_element(tag, attributes)
        is_block = tag in _TEXT_TAGS or tag in _LAYOUT_TAGS
        if not is_block and (attributes.endswith("/") or hints == _NO_HINTS):
            return
        self._end_block()
        while (open_tag := self._open[-1][0]) in _IMPLICIT_CLOSE_RULES.get(tag, ()) or (
            is_block and open_tag == "p"
        ):
            self._pop()
        branch = parent = self._open[-1][1]
        if parent.style[-1:] != [label]:
            parent.style.append(label)
        if label not in _TEXT_TAGS or hints != _NO_HINTS:
            parent.n_children[label] = ordinal = parent.n_children.get(label, 0) + 1
            path = fingerprint(f"{parent.path} {ordinal} {label}")
            branch = Branch(path, parent, tag, hints)
            self.branches.append(branch)
        self._open.append((tag, branch))
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._n_open.get(tag):
            self._end_block()
            self._in_link = False
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._pending.append(" ")

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if not self._pending:
            return
        # Split as bytes so that only ASCII whitespace is collapsed, as in HTML.
        if text := b" ".join("".join(self._pending).encode().split()).decode():
            branch = self._open[-1][1]
            branch.texts.append(text)
            self.blocks.append((branch, text))
        self._pending.clear()


def _unescape_html(text: str) -> str:
    """Decode HTML character references, tolerating numeric references of any length."""
    try:
        return html.unescape(text)
    except ValueError:
        return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def fingerprint(text: str | bytes) -> int:
    """Return a 63-bit hash, which fits in Spark's signed long type."""
    return xxh3_64_intdigest(text.encode() if isinstance(text, str) else text) >> 1


@lru_cache(maxsize=4096)
def _describe_element(tag: str, attributes: str) -> tuple[str, MarkupHints]:
    """Return an element's label and markup hints."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    tokenized_names = (
        [w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)] for name in names
    )
    semantic_names = [
        words for words in tokenized_names if words and words[0] not in _QUALIFIERS
    ]
    keyword_matches = [
        set(words) - _FILLER_WORDS
        for words in semantic_names
        if _BOILERPLATE_WORDS & set(words)
    ]
    exact_matches = [words for words in keyword_matches if words <= _BOILERPLATE_WORDS]

    is_article = bool({tag, attrs.get("role")} & {"article", "main"})
    if "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style", "")):
        hints = MarkupHints(0.0, is_aside=True)
    elif tag in _BOILERPLATE_TAGS:
        # Some frameworks wrap the whole page, including the article, in a single form.
        hints = MarkupHints(FURNITURE_PRIOR, is_article, is_aside=tag != "form")
    elif exact_matches:
        hints = MarkupHints(
            FURNITURE_PRIOR,
            is_article,
            any(_ASIDE_WORDS & words for words in exact_matches),
        )
    else:
        hints = MarkupHints(HINT_PRIOR if keyword_matches else 1.0, is_article)
    return " ".join([tag, *map("-".join, semantic_names)]), hints
