"""Parse HTML, including malformed HTML, into a sequence of tag and text events in linear time.

Boilerplate (`furniture` in the API) is anything a page marks as non-content by tag, role, class or id, such as menus,
footers, ads and comments. Scripts and styles are skipped entirely.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML elements by category. All others are treated as inline.
PROSE_TAGS = frozenset(
    "address blockquote caption figcaption h1 h2 h3 h4 h5 h6 p pre summary".split()
)
LIST_TAGS = frozenset("dd dl dt li ol table tbody td tfoot th thead tr ul".split())
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset figure footer form head header hgroup hr html main menu nav "
    "section".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLICITLY_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate or an article.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr "
    "header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply responses search share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar topnav".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(
    r"(?<![\w-])(?:has|with|no|is|show|tag|category)[-_]\S*|[-_](?:with|no)[-_]\S*"
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_BLOCK_TAGS = PROSE_TAGS | LIST_TAGS | CONTAINER_TAGS


@dataclass(slots=True, eq=False)
class Element:
    name: str
    attributes: str = ""
    parent: "Element | None" = None
    block: "Element | None" = None
    marked_furniture: bool = False
    marked_article: bool = False
    in_story: bool = False
    in_link: bool = False
    # Subtree aggregates, complete only once the element is closed.
    words: int = 0
    link_words: int = 0
    paragraphs: int = 0
    has_title: bool = False
    has_article: bool = False


Event = tuple[Element, str | None]


class Page:
    """A parsed page. Unclosed, stray and misnested tags are repaired much as a browser would.

    `events` contains `(element, None)` for each element start and end, and `(parent, text)` for each text node.
    """

    def __init__(self, html: str) -> None:
        self.root = self._current = Element("html")
        self.root.block = self.root
        self.title = ""
        self.elements: list[Element] = []
        self.events: list[Event] = [(self.root, None)]
        self._open: Counter[str] = Counter()

        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            name = (markup["name"] or "").lower()
            if markup["end"]:
                self._end(name)
            elif name in RAW_TEXT_TAGS and not markup["rest"].endswith("/"):
                end_tag = _END_TAG_PATTERNS[name].search(html, position)
                if name == "title" and not self.title:
                    self.title = _decode_entities(html[position : end_tag.start()])
                position = end_tag.end()
            elif name and name not in RAW_TEXT_TAGS:
                self._start(name, markup["rest"])
        self._add_text(html[position:])
        while self._current is not self.root:
            self._close()
        self.events.append((self.root, None))

    def furniture(self) -> dict[Element, Element]:
        """Map each boilerplate element and its descendants to the outermost enclosing boilerplate element."""
        outermost = {}
        for element in self.elements:
            if element.parent in outermost or (
                element.marked_furniture and not self._wraps_the_page(element)
            ):
                outermost[element] = outermost.get(element.parent, element)
        return outermost

    def _wraps_the_page(self, element: Element) -> bool:
        """Return whether `element` wraps the title and several paragraphs or most of the text, so isn't boilerplate."""
        element_words, page_words = (
            node.words - node.link_words for node in (element, self.root)
        )
        has_text = element.paragraphs > 2 or (
            2 * element_words > page_words
            and (element.paragraphs or element.has_article)
        )
        return bool(
            element.has_title
            and has_text
            and (element.name != "header" or element.has_article)
        )

    def _start(self, name: str, attributes: str) -> None:
        while name in _BLOCK_TAGS and self._current.block.name in (
            "p",
            "head",
            *IMPLICITLY_CLOSED_BY.get(name, ()),
        ):
            self._end(self._current.block.name)
        if name == "a" == self._current.name:
            self._close()

        parent = self._current
        element = Element(
            name,
            attributes,
            parent,
            parent.block,
            in_story=parent.in_story,
            in_link=parent.in_link,
        )
        if name in _BLOCK_TAGS:
            element.block = element
        _apply_attribute_hints(element)
        # Treat a nested article as a user comment on the outer article.
        element.marked_furniture |= name == "article" and self._open[name] > 0
        self.elements.append(element)
        self.events.append((element, None))
        if name not in VOID_TAGS and not (
            name in ("svg", "math") and attributes.endswith("/")
        ):
            self._current = element
            self._open[name] += 1

    def _end(self, name: str) -> None:
        if name == "p" and not self._open[name]:
            self._start(name, "")
        target_depth = self._open[name] - 1
        while self._open[name] > target_depth >= 0:
            self._close()

    def _close(self) -> None:
        element = self._current
        self._current = parent = element.parent
        self._open[element.name] -= 1
        self.events.append((element, None))
        parent.words += element.words
        parent.link_words += element.link_words
        parent.has_title |= element.has_title or element.name in ("h1", "main")
        parent.paragraphs += element.paragraphs + (element.name == "p")
        parent.has_article |= element.has_article or (
            element.marked_article and not element.marked_furniture
        )

    def _add_text(self, text: str) -> None:
        if text:
            element = self._current
            n_words = len(text.split())
            element.words += n_words
            element.link_words += n_words * element.in_link
            self.events.append((element, _decode_entities(text)))


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _apply_attribute_hints(element: Element) -> None:
    name = element.name
    attributes = element.attributes
    hints = set()
    hidden = False
    if attributes and name not in ("html", "body"):
        values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        element.in_link |= name == "a" and "href" in values
        element.marked_article = (
            values.get("itemprop") == "articleBody" or values.get("role") == "article"
        )
        hidden = (
            "hidden" in values
            or values.get("aria-hidden") == "true"
            or _INVISIBLE.search(values.get("style", ""))
        )
        # Ignore the id of a heading or paragraph: it is an anchor derived from the text and may contain any word.
        hint_text = " ".join(
            values.get(key, "")
            for key in ("class", "role", "id")[: 2 if name in PROSE_TAGS else 3]
        )
        hints = {
            word.lower() for word in _HINT_WORD.findall(_STATE_CLASS.sub("", hint_text))
        }

    element.marked_article |= name == "article"
    element.in_story |= name in ("article", "main") or not hints.isdisjoint(
        ARTICLE_WORDS
    )
    boilerplate_hints = hints & BOILERPLATE_WORDS if name != "main" else set()
    if name in BOILERPLATE_TAGS:
        boilerplate_hints.add(name)
    # A header inside an article contains its title, so it is not boilerplate.
    element.marked_furniture = bool(
        hidden or boilerplate_hints - ({"header"} if element.in_story else set())
    )
