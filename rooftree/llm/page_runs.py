"""Represent a page as a sequence of tags and text blocks, each with a *feature* whose weight can be learned.

A feature is a (unit, zone, kind) tuple. The unit is `tag` or `word`, and the kind is the category of the element
itself or of the enclosing element. The zone is the region of the page:

    article   inside the element that the page explicitly marks as its article
    links     inside an element with high link density
    titled    if no article is marked, inside the element that starts with the headline, or a sibling that continues it
    outside   anywhere else on a page that has an article or titled zone
    cleaned   on a page that has neither, but marks its boilerplate
    plain     on a page with no structural signals

Each boilerplate (`furniture`) subtree is collapsed to a single tag.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from rooftree.llm.markup import (
    CONTAINER_TAGS,
    LIST_TAGS,
    PROSE_TAGS,
    Element,
    Event,
    Page,
)

CLUES = frozenset({"article", "furniture", "headline"})

# Minimum word count for a text block to be classified as long.
LONG_BLOCK_WORDS = 25

# An element is a main-content candidate if it exceeds this fraction of the non-link, non-boilerplate words, or has
# more words or paragraphs than a teaser or byline would.
STORY_SHARE = 0.15
TEASER_WORDS = 100
TEASER_PARAGRAPHS = 3

# Maximum number of words (e.g. a date or author name) between the headline and the start of the content element.
WORDS_BESIDE_HEADLINE = 5


class Run(NamedTuple):
    """A single tag, or a block of `text` containing `count` words."""

    feature: tuple[str, str, str]
    count: int = 1
    text: str = ""


@dataclass(slots=True)
class _Extent:
    """An element's start and end event indices, and the word counts before and inside it, excluding boilerplate."""

    start: int
    words_before: int
    unlinked_before: int
    end: int = 0
    words: int = 0
    unlinked: int = 0
    # Non-link words directly inside the element or its child paragraphs.
    direct: int = 0


def page_runs(page: Page, signals: Collection[str] = CLUES) -> list[Run]:
    """Convert the page to runs in document order, using only the given structural `signals`."""
    boilerplate = page.furniture() if "furniture" in signals else {}
    events = [
        (element, text)
        for element, text in page.events
        if _is_visible(element, text, boilerplate)
    ]
    content_range, content_zone = _find_article(page, events, signals)
    default_zone = "outside" if content_range else "cleaned" if boilerplate else "plain"

    runs, fragments, after_break = [], [], False
    for i, (element, text) in enumerate(events):
        if text is not None:
            fragments.append((element, text))
            after_break = after_break and not text.strip()
        elif element.name == "br" and not after_break:
            fragments.append((element, " "))
            after_break = True
        else:
            if fragments and (element.name == "br" or element.block is element):
                runs += _block_runs(
                    fragments, content_zone if i - 1 in content_range else default_zone
                )
                fragments = []
            zone = _zone_by_link_density(
                content_zone if i in content_range else default_zone,
                element.block.link_words,
                element.block.words,
            )
            runs.append(
                Run(
                    (
                        "tag",
                        zone,
                        (
                            "furniture"
                            if element in boilerplate
                            else _tag_category(element.name)
                        ),
                    )
                )
            )
    return runs


def _is_visible(
    element: Element, text: str | None, boilerplate: dict[Element, Element]
) -> bool:
    return element not in boilerplate or (
        text is None and boilerplate[element] is element
    )


def _find_article(
    page: Page, events: Sequence[Event], signals: Collection[str]
) -> tuple[range, str]:
    """Return the event range and zone of the best marked article, else of the headline's container, else of `main`."""
    extents, heading_words = _measure_extents(events)
    headline = _find_headline(heading_words, page.title)
    headline_extent = extents.get(headline)
    ancestors = list(_ancestors(headline))
    min_words = min(STORY_SHARE * extents[page.root].unlinked, TEASER_WORDS)
    large_elements = (
        element for element, extent in extents.items() if extent.unlinked > min_words
    )
    largest_first = sorted(
        large_elements, key=lambda element: -extents[element].unlinked
    )
    candidates = [*reversed(ancestors), *largest_first] if "article" in signals else []

    def range_with_headline(element: Element) -> range:
        extent = extents[element]
        is_near = (
            headline_extent
            and extent.words_before
            - headline_extent.words_before
            - headline_extent.words
            <= WORDS_BESIDE_HEADLINE
        )
        return range(
            min(extent.start, headline_extent.start if is_near else extent.start) + 1,
            extent.end,
        )

    def has_body(element: Element) -> bool:
        return (
            extents[element].unlinked - headline_extent.unlinked > min_words
            or element.paragraphs > TEASER_PARAGRAPHS
        )

    if article := next(
        (element for element in candidates if element.marked_article), None
    ):
        return range_with_headline(article), "article"
    container = next(filter(has_body, ancestors), None)
    if (
        "headline" in signals
        and container
        and headline_extent.words_before - extents[container].words_before
        <= WORDS_BESIDE_HEADLINE
    ):
        ends = (
            extent.end
            for element, extent in extents.items()
            if _continues_article(container, element, extent)
        )
        return range(headline_extent.start + 1, max(ends)), "titled"
    return (
        next(
            (
                range_with_headline(element)
                for element in candidates
                if element.name == "main"
            ),
            range(0),
        ),
        "article",
    )


def _continues_article(container: Element, element: Element, extent: _Extent) -> bool:
    """Return whether the element is the container, or a sibling made up of body text (unlike comments or sidebars)."""
    if element.parent is not container.parent or 10 * extent.direct < 9 * extent.words:
        return element is container
    is_similar = element.name in PROSE_TAGS or (element.name, element.attributes) == (
        container.name,
        container.attributes,
    )
    is_long = extent.direct >= 2 * LONG_BLOCK_WORDS and element.paragraphs > 1
    return (
        element is container
        or is_long
        or (is_similar and extent.direct >= LONG_BLOCK_WORDS)
    )


def _measure_extents(
    events: Sequence[Event],
) -> tuple[dict[Element, _Extent], dict[Element, list[str]]]:
    """Compute the extent of each element and collect the words of each `h1` and `h2` heading."""
    extents = {}
    heading_words = defaultdict(list)
    total_words = 0
    total_unlinked = 0
    for i, (element, text) in enumerate(events):
        if text is not None:
            words, block = text.split(), element.block
            n_unlinked = 0 if element.in_link else len(words)
            total_words = total_words + len(words)
            total_unlinked = total_unlinked + n_unlinked
            for container in (
                (block, block.parent) if block.name in PROSE_TAGS else (block,)
            ):
                extents[container].direct += n_unlinked
            if block.name in ("h1", "h2"):
                heading_words[block] += words
        elif extent := extents.get(element):
            extent.end, extent.words = i, total_words - extent.words_before
            extent.unlinked = total_unlinked - extent.unlinked_before
        else:
            extents[element] = _Extent(i, total_words, total_unlinked)
    return extents, heading_words


def _ancestors(element: Element | None) -> Iterator[Element]:
    while element and (element := element.parent):
        yield element


def _find_headline(
    heading_words: dict[Element, list[str]], title: str
) -> Element | None:
    """Return the longest heading that is an `h1` or makes up most of the title. The site name is rarely longer."""
    title, texts = " ".join(title.split()), {
        heading: " ".join(words) for heading, words in heading_words.items()
    }
    title_matches = {
        text for text in texts.values() if 2 * len(text) > len(title) and text in title
    }
    candidates = (
        heading
        for heading, text in texts.items()
        if text in title_matches or (text and heading.name == "h1")
    )
    return max(candidates, key=lambda heading: len(texts[heading]), default=None)


def _block_runs(fragments: Sequence[Event], zone: str) -> list[Run]:
    """Build the run for the text between two block-level tags, or return an empty list if it has no words."""
    words = "".join([text for _, text in fragments]).split()
    if not words:
        return []
    dominant_element = max(fragments, key=lambda fragment: len(fragment[1].strip()))[0]
    n_link_words = sum(
        len(text.split()) for element, text in fragments if element.in_link
    )
    kind = f"{'long' if len(words) >= LONG_BLOCK_WORDS else 'short'} {_tag_category(dominant_element.block.name)}"
    return [
        Run(
            ("word", _zone_by_link_density(zone, n_link_words, len(words)), kind),
            len(words),
            " ".join(words),
        )
    ]


def _zone_by_link_density(zone: str, n_link_words: int, n_words: int) -> str:
    return "links" if 2 * n_link_words > n_words and zone != "article" else zone


def _tag_category(name: str) -> str:
    return (
        "prose"
        if name in PROSE_TAGS
        else (
            "list"
            if name in LIST_TAGS
            else "container" if name in CONTAINER_TAGS else "inline"
        )
    )
