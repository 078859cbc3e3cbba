"""Tokenize a web page into tags and text runs, each labelled with the feature used to score it.

A feature consists of a *zone* and a *kind*. The zone is the page region inferred from the markup:

- ``article``: inside the element marked as the article; ``outside``: elsewhere on such a page;
- ``dense``: on a page with no marked article, inside the headline's container or, failing that, the container with the
  most direct text and its similar siblings; ``open``: elsewhere on such a page;
- ``furniture``: boilerplate, meaning a menu, header, footer, sidebar, notice, advert, form or comment identified by
  tag, role, class or id, or a comment thread below a text; ``insert``: boilerplate within ``article`` or ``dense``.

The kind of a tag is its group. The kind of a text run is the group of its block, or ``link`` for links outside prose.
Malformed markup is parsed leniently, in a single pass and without recursion.
"""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape
from itertools import takewhile
from operator import attrgetter
from typing import NamedTuple

BOILERPLATE_ZONES = ("furniture", "insert")

# HTML tags grouped by their role in a page. Unlisted tags are treated as containers.
_TAGS_BY_GROUP = {
    "inline": "abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr",
    "link": "a",
    "media": "img picture source",
    "control": "audio button canvas embed iframe input label noscript object select svg template video",
    "paragraph": "blockquote br figcaption figure p pre",
    "heading": "h1 h2 h3 h4 h5 h6",
    "list": "dd dl dt li ol ul",
    "table": "caption col colgroup table tbody td tfoot th thead tr",
}
_GROUP_BY_TAG = {
    name: group for group, names in _TAGS_BY_GROUP.items() for name in names.split()
}
_PROSE_GROUPS = {"paragraph", "heading"}
_INLINE_GROUPS = {"inline", "link", "media", "control"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.I)
    for name in ("script", "style", "textarea", "title")
}
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "body": {"head"}}

# Tags, and keywords in roles, classes and ids, that commonly identify boilerplate or the article.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle adslot advert advertisement advertising adverts alert alertdialog aside banner breadcrumb "
    "breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie cookies copyright crumbs "
    "dialog disclaimer discussion disqus foot footer gdpr login masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination paywall popup promo rail recommended related replies reply respond search "
    "share sharing side sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
_HEADER_WORDS = {"head", "header"}
_ARTICLE_WORDS = {"article", "articlebody", "entry", "post", "story"}
_CONTENT_WORDS = {"content", "main"}
_STATE_WORDS = {"category", "has", "is", "no", "tag", "with", "without"}

# Word count multiplier for text under the headline when ranking article candidates.
_HEADLINE_WEIGHT = 4
# Maximum words in an author/date label or thread title, and minimum words in the text preceding a thread.
_MAX_LABEL_WORDS = 8
_MIN_TEXT_WORDS = 25
# Containers with a higher fraction of link words are not treated as prose.
_LINK_DENSITY_THRESHOLD = 0.2

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Token(NamedTuple):
    """A tag or text run. ``text`` is None for tags. Tokens with the same ``line`` belong to one text block."""

    zone: str
    kind: str
    text: str | None
    words: int
    line: int


@dataclass(eq=False)
class _Element:
    """A parsed HTML element. The ``words`` count excludes links, and ``prose`` also excludes boilerplate.

    ``own_words`` excludes words in nested containers. Containers with the same ``shape`` are considered similar.
    ``parts`` lists the children that contain words, in reverse document order.
    """

    name: str
    group: str
    parent: "_Element | None"
    mark: str | None = None
    block: "_Element | None" = None
    is_linked: bool = False
    is_in_article: bool = False
    is_thread: bool = False
    shape: tuple = (0,)
    parts: list["_Element"] = field(default_factory=list)
    link_words: int = 0
    words: int = 0
    own_words: int = 0
    prose: int = 0
    has_headline: bool = False
    has_main: bool = False
    zone: str = "open"


def _extract_attribute_words(attributes: dict[str, str]) -> set[str]:
    """Return the words in class, id, role and itemprop values, skipping state modifiers such as ``has-sidebar``."""
    words = set()
    for label in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split():
        parts = [part.lower() for part in _NAME_WORD_PATTERN.findall(label)]
        if _STATE_WORDS.isdisjoint(parts[:-1]):
            words.update(parts)
    return words


def _classify_element(name: str, group: str, attributes: dict[str, str]) -> str | None:
    """Classify an element by its markup as ``furniture`` (boilerplate), ``header``, ``article``, ``content`` or None."""
    if name in ("html", "body"):
        return None
    words = (
        _extract_attribute_words(attributes)
        if attributes and group not in (*_INLINE_GROUPS, "heading")
        else set()
    )
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    if (
        is_hidden
        or name in _BOILERPLATE_TAGS
        or group == "control"
        or words & _BOILERPLATE_WORDS
    ):
        return "furniture"
    if group not in ("container", "table"):
        return None
    if name == "header" or (words & _HEADER_WORDS and group == "container"):
        return "header"
    if name == "article" or words & _ARTICLE_WORDS:
        return "article"
    return "content" if name == "main" or words & _CONTENT_WORDS else None


def _create_child(
    parent: _Element, name: str, group: str, attribute_text: str
) -> _Element:
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    element = _Element(name, group, parent, _classify_element(name, group, attributes))
    element.block = (
        parent.block if group in _INLINE_GROUPS and group != "control" else element
    )
    element.is_linked = parent.is_linked or (name == "a" and "href" in attributes)
    element.is_in_article = parent.is_in_article or parent.mark == "article"
    element.shape = (
        parent.shape[0] + 1,
        name,
        attributes.get("class"),
        attributes.get("id"),
    )
    return element


def _parse_html(
    html: str,
) -> tuple[list[_Element], list[tuple[_Element, str | None, int]]]:
    """Parse a page into elements (parents first) and (element, text, word count) events. Text is None for tags."""
    root = current = _Element("", "container", None)
    root.block = root
    elements = [root]
    events = []
    open_tag_counts = Counter()
    pos = 0

    def close_element(name: str) -> _Element:
        element = current
        while True:
            events.append((element, None, 0))
            open_tag_counts[element.name] -= 1
            if element.name == name:
                return element.parent
            element = element.parent

    while pos < len(html):
        tag = _MARKUP_PATTERN.search(html, pos)
        if text := unescape(html[pos : tag.start() if tag else None]):
            # Count one word per ten characters for languages written without spaces.
            word_count = max(len(text.split()), len(text.strip()) // 10)
            events.append((current, text, word_count))
            if current.is_linked:
                current.link_words += word_count
            else:
                current.words += word_count
        if not tag:
            break
        pos, name = tag.end(), (tag[2] or "").lower()
        if tag[1]:
            current = close_element(name) if open_tag_counts[name] else current
        elif name in _RAW_TEXT_END_PATTERNS:
            pos = (
                pos
                if tag[3].endswith("/")
                else _RAW_TEXT_END_PATTERNS[name].search(html, pos).end()
            )
        elif name:
            group = _GROUP_BY_TAG.get(name, "container")
            if name == "a" and current.is_linked:
                current = close_element("a")
            while (
                group not in _INLINE_GROUPS
                and name != "br"
                and current.block.name in ("p", *_IMPLIED_END_TAGS.get(name, ()))
            ):
                current = close_element(current.block.name)
            element = _create_child(current, name, group, tag[3])
            elements.append(element)
            events.append((element, None, 0))
            if (
                name not in _VOID_TAGS
                and not tag[3].endswith(('"/', "'/", " /"))
                and tag[3] != "/"
            ):
                open_tag_counts[name] += 1
                current = element
    return elements, events


def _is_user_comment(element: _Element) -> bool:
    """Return whether a container has a short non-heading label, such as an author name, followed by another block.

    Inside a marked article this pattern is more likely an interview or glossary, so only a nested ``article`` counts.
    """
    if element.is_in_article:
        return element.name == "article" and not element.has_headline
    if element.group != "container" or len(element.parts) < 2 or element.has_headline:
        return False
    *body_parts, label = element.parts
    if label.words + label.link_words > _MAX_LABEL_WORDS or any(
        node.group == "heading" for node in (label, *label.parts)
    ):
        return False
    return any(
        part.prose and part.group in ("paragraph", "container") for part in body_parts
    )


def _detect_comment_threads(element: _Element) -> None:
    """Detect threads (multiple comments and an optional title), and mark those that end a text as boilerplate."""
    trailing_words = 0
    for child in takewhile(
        lambda child: child.group != "paragraph" or child.prose <= _MAX_LABEL_WORDS,
        element.parts,
    ):
        if (
            child.is_thread
            and child.mark != "furniture"
            and element.prose - child.prose - trailing_words >= _MIN_TEXT_WORDS
        ):
            child.mark = "furniture"
            element.prose -= child.prose
        trailing_words += 0 if child.mark == "furniture" else child.prose
    comments = [
        child
        for child in element.parts
        if child.mark != "furniture" and (child.is_thread or _is_user_comment(child))
    ]
    if len(comments) > 1 or (comments and comments[0].is_thread):
        title_words = element.prose - sum(comment.prose for comment in comments)
        element.is_thread = title_words <= _MAX_LABEL_WORDS and not (
            element.has_headline or element.has_main
        )


def _aggregate_counts(elements: list[_Element]) -> None:
    """Aggregate word counts bottom-up, finalizing the boilerplate marks in the same pass."""
    page_words = sum(element.words for element in elements)
    for element in elements:
        element.own_words = element.prose = element.words
        element.has_headline, element.has_main = (
            element.name == "h1",
            element.name == "main",
        )
    for element in reversed(elements[1:]):
        # A form wrapping the whole page, or a wrapper named after the sidebar it contains, is not boilerplate.
        is_wrapper = element.has_main or element.words > page_words * (
            0.5 if element.has_headline else 0.999
        )
        if (
            element.mark in ("furniture", "header")
            and is_wrapper
            and element.name not in ("nav", "footer", "aside")
        ):
            element.mark = None
        if element.parts and _is_container(element):
            _detect_comment_threads(element)
        parent = element.parent
        if element.words or element.link_words:
            parent.parts.append(element)
        parent.link_words += element.link_words
        parent.words += element.words
        parent.has_headline |= element.has_headline
        parent.has_main |= element.has_main
        if element.mark != "furniture":
            parent.prose += element.prose
            parent.own_words += 0 if _is_container(element) else element.own_words
    _detect_comment_threads(elements[0])


def _is_container(element: _Element) -> bool:
    return element.group == "container" or element.name == "td"


def _get_subtree(root: _Element, candidates: list[_Element]) -> list[_Element]:
    """Return ``root`` and its descendants among ``candidates``, parents first."""
    subtree = {root: None}
    for element in candidates:
        if element.parent in subtree:
            subtree[element] = None
    return list(subtree)


def _expand_to_headline(body: _Element, candidates: list[_Element]) -> _Element:
    """Return the parent of ``body`` if it adds only a headline and lead text, otherwise ``body``."""
    parent = body.parent
    if not parent or body.has_headline:
        return body
    titles = [
        node for node in candidates if node.parent is parent and node.has_headline
    ]
    lead_words = sum(title.own_words for title in titles if _is_container(title))
    return (
        parent
        if titles and parent.prose == parent.own_words + lead_words + body.prose
        else body
    )


def _find_headline_container(candidates: list[_Element]) -> _Element | None:
    """Return the innermost container with both a headline and body text, unless another has far more text.

    The first of ``candidates`` is the root of the others. Containers holding all of its words are skipped as wrappers.
    """
    root = candidates[0]
    headline_containers = []
    visited = set()
    for headline in (element for element in candidates if element.name == "h1"):
        element = headline
        while element not in visited and element.words < root.words:
            visited.add(element)
            if _is_container(element) and element.prose > headline.prose:
                headline_containers.append(element)
                break
            element = element.parent
    if not headline_containers:
        return None
    best = max(headline_containers, key=attrgetter("prose"))
    densest = _find_densest_container(candidates)
    is_lead = (
        densest.own_words > 2 * best.prose
        and _expand_to_headline(densest, candidates) is best.parent
    )
    return (
        None if is_lead or densest.own_words > _HEADLINE_WEIGHT * best.prose else best
    )


def _find_densest_container(candidates: list[_Element]) -> _Element:
    """Return the container with the highest ``own_words``, giving extra weight to the parent of a headline."""
    headline_parents = {
        element.parent for element in candidates if element.name == "h1"
    }
    containers = filter(_is_container, candidates)
    return max(
        containers,
        key=lambda element: element.own_words
        * (_HEADLINE_WEIGHT if element in headline_parents else 1),
    )


def _has_sibling_text(container: _Element, candidates: list[_Element]) -> bool:
    """Return whether the parent or a sibling of ``container`` directly holds text. User comments are nested deeper."""
    text_parents = {
        node.parent
        for node in candidates
        if node.group in ("paragraph", "list", "table") and node.prose
    }
    return any(
        container.parent in (text_parent, text_parent.parent)
        for text_parent in text_parents - {container}
    )


def _find_marked_article(
    candidates: list[_Element], page_prose: int
) -> _Element | None:
    """Return the element most clearly marked as the article, among those with a large enough share of the prose.

    An element marked only as main content may also contain comments, so it is narrowed to the headline's container.
    """
    eligible = [
        element
        for element in candidates
        if element.mark
        and element.prose > page_prose * (0.1 if element.has_headline else 0.5)
    ]
    if not eligible:
        return None
    best = max(
        eligible,
        key=lambda node: (node.name == "article", node.mark == "article", node.prose),
    )
    headline_container = best.mark == "content" and _find_headline_container(
        _get_subtree(best, candidates)
    )
    if headline_container and not _has_sibling_text(headline_container, candidates):
        return headline_container
    return best if best.name == "article" else _expand_to_headline(best, candidates)


def _find_dense_containers(candidates: list[_Element]) -> set[_Element]:
    """Return the headline's container, falling back to the densest one with its headline and same-shape siblings.

    If these cover all of their parent's prose apart from its own headings and lists, return the parent instead.
    """
    if headline_container := _find_headline_container(candidates):
        return {headline_container}
    densest = _find_densest_container(candidates)
    parent = densest.parent
    content_root = _expand_to_headline(densest, candidates)
    if not parent or densest.has_headline or densest.name == "td":
        return {content_root}
    siblings = (
        node
        for node in candidates
        if (node.parent, node.shape) == (parent, densest.shape)
    )
    similar = {
        densest,
        *(
            node
            for node in siblings
            if node.link_words
            <= _LINK_DENSITY_THRESHOLD * (node.words + node.link_words)
        ),
    }
    covers_parent = len(similar) > 1 and parent.prose == parent.own_words + sum(
        node.prose for node in similar
    )
    return (
        {parent}
        if covers_parent and parent.words < candidates[0].words
        else {content_root, *similar}
    )


def _assign_zones(
    elements: list[_Element],
    content_roots: Collection[_Element],
    content_zone: str,
    default_zone: str,
) -> None:
    for element in elements:
        element.zone = (
            content_zone
            if element in content_roots
            else element.parent.zone if element.parent else default_zone
        )
        if element.zone == content_zone and element.mark == "furniture":
            element.zone = "insert"
        elif element.zone == default_zone and element.mark in ("furniture", "header"):
            element.zone = "furniture"


def tokenize(html: str, trust_article: bool = True) -> list[Token]:
    """Return the tag and text tokens of a page in document order.

    Scripts, styles and HTML comments are skipped, and only the outermost tags of boilerplate are emitted.
    If ``trust_article`` is False, the page is treated as if no element were marked as the article.
    """
    elements, events = _parse_html(html)
    _aggregate_counts(elements)
    _assign_zones(elements, (), "dense", "open")
    candidates = [element for element in elements if element.zone == "open"]
    if trust_article and (
        article := _find_marked_article(candidates, elements[0].prose)
    ):
        _assign_zones(elements, {article}, "article", "outside")
    else:
        _assign_zones(elements, _find_dense_containers(candidates), "dense", "open")

    tokens, line = [], 0
    for element, text, word_count in events:
        if text is not None:
            is_link = element.is_linked and element.block.group not in _PROSE_GROUPS
            tokens.append(
                Token(
                    element.zone,
                    "link" if is_link else element.block.group,
                    text,
                    word_count,
                    line,
                )
            )
        elif element.parent.zone not in BOILERPLATE_ZONES:
            line += element.group not in _INLINE_GROUPS
            zone = (
                element.zone
                if element.zone in BOILERPLATE_ZONES
                else element.parent.zone
            )
            tokens.append(
                Token(
                    zone,
                    "container" if _is_container(element) else element.group,
                    None,
                    0,
                    line,
                )
            )
    return tokens
