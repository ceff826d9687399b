"""Parse HTML into a flat list of text blocks, with features that distinguish main content from boilerplate.

Parsing takes a single pass and runs in linear time, even on malformed markup.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "container_share",
    "is_heading",
    "in_furniture",
    "in_article",
    "outside_article",
)

# HTML elements grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "a": {"a"},
}

# Keywords in tags, roles, class names and ids that indicate boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion footer login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
# Matches class names that describe an element's layout or topic rather than its purpose.
_DESCRIPTIVE_NAME = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|and|tag|category)[-_]"
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# References with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{1000,};?")


class ElementContext(NamedTuple):
    """Context that a text run inherits from its enclosing elements.

    ``article_level`` is 2 inside an article element and 1 inside an element whose name suggests main content;
    ``article_start`` is that element's offset. All descendants inherit ``furniture`` (boilerplate), whereas a
    nested article clears ``frame`` (a page header or form), since those can wrap an entire page.
    ``container_start`` is the offset of the innermost element that can contain paragraphs.
    """

    unseen: bool = False
    furniture: bool = False
    frame: bool = False
    article_level: int = 0
    article_start: int = 0
    container_start: int = 0
    heading: bool = False
    link: bool = False


class TextBlock(NamedTuple):
    text: str
    words: int
    link_density: float
    context: ElementContext

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density)

    @property
    def is_furniture(self) -> bool:
        return self.context.furniture or self.context.frame


def extract_blocks(html: str) -> list[TextBlock]:
    """Return visible blocks in document order, with character references decoded and whitespace collapsed."""
    blocks, runs = [], []
    for text, context in _iter_text_runs(
        _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
    ):
        if runs and (text is None or context.furniture != runs[0][1].furniture):
            if words := "".join(run for run, _ in runs).split():
                link_chars = sum(
                    len("".join(run.split()))
                    for run, run_context in runs
                    if run_context.link
                )
                blocks.append(
                    TextBlock(
                        " ".join(words),
                        len(words),
                        link_chars / sum(map(len, words)),
                        runs[0][1],
                    )
                )
            runs = []
        if text and not context.unseen:
            runs.append((unescape(text), context))
    return blocks


def compute_block_features(blocks: list[TextBlock]) -> list[list[float]]:
    """Compute the ``FEATURES`` vector for each block of a page.

    ``container_share`` is the fallback signal when the markup does not identify an article: the non-link word
    count of the block's container divided by the highest such count on the page.
    """
    content_blocks = [block for block in blocks if not block.is_furniture]
    level = _detect_article_level(content_blocks)
    container_words = Counter()
    for block in content_blocks:
        container_words[block.context.container_start] += block.plain_words
    max_container_words = max([1, *container_words.values()])
    text_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    features = []
    for prev_stats, stats, next_stats, block in zip(
        text_stats, text_stats[1:], text_stats[2:], blocks
    ):
        context = block.context
        outside_article = block.context.article_level != level
        region_flags = (
            block.is_furniture,
            level > 0 and not (outside_article or block.is_furniture),
            outside_article,
        )
        container_share = (
            0
            if any(region_flags)
            else container_words[context.container_start] / max_container_words
        )
        features.append(
            list(
                map(
                    float,
                    (
                        *stats,
                        *prev_stats,
                        *next_stats,
                        container_share,
                        context.heading,
                        *region_flags,
                    ),
                )
            )
        )
    return features


def _detect_article_level(content_blocks: list[TextBlock]) -> int:
    """Return the highest article level with more than teasers (short articles that come in groups or start with a link)."""
    for level in (2, 1):
        candidates = [
            block for block in content_blocks if block.context.article_level == level
        ]
        is_single = (
            len({block.context.article_start for block in candidates}) == 1
            and candidates[0].link_density < 1
        )
        if is_single or 5 * sum(block.plain_words for block in candidates) > sum(
            block.plain_words for block in content_blocks
        ):
            return level
    return 0


def _iter_text_runs(html: str) -> Iterator[tuple[str | None, ElementContext]]:
    """Yield the raw text between tags with its context. A text of None marks a block boundary."""
    stack = [("", ElementContext())]
    open_tags = Counter()
    offset = 0

    def close_innermost() -> str:
        tag, _ = stack.pop()
        open_tags[tag] -= 1
        return tag

    for markup in _MARKUP.finditer(html):
        if markup.start() > offset:
            yield html[offset : markup.start()], stack[-1][1]
        offset, tag = markup.end(), (markup["tag"] or "").lower()
        if tag == "br":
            yield " ", stack[-1][1]
        elif (
            tag == "p"
            or tag in _BLOCK_TAGS
            and (open_tags[tag] or not markup["closing"])
        ):
            yield None, stack[-1][1]
        if markup["closing"]:
            while open_tags[tag] and close_innermost() != tag:
                pass
        elif tag:
            while (
                tag in _BLOCK_TAGS
                and open_tags["p"]
                or stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
            ):
                close_innermost()
            if tag not in _VOID_TAGS and not (
                tag != "a" and markup["attributes"].endswith("/")
            ):
                stack.append(
                    (
                        tag,
                        _enter_element(stack[-1][1], tag, markup["attributes"], offset),
                    )
                )
                open_tags[tag] += 1
    yield html[offset:], stack[-1][1]
    yield None, stack[-1][1]


def _enter_element(
    parent: ElementContext, tag: str, attributes: str, offset: int
) -> ElementContext:
    """Derive an element's context from its parent context, tag and attributes."""
    hidden, keywords = _parse_attribute_hints(attributes)
    # Hints on these elements describe the whole page or just a few words, so only ad keywords apply.
    if (
        tag in ("html", "body", "main")
        or tag in _HEADING_TAGS
        or tag not in _BLOCK_TAGS
        and "-" not in tag
    ):
        keywords = keywords & {"ad", "advert", "advertisement"}
    keywords = keywords | {tag}
    level = 2 if tag == "article" else int(not keywords.isdisjoint(_ARTICLE_WORDS))
    opens_frame = (
        tag == "form"
        or "header" in keywords
        and not (level or parent.article_level == 2)
    )
    return ElementContext(
        unseen=parent.unseen or hidden or tag in _SKIPPED_TAGS,
        furniture=parent.furniture or not keywords.isdisjoint(_BOILERPLATE_WORDS),
        frame=opens_frame or parent.frame and level <= parent.article_level,
        article_level=max(parent.article_level, level),
        article_start=offset if level > parent.article_level else parent.article_start,
        container_start=offset if tag in _CONTAINER_TAGS else parent.container_start,
        heading=parent.heading or tag in _HEADING_TAGS,
        link=parent.link or tag == "a" and "href" in attributes.lower(),
    )


@lru_cache(256)
def _parse_attribute_hints(attributes: str) -> tuple[bool, frozenset[str]]:
    """Return whether the element is hidden, and the keywords in its class, id, role and itemprop attributes."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    names = " ".join(
        values.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    semantic_names = " ".join(
        name for name in names if not _DESCRIPTIVE_NAME.search(name)
    )
    return hidden, frozenset(re.findall("[a-z]+", semantic_names))
