"""Split an HTML page into text blocks annotated with markup features. Malformed HTML is tolerated."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Page zones, from least to most likely to hold the main text. `FURNITURE` is boilerplate, and `BURIED` is an
# article nested in boilerplate.
FURNITURE, BURIED, PAGE, MAIN, ARTICLE = range(5)

# Element categories, based on the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote"}
ITEM_TAGS = frozenset("caption dd dt figcaption li td th".split())
BLOCK_TAGS = (PROSE_TAGS | ITEM_TAGS).union(
    "address article aside body center details dialog div dl fieldset figure footer form "
    "header hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav noscript object select svg template video".split()
)

# Keywords in class, id and role attributes that commonly indicate boilerplate or main content.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus foot footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share side sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())

# Keywords that describe an element's layout rather than its purpose.
LAYOUT_NAMES = frozenset(
    "area bar block body bottom box container inner item items left links list outer panel right section slot text "
    "top unit wrap wrapper".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|textarea|title|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?][^>]*+>?
      | \Z""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DESCRIPTIVE_NAME_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")


class Block(NamedTuple):
    """The text between two block-level tags.

    Attributes:
        text: The text, with whitespace collapsed.
        link_chars: The number of characters inside links.
        zone: The page zone that contains the block.
        doubted: Whether an enclosing tag or attribute name makes the block suspected, but not definite, boilerplate.
        prose: Whether it is marked up as running text. Within marked content, list items and table cells count too.
        part_chars: The total non-link characters of all blocks that inherit their zone from the same element.
    """

    text: str
    link_chars: int
    zone: int
    doubted: bool
    prose: bool
    part_chars: int = 0


class _Element(NamedTuple):
    tag: str
    zone: int
    doubted: bool
    part: int
    in_link: bool
    block_depth: int


class _OpenElementStack:
    """The stack of open elements. End tags are matched in constant time, regardless of nesting depth."""

    def __init__(self):
        self.stack = [_Element("", PAGE, False, 0, False, 0)]
        self.n_parts = 0
        self.depths: dict[str, list[int]] = defaultdict(list)

    @property
    def block_tag(self) -> str:
        return self.stack[self.stack[-1].block_depth].tag

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and (
            self.block_tag == "p"
            or tag in IMPLICITLY_CLOSED_TAGS
            and self.block_tag == tag
        ):
            self.close(self.block_tag)
        if tag in VOID_TAGS or attributes.endswith("/") and tag != "a":
            return
        parent, depth = self.stack[-1], len(self.stack)
        in_link = parent.in_link or tag == "a" and "href" in attributes
        block_depth = depth if tag in BLOCK_TAGS else parent.block_depth
        zone, is_suspect = _classify_zone(parent, tag, attributes)
        self.n_parts += zone != parent.zone
        part_id = parent.part if zone == parent.zone else self.n_parts
        self.stack.append(
            _Element(tag, zone, is_suspect, part_id, in_link, block_depth)
        )
        self.depths[tag].append(depth)

    def close(self, tag: str) -> None:
        """Close the innermost open `tag` and its descendants. An inline element cannot close a block."""
        depths = self.depths[tag]
        if depths and (
            tag in BLOCK_TAGS
            or tag in BOILERPLATE_TAGS
            or depths[-1] > self.stack[-1].block_depth
        ):
            for _ in range(len(self.stack) - depths[-1]):
                self.depths[self.stack.pop().tag].pop()


def split_blocks(html: str) -> list[Block]:
    """Return the blocks of a page in document order, with character references decoded.

    Scripts, styles, hidden elements and definite boilerplate are skipped.
    """
    blocks = list(_iter_blocks_by_part(html))
    part_chars = Counter()
    for part_id, block in blocks:
        part_chars[part_id] += max(len(block.text) - block.link_chars, 0)
    return [block._replace(part_chars=part_chars[part_id]) for part_id, block in blocks]


def _iter_blocks_by_part(html: str) -> Iterator[tuple[int, Block]]:
    elements = _OpenElementStack()
    fragments: list[str] = []
    link_chars, owner, position = 0, None, 0
    for markup in _MARKUP_PATTERN.finditer(html):
        current = elements.stack[-1]
        if markup.start() > position and current.zone != FURNITURE:
            fragments.append(unescape(html[position : markup.start()]))
            link_chars += len(fragments[-1].strip()) if current.in_link else 0
            if owner is None or (current.zone, owner.doubted) > (
                owner.zone,
                current.doubted,
            ):
                owner = current
        position = markup.end()
        _, closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if fragments and (tag in BLOCK_TAGS or position == len(html)):
            if text := " ".join("".join(fragments).split()):
                is_prose = (
                    elements.block_tag in PROSE_TAGS
                    or elements.block_tag in ITEM_TAGS
                    and owner.zone != PAGE
                )
                yield owner.part, Block(
                    text, link_chars, owner.zone, owner.doubted, is_prose
                )
            fragments, link_chars, owner = [], 0, None
        if tag == "br":
            fragments.append(" ")
        elif closing:
            elements.close(tag)
        elif tag:
            elements.open(tag, attributes.lower())


def _classify_zone(parent: _Element, tag: str, attributes: str) -> tuple[int, bool]:
    """Return the zone of an element's content and whether it is suspected boilerplate."""
    is_hidden, categories = (
        _parse_attributes(attributes) if attributes else (False, frozenset())
    )
    if tag in ("html", "body"):
        return parent.zone, parent.doubted
    if is_hidden:
        return FURNITURE, False
    if tag == "main":
        return max(parent.zone, MAIN), False
    # An article's own header holds its headline and lead paragraph, and some sites wrap the whole page in a form.
    if (
        "header" in {tag, *categories}
        and parent.zone >= MAIN
        or tag == "form"
        and parent.zone == PAGE
    ):
        return parent.zone, True
    if (
        tag in BOILERPLATE_TAGS
        or categories & {"furniture", "header"}
        and "content" not in categories
    ):
        return FURNITURE, False
    if tag == "article":
        return ARTICLE if parent.zone >= PAGE else BURIED, False
    if parent.zone == PAGE and tag in BLOCK_TAGS and "content" in categories:
        return MAIN, False
    return parent.zone, parent.doubted or "doubt" in categories


def _parse_attributes(attributes: str) -> tuple[bool, frozenset[str | None]]:
    """Return whether an element is hidden, and the categories of its class, id, role and itemprop names."""
    values = dict(_ATTRIBUTE_PATTERN.findall(attributes))
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return is_hidden, frozenset(
        map(_classify_name, _DESCRIPTIVE_NAME_PATTERN.sub("", names).split())
    )


def _classify_name(name: str) -> str | None:
    """Classify a compound name by its last word: `site-footer` is boilerplate, but `side-effects` is only suspect."""
    words = re.findall("[a-z]+", name)
    semantic_words = [word for word in words if word not in LAYOUT_NAMES]
    has_content = not CONTENT_NAMES.isdisjoint(words)
    if BOILERPLATE_NAMES.isdisjoint(words):
        return "content" if has_content else None
    if semantic_words[-1] == "header":
        return "header"
    return (
        "furniture"
        if (words if has_content else semantic_words)[-1] in BOILERPLATE_NAMES
        else "doubt"
    )
