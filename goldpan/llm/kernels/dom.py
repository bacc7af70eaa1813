"""A lenient HTML parser that builds a tree of block elements, and simple tree matching (Yang, 1991) over such trees."""

import re
from collections import defaultdict
from collections.abc import Container, Iterator
from functools import lru_cache
from html import unescape

_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|iframe|noscript)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE_RE = re.compile("class|hidden|id|role|style", re.IGNORECASE)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML element categories.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby "
    "s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_TEXT_BLOCK_TAGS = frozenset("#text blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark non-article content: user comments, strong boilerplate indicators, and
# ambiguous words that may also name a topic. The last set only describes a container's type or position.
COMMENT_WORDS = frozenset("comment comments replies reply".split())
_STRONG_BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads adsense advert adverts advertisement breadcrumb breadcrumbs contentinfo footer masthead nav navbar pager "
    "pagination popup sidebar toolbar topbar widget".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    "advertising banner complementary consent cookie cookies dialog menu modal navigation newsletter notice promo "
    "related share sharing social sponsor sponsored subscribe".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content entry form icons inline inner "
    "item items left link links list main outer page panel post posts right section signup site slot stories text "
    "thread tools top unit wrap wrapper".split()
)


class Node:
    """A block element, or a text node between blocks. A node has either ``text`` or ``children``.

    ``size`` is the number of characters in the subtree, and ``linked`` is how many of them are link text. ``hint`` is
    inferred from the markup: ``remarks`` (user comments), ``suspect`` (likely boilerplate) or ``doubtful`` (possible
    boilerplate). ``is_apart`` flags a ``doubtful`` container that is outside any article and has no text block sibling.
    """

    def __init__(
        self, tag: str, label: str, hint: str = "", text: str = "", linked: int = 0
    ):
        self.tag = tag
        self.label = label
        self.hint = hint
        self.text = text
        self.size = len(text)
        self.linked = min(linked, len(text))
        self.children: list[Node] = []
        self.is_apart = False

    def walk(self, exclude: Container["Node"] = ()) -> Iterator["Node"]:
        """Yield this node and its descendants in document order, skipping the subtrees in ``exclude``."""
        stack = [self]
        while stack:
            if (node := stack.pop()) not in exclude:
                yield node
                stack.extend(reversed(node.children))


def parse_html(html: str) -> Node:
    """Parse a page into a tree of non-empty blocks of any depth, dropping hidden elements and tags such as ``nav``."""
    stack, text_buffer, link_chars, in_link = [Node("", "")], [], 0, False
    elements, open_tags = [(stack[0], False)], defaultdict(int)

    def flush_text() -> None:
        nonlocal link_chars
        text = "".join(text_buffer).strip()
        # Normalize whitespace only when needed: splitting is slow, and most text has only single spaces.
        if text := (
            " ".join(text.split()) if "  " in text or not text.isprintable() else text
        ):
            stack[-1].children.append(
                Node("#text", "#text", text=text, linked=link_chars)
            )
        text_buffer.clear()
        link_chars = 0

    parts = iter([*_MARKUP_RE.split(html), None, None, None, None])
    for text, _, is_end_tag, tag, attributes in zip(*[parts] * 5):
        if text:
            text_buffer.append(unescape(text))
            link_chars += len(text_buffer[-1]) * in_link
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            text_buffer.append(" ")
            continue
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        in_article = bool(open_tags["article"] or open_tags["main"])
        hint_attrs = (
            attributes
            if attributes
            and tag not in _VOID_TAGS
            and _RELEVANT_ATTRIBUTE_RE.search(attributes)
            else ""
        )
        label, hint = (
            (tag, "") if is_end_tag else _classify_element(tag, hint_attrs, in_article)
        )
        if tag in _INLINE_TAGS and (
            tag in _VOID_TAGS or hint in ("", "doubtful") and stack[-1].tag != tag
        ):
            continue
        if text_buffer:
            flush_text()
        if is_end_tag:
            remaining_open, in_link = open_tags[tag] - 1, False
            while open_tags[tag] > remaining_open >= 0:
                open_tags[stack.pop().tag] -= 1
        elif tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            closes_paragraph = tag not in _INLINE_TAGS and hint != "furniture"
            while (
                closes_paragraph
                and stack[-1].tag == "p"
                or stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                open_tags[stack.pop().tag] -= 1
            stack.append(Node(tag, label, hint))
            stack[-2].children.append(stack[-1])
            elements.append((stack[-1], in_article or tag in ("article", "main")))
            open_tags[tag] += 1
    flush_text()
    for element, in_article in reversed(elements):
        _finalize_node(element, in_article)
    return stack[0]


def align_trees(left: Node, right: Node) -> list[tuple[Node, Node]]:
    """Return the best top-down, order-preserving matching of same-label nodes. Pairs with equal text score double."""
    return _match_subtrees(left, right)[1]


def _match_subtrees(left: Node, right: Node) -> tuple[int, list[tuple[Node, Node]]]:
    if not left.children or not right.children:
        return 1 + (left.text == right.text), [(left, right)]
    # Each DP cell holds the best score for two prefixes of the child lists, and its matched pairs as a linked list.
    prev_row = [(0, None)] * (len(right.children) + 1)
    for left_child in left.children:
        row = [prev_row[0]]
        for right_child, diagonal, upper in zip(right.children, prev_row, prev_row[1:]):
            best = upper if upper[0] >= row[-1][0] else row[-1]
            if left_child.label == right_child.label:
                score, pairs = _match_subtrees(left_child, right_child)
                if diagonal[0] + score > best[0]:
                    best = diagonal[0] + score, (pairs, diagonal[1])
            row.append(best)
        prev_row = row
    (score, backpointer), pairs = prev_row[-1], [(left, right)]
    while backpointer:
        child_pairs, backpointer = backpointer
        pairs += child_pairs
    return score + 1, pairs


def name_words(text: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_RE.findall(text)]


@lru_cache(256)
def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, str]:
    """Return an element's tree-matching label and its hint, which may also be ``furniture`` (definite boilerplate)."""
    label, names, is_hidden = tag, [], False
    if attributes:
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(attributes)
        }
        names = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role")
        ).split()
        label = ".".join([tag, *_NAME_WORD_RE.findall(names[0] if names else "")])
        # Ignore classes such as tag-cookies, which describe the article's topic.
        names = [
            name
            for name in names
            if not name.startswith(("tag-", "category-", "has-", "with-", "no-"))
        ]
        names = list(map(name_words, names))
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
    if is_hidden or tag in _BOILERPLATE_TAGS:
        return label, "furniture"
    hints = set(map(_classify_name, names))
    words = set().union(*names)
    is_header = tag == "header" or "header" in words and tag not in _TEXT_BLOCK_TAGS
    if (
        tag == "form"
        or is_header
        and not in_article
        and words.isdisjoint(["article", "entry", "post"])
    ):
        hints.add("suspect")
    return label, next(
        (hint for hint in ("remarks", "suspect", "doubtful") if hint in hints), ""
    )


def _classify_name(name: list[str]) -> str:
    """Return the hint for one class, id or role name.

    The last non-layout word matters most: 'user-comments' names comments, while 'related-work' may be article content.
    """
    keywords = [word for word in name if word not in _LAYOUT_WORDS]
    if _BOILERPLATE_WORDS.isdisjoint(keywords):
        return ""
    if keywords[-1] in COMMENT_WORDS:
        return "remarks"
    return (
        "suspect"
        if keywords[-1] in _STRONG_BOILERPLATE_WORDS
        or _BOILERPLATE_WORDS.issuperset(keywords)
        else "doubtful"
    )


def _finalize_node(node: Node, in_article: bool) -> None:
    """Prune boilerplate and empty children, sum the character counts, and collapse a lone text child into the node."""
    children = node.children = [
        child for child in node.children if child.size and child.hint != "furniture"
    ]
    for child in children:
        node.size += child.size
        node.linked += child.linked
    if len(children) == 1 and children[0].tag == "#text":
        node.text = children.pop().text
    elif not in_article and not any(
        child.tag in _TEXT_BLOCK_TAGS for child in children
    ):
        for child in children:
            child.is_apart = child.hint == "doubtful" and child.tag not in (
                "article",
                "main",
                "section",
            )
