"""Tokenize HTML, including malformed markup, into a well-nested stream of block tags and text."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# A token is either one of these two markers or the label of an opening element.
TEXT, CLOSE = "#text", "/"
# Label prefix for elements whose markup identifies them as boilerplate rather than article content.
BOILERPLATE_PREFIX = "!"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address".split()
)

_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select".split()
)
_LAYOUT_TAGS = frozenset(
    "div main article section table tr td th center details summary fieldset hgroup".split()
)
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS - {"button", "select"}
_BREAK_TAGS = frozenset("br hr html head body thead tbody tfoot legend".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}

# Words in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset("""
    ad ads adv advert adverts advertisement advertising banner promo sponsor sponsored
    breadcrumb breadcrumbs menu nav navbar navigation pager pagination search toolbar
    header masthead footer contentinfo copyright sidebar aside complementary widget related
    alert consent cookie cookies dialog modal newsletter notice popup share sharing social subscribe
    comment comments disqus replies reply
    """.split())

# Elements nested deeper than this only separate text blocks, which bounds the recursion over patterns.
_MAX_DEPTH = 48

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_NON_CONTENT_TAGS = "script|style|title|textarea|noscript|template|iframe|svg"
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | ({_NON_CONTENT_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1(?:\s[^>]*+)?>|\Z)
      | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits. Eight significant digits already exceed every code point.
_LONG_NUMBER = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class TextBlock(NamedTuple):
    """The text between two block tags and the number of its characters inside links."""

    text: str
    link_chars: int


def tokenize(html: str) -> tuple[list[str], list[TextBlock]]:
    """Return the tokens of a page and one text block per ``TEXT`` token.

    Inline tags are stripped and their text is kept. Scripts, styles and comments are removed, character references
    are decoded, and whitespace is collapsed.
    """
    stream = _TokenStream()
    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    stream.add_text(parts[0])
    for tag, attributes, text in zip(
        parts[2::4], parts[3::4], parts[4::4], strict=True
    ):
        if tag and tag[0] == "/":
            stream.end_tag(tag[1:].lower())
        elif tag:
            stream.start_tag(tag.lower(), attributes)
        if text:
            stream.add_text(text)
    stream.close_to(0)
    return stream.tokens, stream.blocks


def tag_from_label(label: str) -> str:
    return label.removeprefix(BOILERPLATE_PREFIX).partition(".")[0]


class _TokenStream:
    def __init__(self):
        self.tokens: list[str] = []
        self.blocks: list[TextBlock] = []
        self._open: list[str] = []
        self._n_open: Counter[str] = Counter()
        self._pending = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        self._pending.append(
            unescape(_LONG_NUMBER.sub(r"&#\1", text) if "&#" in text else text)
        )
        if self._in_link:
            self._link_chars += len(self._pending[-1].strip())

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._pending.append(" ")
        elif tag in _BLOCK_TAGS:
            self._end_implied(tag)
            self._push(tag, _build_label(tag, attributes))
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            (attributes or tag in _BOILERPLATE_TAGS)
            and tag not in _VOID_TAGS
            and not self._n_open["pre"]
        ):
            if (label := _build_label(tag, attributes)).startswith(
                BOILERPLATE_PREFIX
            ) and not attributes.endswith("/"):
                self._push(tag, label)

    def end_tag(self, tag: str) -> None:
        if tag in HEADINGS and self._open and self._open[-1] in HEADINGS:
            tag = self._open[-1]
        if self._n_open[tag]:
            depth = len(self._open) - 1
            while self._open[depth] != tag:
                depth -= 1
            self.close_to(depth)
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._pending.append(" ")

    def close_to(self, depth: int) -> None:
        self._end_block()
        while len(self._open) > depth:
            self._n_open[self._open.pop()] -= 1
            self._in_link = False
            if len(self._open) < _MAX_DEPTH:
                self.tokens.append(CLOSE)

    def _end_implied(self, tag: str) -> None:
        """Close the elements whose end tag is optional before this start tag."""
        if self._n_open["p"]:
            self.end_tag("p")
        if tag in _IMPLICIT_CLOSE_RULES:
            tags_to_close, boundary_tags = _IMPLICIT_CLOSE_RULES[tag]
            for depth in range(len(self._open))[:-_MAX_DEPTH:-1]:
                if self._open[depth] in tags_to_close:
                    self.close_to(depth)
                    break
                if self._open[depth] in boundary_tags:
                    break

    def _push(self, tag: str, label: str) -> None:
        self._end_block()
        if len(self._open) < _MAX_DEPTH:
            self.tokens.append(label)
        self._open.append(tag)
        self._n_open[tag] += 1

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.tokens.append(TEXT)
                self.blocks.append(TextBlock(text, min(self._link_chars, len(text))))
            self._pending, self._link_chars = [], 0


def _build_label(tag: str, attributes: str) -> str:
    """Return the tag, prefixed if boilerplate, plus a layout element's first class, id or role without digits."""
    if not attributes:
        return BOILERPLATE_PREFIX + tag if tag in _BOILERPLATE_TAGS else tag
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    # Heading and paragraph ids are often generated from their text, and classes such as tag-social name topics.
    keys = ("class", "role") if tag in PROSE_TAGS else ("class", "id", "role")
    names = [
        [word.lower() for word in _WORD.findall(name)]
        for key in keys
        for name in values.get(key, "").split()
    ]
    names = [
        name
        for name in names
        if name and name[0] not in ("tag", "category", "has", "no", "with")
    ]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or not all(map(_BOILERPLATE_WORDS.isdisjoint, names))
    )
    suffix = f".{'-'.join(names[0])}" if names and tag not in PROSE_TAGS else ""
    return BOILERPLATE_PREFIX * is_boilerplate + tag + suffix
