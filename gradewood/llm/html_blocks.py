"""Split an HTML page into leaf text blocks and build a feature vector for each."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradewood.llm.words import Words

# Elements whose content is never rendered as page text.
NON_RENDERED_TAGS = set(
    "script style title template noscript iframe svg canvas object select textarea".split()
)

# Elements that have no end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that delimit a text block.
BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main "
    "menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Non-block elements that may contain whole blocks.
ENCLOSING_TAGS = NON_RENDERED_TAGS | {"a", "button", "label"}

# The open blocks that each start tag implicitly closes. Any block also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

# Tag-path features, mapped to the tags that set them.
TAG_KINDS = {
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "aside": "aside",
    "header": "header",
    "footer": "footer",
    "form": "form",
    "control": "button label fieldset legend",
    "dialog": "dialog",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "item": "li dt dd",
    "cell": "td th",
    "quote": "blockquote pre",
    "caption": "figcaption caption",
    "link": "a",
}

# Attribute features, mapped to the common class, id or role keywords that set them.
CUE_WORDS = {
    "content cue": "article blog body content entry main post story text",
    "menu cue": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tabs toolbar",
    "header cue": "banner head header logo masthead top topbar",
    "footer cue": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar cue": (
        "aside complementary popular rail recommended related side sidebar teaser widget"
    ),
    "notice cue": "alert consent cookie cookies dialog gdpr modal notice overlay popup",
    "advert cue": "ad ads advert advertisement adverts promo promoted sponsor sponsored",
    "form cue": "form login newsletter search share sharing signup social subscribe",
    "comment cue": "comment comments discussion feedback replies reply respond responses",
    "hidden": "hidden",
}

PATH_BITS = {name: 1 << i for i, name in enumerate([*TAG_KINDS, *CUE_WORDS])}
CONTENT_MASK = sum(PATH_BITS[name] for name in ("article", "main", "content cue"))
BOILERPLATE_MASK = sum(
    PATH_BITS[name]
    for name in (
        "nav",
        "aside",
        "header",
        "footer",
        "form",
        "control",
        "dialog",
        *CUE_WORDS,
    )
    if name != "content cue"
)

WORD_BUCKETS = 64
_NUM_NUMERIC_FEATURES = 5
VECTOR_SIZE = 2 * len(PATH_BITS) + WORD_BUCKETS + _NUM_NUMERIC_FEATURES

_TAG_BITS = {
    tag: PATH_BITS[kind] for kind, tags in TAG_KINDS.items() for tag in tags.split()
}
_CUE_BITS = {
    word: PATH_BITS[cue] for cue, words in CUE_WORDS.items() for word in words.split()
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Prefixes of modifier classes such as "has-sidebar", which do not identify the element's role.
_QUALIFIERS = {"has", "with", "without", "no", "tag", "category"}


@dataclass
class Block:
    """A run of text between two block boundaries.

    Attributes:
        path: feature bitmask of all elements that enclose the whole text.
        landmark: feature bitmask of the innermost such element that marks content or boilerplate.
        closed, opened: number of block elements closed and opened since the previous text.
    """

    path: int
    landmark: int
    closed: int
    opened: int
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


class _OpenElement(NamedTuple):
    tag: str
    block: str
    path: int
    landmark: int
    rendered: bool


class _BlockParser(HTMLParser):
    """Tolerates missing and unmatched end tags, and takes constant time per tag at any depth."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", "", 0, 0, True)]
        self._open_tags = Counter()
        self._block = None
        self._closed = self._opened = 0

    def handle_starttag(self, tag, attrs):
        is_block = tag in BLOCK_TAGS
        if is_block and self._stack[-1].rendered:
            while (open_block := self._stack[-1].block) in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(open_block)
            self._block = None
            self._opened += 1
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            parent = self._stack[-1]
            bits = _TAG_BITS.get(tag, 0)
            if attrs and tag not in ("html", "body"):
                bits |= _attribute_bits(attrs)
            self._open_tags[tag] += 1
            self._stack.append(
                _OpenElement(
                    tag,
                    tag if is_block else parent.block,
                    parent.path | bits,
                    bits & (CONTENT_MASK | BOILERPLATE_MASK) or parent.landmark,
                    parent.rendered and tag not in NON_RENDERED_TAGS,
                )
            )

    def handle_endtag(self, tag):
        # Browsers insert a start tag for an unmatched </p> or </br>, so these still separate words.
        if tag in ("p", "br") and not self._open_tags[tag]:
            self.handle_starttag(tag, [])
        while self._open_tags[tag]:
            # An inline end tag cannot close elements outside its enclosing block.
            if (
                self._stack[-1].tag in BLOCK_TAGS
                and tag not in BLOCK_TAGS
                and tag not in ENCLOSING_TAGS
            ):
                return
            element = self._stack.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS and element.rendered:
                self._block = None
                self._closed += 1
            if element.tag == tag:
                return

    def handle_data(self, data):
        parent = self._stack[-1]
        if not parent.rendered:
            return
        if data and not data.isspace():
            if self._block is None:
                self._block = Block(
                    parent.path, parent.landmark, self._closed, self._opened
                )
                self.blocks.append(self._block)
                self._closed = self._opened = 0
            self._block.path &= parent.path
            if self._block.landmark & ~self._block.path:
                self._block.landmark = parent.landmark & self._block.path
            if parent.path & PATH_BITS["link"]:
                self._block.link_chars += len(data)
        if self._block is not None:
            self._block.pieces.append(data)

    def parse_marked_section(self, i, report=1):
        # Browsers parse "<![" as the start of a comment, whereas the base class would raise.
        return self.parse_bogus_comment(i, report)


def _attribute_bits(attributes: list[tuple[str, str | None]]) -> int:
    bits = 0
    for name, value in attributes:
        if name in ("class", "id", "role"):
            bits |= _cue_bits(value or "")
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            bits |= PATH_BITS["hidden"]
    return bits


def _cue_bits(attribute_value: str) -> int:
    bits = 0
    for name in attribute_value.split():
        words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
        for word in words:
            if word in _QUALIFIERS:
                break
            bits |= _CUE_BITS.get(word, 0)
    return bits


def extract_text_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    for block in parser.blocks:
        block.text = b" ".join("".join(block.pieces).encode().split()).decode()
    return parser.blocks


def vectorise_blocks(blocks: list[Block]) -> np.ndarray:
    """Encode each block's tag path, innermost landmark, hashed words and numeric features."""
    raw_features = [
        (b.path, b.landmark, b.closed, b.opened, b.link_chars, len(b.text))
        for b in blocks
    ]
    path, landmark, closed, opened, link_chars, chars = (
        np.array(raw_features, np.int64).reshape(-1, 6).T
    )
    words = Words.of(
        pc.utf8_lower(pa.array([block.text for block in blocks], pa.string()))
    )
    flat_indices = np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, words.counts)
    flat_indices += (words.hashes() % WORD_BUCKETS).astype(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    bit_positions = np.arange(len(PATH_BITS))
    return np.column_stack(
        [
            path[:, None] >> bit_positions & 1,
            landmark[:, None] >> bit_positions & 1,
            bucket_counts / np.maximum(words.counts, 4)[:, None],
            np.minimum(np.log1p(words.counts) / 4, 1.25),
            np.minimum(link_chars / chars, 1),
            np.minimum(closed, 4) / 4,
            np.minimum(opened, 4) / 4,
            closed > 1,
        ]
    ).astype(np.float32)
