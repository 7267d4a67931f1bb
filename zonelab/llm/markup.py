"""Strip HTML markup from a page and extract its text blocks in document order.

Pages are often malformed, so the parser makes a single lenient pass over the tags. It drops
scripts, styles, controls, hidden elements and elements whose tag or role marks them as boilerplate.
Class names and ids never cause removal: they are only recorded as a boilerplate suspicion level.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Matches comments, raw text elements, declarations and tags.
MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+
             (?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
           | [!?][^>]*>?
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# An overlong decimal character reference. Eight digits already exceed the Unicode range.
LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
LAYOUT_TAGS = set("article div form header main section td".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LAYOUT_TAGS
    | set(
        """address aside blockquote body br caption center dd details dialog dl dt fieldset figcaption
    figure footer hgroup hr html legend li menu nav ol p pre summary table tbody tfoot th thead tr
    ul""".split()
    )
)

# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# HTML tags and ARIA roles that mark content as outside the main article.
BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer label menu nav object option select svg template
    video""".split()
)
BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)

# Class and id keywords that suggest boilerplate. Layout words may also describe a whole page
# layout, as in "left-sidebar". Neutral words only describe an element's position or shape.
LAYOUT_WORDS = set(
    """aside banner brand foot footer header logo masthead menu modal nav navbar navigation sidebar
    toolbar topbar widget""".split()
)
BOILERPLATE_WORDS = LAYOUT_WORDS | set(
    """ad ads adsbygoogle advert advertisement advertising adverts breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disqus gdpr login newsletter notice pager
    pagination popup promo recommended related replies reply share sharing signup social sponsor
    sponsored subscribe trending""".split()
)
NEUTRAL_WORDS = set(
    """area articles bar block bottom box buttons container inline inner item js left links list
    main page panel posts primary reader right section site slot thread top unit user wrap
    wrapper""".split()
)

# Words for parts of a comment or notice. Next to a layout word they may also refer to the article.
PART_WORDS = set("author body content entry label message meta text".split())

# Matches the heading of a comment thread, with an optional comment count.
COMMENTS_HEADING = re.compile(
    r"(\d+ )?((reader|user)s?'? )?(comments?|replies|responses)( \(\d+\))?:?",
    re.IGNORECASE,
)

# Suspicion levels for a name, in ascending order: no boilerplate words, boilerplate words mixed
# with other words, only layout words, only boilerplate words.
UNNAMED, HINTED, LAID_OUT, MARKED = range(4)


@dataclass(eq=False, slots=True)
class Box:
    """A layout container or suspected boilerplate element. The root box (the page) has no parent.

    ``end`` is the number of blocks on the page before its end tag, or ``None`` if it never closes.
    """

    tag: str = ""
    name: str = ""
    suspicion: int = UNNAMED
    parent: "Box | None" = None
    depth: int = 0
    end: int | None = None


class Block(NamedTuple):
    """A text block with its block-level tag and innermost enclosing box."""

    text: str
    linked_chars: int
    tag: str
    box: Box


class _Element(NamedTuple):
    """An open element, with the state its text inherits from it and its ancestors."""

    box: Box
    tag: str = ""
    block: str = ""
    stripped: bool = False
    linked: bool = False


def text_blocks(page: str) -> tuple[list[Block], list[Box]]:
    """Parse a page into text blocks and boxes, listing each box after its parent.

    Character references are decoded and whitespace is collapsed. A lower-level heading that makes
    up most of the page title is treated as the headline and swaps tags with any ``h1``. A comment
    thread identified only by its heading is wrapped in its own box.
    """
    parser, position, title = _BlockParser(), 0, ""
    for match in MARKUP.finditer(page):
        parser.text(page[position : match.start()])
        position = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
        elif not title and (match["raw"] or "").lower() == "title":
            title = " ".join(
                _decode_entities(match[0].partition(">")[2].rpartition("<")[0]).split()
            )
    parser.text(page[position:])
    parser.end_block()
    _wrap_comment_threads(parser.blocks, parser.boxes)
    return _mark_headline(parser.blocks, title), parser.boxes


class _BlockParser:
    """Tracks a page's open elements and collects its text into blocks."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.boxes = [Box()]
        self.stack = [_Element(self.boxes[0])]
        self.open_tags = Counter()
        self.parts, self.linked_chars = [], 0

    def text(self, raw_text: str) -> None:
        if raw_text and not self.stack[-1].stripped:
            self.parts.append(text := _decode_entities(raw_text))
            self.linked_chars += (
                len(" ".join(text.split())) if self.stack[-1].linked else 0
            )

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            current = self.stack[-1]
            self.blocks.append(
                Block(text, self.linked_chars, current.block, current.box)
            )
        self.parts, self.linked_chars = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self.stack[-1].block, ()):
                self.close(self.stack[-1].block)
        if (
            tag in VOID_TAGS
            or raw_attrs == "/"
            or raw_attrs.endswith((" /", '"/', "'/"))
        ):
            return

        box, parent_tag, block_tag, stripped, linked = self.stack[-1]
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE.findall(raw_attrs)
        }
        if tag in BLOCK_TAGS:
            block_tag, linked = tag, parent_tag == "a"
            if (suspicion := _boilerplate_level(tag, attrs)) or tag in LAYOUT_TAGS:
                box = Box(tag, attrs.get("class", ""), suspicion, box, box.depth + 1)
                self.boxes.append(box)
        elif tag == "a" and "href" in attrs:
            linked = True
        is_attribution = tag == "footer" and parent_tag in ("blockquote", "figure")
        stripped = stripped or _is_boilerplate("p" if is_attribution else tag, attrs)
        self.stack.append(_Element(box, tag, block_tag, stripped, linked))
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        open_count = self.open_tags[tag]
        while open_count and self.open_tags[tag] == open_count:
            if self.parts and self.stack[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed = self.stack.pop()
            self.open_tags[closed.tag] -= 1
            if closed.box is not self.stack[-1].box:
                closed.box.end = len(self.blocks)


def _decode_entities(text: str) -> str:
    return html.unescape(LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _wrap_comment_threads(blocks: list[Block], boxes: list[Box]) -> None:
    """Move each comment thread, at most to the end of its heading's box, into a ``MARKED`` box.

    A matching heading is treated as a regular article section if it has no comment count and is
    followed by either paragraphs in the same box or another section.
    """
    end = 0
    for start, heading in enumerate(blocks):
        if start < end or heading.tag not in HEADING_TAGS or heading.tag == "h1":
            continue
        if not COMMENTS_HEADING.fullmatch(heading.text):
            continue
        rest = range(start + 1, heading.box.end or len(blocks))
        stop_tags = {tag for tag in HEADING_TAGS if tag <= heading.tag}
        end = next((i for i in rest if blocks[i].tag in stop_tags), rest.stop)
        is_section = end < rest.stop or any(
            b.box is heading.box for b in blocks[start + 1 : end]
        )
        if any(map(str.isdigit, heading.text)) or not is_section:
            boxes.append(
                thread_box := Box("div", "", MARKED, heading.box, heading.box.depth + 1)
            )
            blocks[start:end] = [
                block._replace(box=thread_box) for block in blocks[start:end]
            ]


def _mark_headline(blocks: list[Block], title: str) -> list[Block]:
    candidates = (
        b for b in blocks if b.tag in HEADING_TAGS and 2 * len(b.text) > len(title)
    )
    headline = min(
        (b for b in candidates if b.text in title), key=lambda b: b.tag, default=None
    )
    if headline is None or headline.tag == "h1":
        return blocks
    tags = (
        "h1" if b is headline else headline.tag if b.tag == "h1" else b.tag
        for b in blocks
    )
    return [block._replace(tag=tag) for block, tag in zip(blocks, tags)]


def _is_boilerplate(tag: str, attrs: dict[str, str]) -> bool:
    if tag in BOILERPLATE_TAGS or attrs.get("role") in BOILERPLATE_ROLES:
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    return hidden or bool(HIDDEN_STYLE.search(attrs.get("style", "")))


def suspicion_of(name: str) -> int:
    """Return the boilerplate suspicion level of a class name, id or heading text."""
    words = {word.lower() for word in NAME_WORD.findall(name)} - NEUTRAL_WORDS
    if not words & BOILERPLATE_WORDS:
        return UNNAMED
    if not words & LAYOUT_WORDS:
        words -= PART_WORDS
    return (
        LAID_OUT
        if words <= LAYOUT_WORDS
        else MARKED if words <= BOILERPLATE_WORDS else HINTED
    )


def _boilerplate_level(tag: str, attrs: dict[str, str]) -> int:
    names = []
    if attrs and tag not in ("html", "body", "main") and tag not in HEADING_TAGS:
        names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    return max(
        [LAID_OUT if tag in ("form", "header") else UNNAMED, *map(suspicion_of, names)]
    )
