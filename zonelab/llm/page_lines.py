"""Convert an HTML page to lines: one per text block, with blank lines for markup boundaries.

Markup between paragraphs of the same text adds no blank line, a container boundary adds one, and
each additional section break signal adds another. A line's length is its non-link text length,
down-weighted when the names of its enclosing containers suggest boilerplate.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from zonelab.llm.markup import (
    HEADING_TAGS,
    HINTED,
    LAID_OUT,
    Block,
    Box,
    suspicion_of,
    text_blocks,
)

# Length multipliers for containers whose names suggest boilerplate or explicitly mark it.
HINTED_WEIGHT, MARKED_WEIGHT = 0.25, 0.02

# Minimum link density of a link line, and minimum number of consecutive links in a menu.
LINK_SHARE, MENU_LINKS = 0.7, 3

# Minimum non-link characters in a paragraph, and minimum number of paragraphs in body text.
PARAGRAPH_CHARS, TEXT_PARAGRAPHS = 80, 2

# Number of blank lines at the boundary of an article or of explicitly marked boilerplate.
HARD_BOUNDARY_LINES = 8


class Line(NamedTuple):
    """A line's text, weighted length and content flags. The defaults represent a blank line."""

    text: str = ""
    length: float = 0.0
    is_headline: bool = False
    is_paragraph: bool = False
    in_article: bool = False
    is_marked: bool = False


class _BoxContext(NamedTuple):
    """Context that lines inherit from their container and its ancestors."""

    weight: float = 1.0
    marked_by: Box | None = None
    article: Box | None = None
    in_story: bool = False


def page_lines(html: str) -> list[Line]:
    """Return the lines of an HTML page in linear time, regardless of nesting depth."""
    return list(_Layout(*text_blocks(html)).lines())


class _LeadState(NamedTuple):
    """Whether the current section began with a headline and has a paragraph or body text yet."""

    has_headline: bool = False
    has_paragraph: bool = False
    has_text: bool = False


class _Layout:
    """Classifies a page's containers by their content and generates its lines."""

    def __init__(self, blocks: list[Block], boxes: list[Box]):
        self.blocks, root = blocks, boxes[0]
        self.own_paragraphs = Counter(
            block.box for block in blocks if _is_paragraph(block)
        )
        self.headed = {block.box for block in blocks if block.tag == "h1"}
        chars = Counter()
        for block in blocks:
            chars[block.box] += _count_non_link_chars(block)
        for box in reversed(boxes[1:]):
            chars[box.parent] += chars[box]

        # A story is a container holding one continuous text. It directly contains a headline or
        # body text, or has several children of the same class that contain body text.
        text_boxes = set(filter(self._is_text, boxes))
        class_counts = Counter((box.parent, box.name) for box in text_boxes if box.name)
        stories = (
            self.headed
            | text_boxes
            | {parent for (parent, _), n in class_counts.items() if n > 1}
        )

        boilerplate = self._marked_boxes(boxes)
        self.settings = {root: _BoxContext(in_story=root in stories)}
        for box in boxes[1:]:
            weight, marked_by, article, in_story = self.settings[box.parent]
            # Treat a nested article as a comment on the outer one.
            if box in boilerplate or (
                article and box.tag == "article" and box not in self.headed
            ):
                marked_by = marked_by or box
            elif box.suspicion:
                # The larger a container's share of the page, the less its name says about a line.
                weight = min(
                    weight, max(chars[box] / max(chars[root], 1), HINTED_WEIGHT)
                )
            article = article or (box if box.tag == "article" else None)
            in_story = in_story or bool(article) or box in stories
            self.settings[box] = _BoxContext(weight, marked_by, article, in_story)

    def _marked_boxes(self, boxes: list[Box]) -> set[Box]:
        """Return containers explicitly named as boilerplate, unless they hold the main content.

        A container holds the main content if it has body text and the headline. If its name may
        describe a layout, it is enough that no body text exists outside the flagged containers.
        """
        flagged = {box for box in boxes if box.suspicion > HINTED}
        main_boxes = self.headed | {box for box in boxes if box.tag == "main"}
        paragraphs = self.own_paragraphs.copy()
        unflagged_paragraphs = self.own_paragraphs.copy()
        for box in reversed(boxes[1:]):
            paragraphs[box.parent] += paragraphs[box]
            if box in main_boxes:
                main_boxes.add(box.parent)
                if paragraphs[box] >= TEXT_PARAGRAPHS or box.tag == "form":
                    flagged.discard(box)
            if box not in flagged:
                unflagged_paragraphs[box.parent] += unflagged_paragraphs[box]
        if unflagged_paragraphs[boxes[0]] >= TEXT_PARAGRAPHS:
            return flagged
        majority = max(paragraphs[boxes[0]] // 2 + 1, TEXT_PARAGRAPHS)
        return {
            box
            for box in flagged
            if box.suspicion > LAID_OUT or paragraphs[box] < majority
        }

    def lines(self) -> Iterator[Line]:
        """Yield all lines except menus and marked boilerplate embedded in a continuous text."""
        prev_block, pending, lead = None, [], _LeadState()
        for block, line, in_menu in self._text_lines():
            if line.is_marked or not line.length:
                pending.append((line, line.is_marked or in_menu))
                continue
            boundaries, breaks = (
                self._markup(prev_block, block, lead) if prev_block else (0, 1)
            )
            gap_lines = [
                other
                for other, is_boilerplate in pending
                if breaks or not is_boilerplate
            ]
            yield from _pad_with_blank_lines(gap_lines, boundaries + breaks)
            yield line
            prev_block, pending = block, []
            if breaks or line.is_headline:
                lead = _LeadState(line.is_headline)
            elif line.is_paragraph:
                lead = _LeadState(
                    lead.has_headline, True, lead.has_text or self._is_text(block.box)
                )
        yield from _pad_with_blank_lines([line for line, _ in pending], 0)

    def _text_lines(self) -> Iterator[tuple[Block, Line, bool]]:
        """Yield each block, its line, and whether it is part of a menu."""
        for are_links, run in groupby(self.blocks, self._is_link):
            run = list(run)
            in_menu = are_links and len(run) >= MENU_LINKS
            for block in run:
                weight, marked_by, article, in_story = self.settings[block.box]
                is_headline = block.tag == "h1"
                is_paragraph = _is_paragraph(block)
                # An article header contains the title and lead paragraph as well as bylines.
                if (
                    marked_by
                    and marked_by.tag == "header"
                    and self._heads_text(marked_by)
                ):
                    marked_by = (
                        None if is_paragraph or block.tag in HEADING_TAGS else marked_by
                    )
                length = weight * max(
                    _count_non_link_chars(block), PARAGRAPH_CHARS if is_headline else 1
                )
                if in_menu or (are_links and not in_story):
                    length = 0.0
                if marked_by and not (is_headline and article):
                    line = Line(block.text, MARKED_WEIGHT * length, is_marked=True)
                else:
                    line = Line(
                        block.text, length, is_headline, is_paragraph, bool(article)
                    )
                yield block, line, in_menu

    def _markup(
        self, prev_block: Block, block: Block, lead: _LeadState
    ) -> tuple[int, int]:
        """Count the blank lines between two blocks as (container boundaries, section breaks).

        Containers that close together count as one boundary, as do those that open together.
        """
        closed = opened = None
        left, right = prev_block.box, block.box
        while left is not right:
            if left.depth >= right.depth:
                closed, left = left, left.parent
            else:
                opened, right = right, right.parent
        boundaries = bool(closed) + bool(opened)

        before = self.settings[prev_block.box]
        after = self.settings[block.box]
        if before.article is not after.article:
            is_title = (
                prev_block.tag == "h1"
                and block.tag not in HEADING_TAGS
                and not before.article
            )
            return boundaries, 0 if is_title else HARD_BOUNDARY_LINES
        if (
            boundaries
            and block.tag == "h1"
            and not (after.article or lead.has_headline)
        ):
            return boundaries, HARD_BOUNDARY_LINES
        if self.settings[left].in_story or _are_related_sections(closed, opened):
            return boundaries, 0

        # A heading starts a new section unless it could be a subheading of the current one.
        in_body = lead.has_headline and lead.has_paragraph
        starts_section = block.tag in HEADING_TAGS and (
            not in_body or suspicion_of(block.text) > HINTED
        )
        expects_text = prev_block.tag in HEADING_TAGS or (
            lead.has_headline and not lead.has_text
        )
        text_changes = not expects_text and self._is_text(
            prev_block.box
        ) != self._is_text(block.box)
        return boundaries, starts_section + text_changes + (
            after.weight < before.weight / 2
        )

    def _is_text(self, box: Box) -> bool:
        return self.own_paragraphs[box] >= TEXT_PARAGRAPHS

    def _heads_text(self, header: Box) -> bool:
        if self.settings[header].article or header.parent.tag in ("main", "section"):
            return True
        return self._is_text(header.parent) and header.parent not in self.headed

    def _is_link(self, block: Block) -> bool:
        if block.tag == "h1" and self.settings[block.box].article:
            return False
        return block.linked_chars >= LINK_SHARE * len(block.text)


def _pad_with_blank_lines(lines: list[Line], min_lines: int) -> list[Line]:
    """Pad a gap to ``min_lines``, or wrap it in hard boundaries if it has marked boilerplate."""
    if any(line.is_marked for line in lines):
        return [
            *[Line()] * HARD_BOUNDARY_LINES,
            *lines,
            *[Line()] * HARD_BOUNDARY_LINES,
        ]
    return lines + [Line()] * (min_lines - len(lines))


def _are_related_sections(closed: Box | None, opened: Box | None) -> bool:
    """Return whether the containers, if any, are sections or share the same tag and class."""
    if all(box is None or box.tag == "section" for box in (closed, opened)):
        return True
    return bool(closed and opened and closed.name) and (closed.tag, closed.name) == (
        opened.tag,
        opened.name,
    )


def _count_non_link_chars(block: Block) -> int:
    return max(len(block.text) - block.linked_chars, 0)


def _is_paragraph(block: Block) -> bool:
    return (
        block.tag not in HEADING_TAGS
        and _count_non_link_chars(block) >= PARAGRAPH_CHARS
    )
