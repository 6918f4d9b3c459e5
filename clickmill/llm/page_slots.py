"""Nest a host's token equivalence classes within a page and extract the page's main content."""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from clickmill.llm.page_tokens import LISTS, PARAGRAPHS, Block, Page

# Weights of a block's non-link text for its own container and the next two ancestor containers.
PROSE_WEIGHTS = (5, 2, 1)
# Minimum link density for a template element to count as a menu entry.
MENU_LINK_SHARE = 0.7


def nest_classes(
    tokens: Sequence[int], classes: Mapping[int, tuple[int, int]]
) -> tuple[set[int], dict[int, int]]:
    """Infer how equivalence classes nest in a page, given each token's class and rank within it.

    Returns the tokens that violate ordering or nesting on this page, and the parent of each nested
    class. A token is out of order if it is not in the longest increasing subsequence of its class
    occurrence. If a class resumes while another is still open, the open one is improperly nested.
    """
    occurrences = defaultdict(list)
    counts = defaultdict(int)
    sequence = []
    for token in tokens:
        counts[token] += 1
        sequence.append((classes[token][0], counts[token]))
        occurrences[sequence[-1]].append(token)
    invalid = set()
    for members in occurrences.values():
        invalid.update(
            _find_out_of_order_tokens(members, [classes[token][1] for token in members])
        )

    remaining = {
        key: len(set(members) - invalid) for key, members in occurrences.items()
    }
    open_classes, misnested, parents = {}, set(), {}
    for token, occurrence in zip(tokens, sequence):
        if token in invalid or (class_id := occurrence[0]) in misnested:
            continue
        if open_classes and occurrence not in open_classes:
            parents.setdefault(class_id, next(reversed(open_classes.values())))
        open_classes[occurrence] = class_id
        while (inner := next(reversed(open_classes))) != occurrence:
            misnested.add(open_classes.pop(inner))
        remaining[occurrence] -= 1
        if not remaining[occurrence]:
            del open_classes[occurrence]
    return (
        invalid | {token for token in counts if classes[token][0] in misnested},
        parents,
    )


def find_main_content_slot(
    credits: Sequence[int], template: Collection[int]
) -> int | None:
    """Return the role of the container with most :meth:`Slots.credits` for non-template text."""
    scores = defaultdict(int)
    for container, role, token, score in zip(*(credits[i::4] for i in range(4))):
        if token not in template:
            scores[container, role] += score
    return max(scores, key=scores.get)[1] if scores else None


class Slots:
    """Candidate content regions of a page, excluding boilerplate such as menus and ads."""

    def __init__(self, page: Page) -> None:
        self.elements = page.elements
        self.blocks = page.blocks
        self.is_furniture = self._within(self._furniture_marks())
        self.headlines = [
            b for b in self.blocks if self.elements[b.element].name == "h1"
        ]

    def credits(self) -> list[int]:
        """Return each block's container scores as a flat list of (container, role, token, score)."""
        containers = []
        for i, element in enumerate(self.elements):
            is_container = element.name not in PARAGRAPHS and element.name not in LISTS
            containers.append(i if is_container else containers[element.parent])
        credits = []
        for block in self._declared_content():
            container = containers[block.element]
            length = len(block.text) - block.linked
            for weight in PROSE_WEIGHTS if length else ():
                credits += (
                    container,
                    self.elements[container].role,
                    block.token,
                    weight * length,
                )
                if container == 0:
                    break
                container = containers[self.elements[container].parent]
        return credits

    def main_text(self, template: Collection[int], slots: Sequence[int]) -> str:
        """Extract text from the first of the host's ``slots`` present, or the top-scoring slot.

        A slot inside an ``article`` expands to that whole element, and the preceding headline is
        included. Menus are dropped. Template text is dropped unless the slot contains nothing
        else, which means most of the host's pages carry this same article.
        """
        roles = {element.role for element in self.elements}
        slot = next((role for role in slots if role in roles), None)
        for ignored in template, ():
            slot = (
                find_main_content_slot(self.credits(), ignored)
                if slot is None
                else slot
            )
        selected = [False] * len(self.elements)
        articles = {-1: None}
        for i, element in enumerate(self.elements):
            articles[i] = i if element.name == "article" else articles[element.parent]
            if element.role == slot:
                selected[articles[i] or i] = True
        in_slot = self._within(selected)
        blocks = [
            b
            for b in self.blocks
            if in_slot[b.element] and not self.is_furniture[b.element]
        ]
        blocks = [block for block in blocks if not self._is_menu(block, template)]
        blocks = [block for block in blocks if block.token not in template] or blocks
        return "\n".join(
            block.text for block in self._headline(blocks, template, in_slot) + blocks
        )

    def _is_menu(self, block: Block, template: Collection[int]) -> bool:
        element = self.elements[block.element]
        link_density = block.linked / len(block.text)
        return link_density >= MENU_LINK_SHARE and element.role in template

    def _headline(
        self, blocks: list[Block], template: Collection[int], in_slot: list[bool]
    ) -> list:
        if not blocks or any(
            self.elements[block.element].name == "h1" for block in blocks
        ):
            return []
        return [
            headline
            for headline in self.headlines
            if headline.position < blocks[0].position
            and headline.token not in template
            and (in_slot[headline.element] or not self.is_furniture[headline.element])
        ][-1:]

    def _declared_content(self) -> list[Block]:
        """Return non-boilerplate blocks, limited to ``main`` or ``article`` if it has the headline."""
        blocks = [
            block for block in self.blocks if not self.is_furniture[block.element]
        ]
        headlines = [
            b.element for b in self.headlines if not self.is_furniture[b.element]
        ]
        indexed = list(enumerate(self.elements))
        for name in "main", "article":
            mask = [e.name == name and not self.is_furniture[i] for i, e in indexed]
            if any(mask):
                inside = self._within(mask)
                if not headlines or any(inside[i] for i in headlines):
                    blocks = [block for block in blocks if inside[block.element]]
        return blocks

    def _furniture_marks(self) -> list[bool]:
        """Flag boilerplate elements, except content wrappers such as a form or a sidebar layout.

        A wrapper contains ``main``, or a headline plus an article or most of the non-link text.
        """
        lengths = [0] * len(self.elements)
        for block in self.blocks:
            if self.elements[block.element].name != "h1":
                lengths[block.element] += len(block.text) - block.linked
        for i in range(len(self.elements) - 1, 0, -1):
            lengths[self.elements[i].parent] += lengths[i]
        content = self._around("article") | {
            i for i, n in enumerate(lengths) if 2 * n > lengths[0]
        }
        wrappers = self._around("main") | (self._around("h1") & content)
        return [e.is_marked and i not in wrappers for i, e in enumerate(self.elements)]

    def _around(self, name: str) -> set[int]:
        """Return the indices of all ancestors of elements with this tag name."""
        ancestors = set()
        for i in range(len(self.elements) - 1, 0, -1):
            if i in ancestors or self.elements[i].name == name:
                ancestors.add(self.elements[i].parent)
        return ancestors

    def _within(self, mask: list[bool]) -> list[bool]:
        """Propagate each flag in ``mask`` to the element's descendants."""
        propagated = []
        for element, flag in zip(self.elements, mask):
            propagated.append(
                flag or element.parent >= 0 and propagated[element.parent]
            )
        return propagated


def _find_out_of_order_tokens(tokens: list[int], ranks: list[int]) -> set[int]:
    if ranks == sorted(ranks):
        return set()
    tails, lengths = [], []
    for rank in ranks:
        lengths.append(bisect.bisect_left(tails, rank))
        tails[lengths[-1] : lengths[-1] + 1] = [rank]
    out_of_order = set()
    expected_length = len(tails) - 1
    for token, length in zip(reversed(tokens), reversed(lengths)):
        if length == expected_length:
            expected_length -= 1
        else:
            out_of_order.add(token)
    return out_of_order
