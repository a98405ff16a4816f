"""Match a page against its host's template to determine token class layouts and find the main content slot."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import xxhash

from slopewise.llm.markup import TextBlock, Element, BoilerplateSignal, Page

# Weight of template text. Nonzero so that a main slot can still be found when all pages duplicate one article.
_FIXED_TEXT_WEIGHT = 0.01
# Weight multiplier for text marked with an <article> or <main> landmark.
_LANDMARK_WEIGHT = 10
# The main content search descends into a slot that exceeds this fraction of its parent's text.
_DOMINANT_SHARE = 0.6
# A block is a menu entry if its plain text and its slot's mean weight are both below this fraction of its length.
_MENU_PLAIN_SHARE = 0.2

_CONTAINER_TAGS = frozenset(
    "article body center div form html main section table tbody td tr".split()
)
_PROSE_TAGS = frozenset("blockquote h2 h3 p pre".split())
_LABEL_TAGS = frozenset("caption dt h1 h2 h3 h4 h5 h6 td th".split())


class TemplateEntry(NamedTuple):
    """A template token's class, support (page count) and, for a tag, the mean weight of the slots inside it."""

    token_class: int
    support: int
    weight: float


class ClassLayout(NamedTuple):
    """A hash of a class's token order, and the preceding token of its enclosing class, if any."""

    order: int
    nested_after: int | None


Template = Mapping[int, TemplateEntry]


def get_class_layouts(page: Page, template: Template) -> dict[int, ClassLayout]:
    """Return the layout of each token class that is valid in the page.

    A class is valid if its tokens appear in the same order in every repetition and it crosses no class with higher
    support: each repetition must lie entirely between two consecutive tokens of any enclosing class.
    """
    tokens = [(token, template[token]) for token in page.tokens if token in template]
    sequences = defaultdict(list)
    for token, entry in tokens:
        sequences[entry.token_class].append(token)
    cycles = {
        class_id: list(dict.fromkeys(sequence))
        for class_id, sequence in sequences.items()
    }
    valid = {
        class_id
        for class_id, cycle in cycles.items()
        if sequences[class_id] == cycle * (len(sequences[class_id]) // len(cycle))
    }
    nested_after, stack = {}, []
    for token, entry in tokens:
        class_id = entry.token_class
        if class_id not in valid:
            continue
        if token == cycles[class_id][0]:
            nested_after.setdefault(class_id, stack[-1] if stack else None)
            stack.append(token)
            continue
        while (
            class_id in valid and (inner := template[stack[-1]]).token_class != class_id
        ):
            valid.remove(
                inner.token_class if inner.support <= entry.support else class_id
            )
            stack = [
                last_token
                for last_token in stack
                if template[last_token].token_class in valid
            ]
        if class_id in valid:
            stack[-1:] = [] if token == cycles[class_id][-1] else [token]
    return {
        class_id: ClassLayout(
            xxhash.xxh32_intdigest(str(cycles[class_id]).encode()),
            nested_after[class_id],
        )
        for class_id in valid
    }


class Slots:
    """A page's variable (non-template) text, grouped by containing element."""

    def __init__(self, page: Page, template: Template) -> None:
        self._page, self._template = page, template
        self._furniture = _furniture(page)
        self._weights = Counter()
        for block in page.blocks:
            self._weights[block.element] += block.plain * (
                _FIXED_TEXT_WEIGHT if block.token in template else 1
            )
        self._children = defaultdict(list)
        self._marked = set()
        for element in reversed(page.elements[1:]):
            if element not in self._furniture:
                self._weights[element.parent] += self._weights[element]
                self._children[element.parent].append(element)
                if element.tag in ("article", "main") or element in self._marked:
                    self._marked |= {element, element.parent}

    def weights_by_token(self) -> Counter:
        """Return the plain-text weight of the slots inside each start tag, excluding boilerplate."""
        weights = Counter()
        for element, weight in self._weights.items():
            weights[element.token] += weight
        return weights

    def article(self) -> list[str]:
        """Extract the main slot's text blocks and headline, excluding boilerplate and template text."""
        region = self._main_slot()
        subtree = _collect_subtrees(self._page, region, set())
        content = _collect_subtrees(self._page, region, self._furniture)
        blocks = self._without_fixed(
            [block for block in self._page.blocks if block.element in content]
        )
        if region[0].tag != "article":
            blocks = [block for block in blocks if not self._is_menu_entry(block)]
        if blocks and not any(block.element.tag == "h1" for block in blocks):
            blocks = self._headlines_before(blocks[0], subtree)[-1:] + blocks
        return [block.text for block in blocks]

    def _without_fixed(self, blocks: list[TextBlock]) -> list[TextBlock]:
        """Drop template text, except headings or cells that label variable text, such as `Ingredients`.

        If none of the body text varies, the pages are duplicates of one article and all blocks are kept.
        """
        if all(self._is_fixed(block) for block in blocks if block.element.tag != "h1"):
            return blocks
        retained, should_keep = [], False
        for block in reversed(blocks):
            should_keep = not self._is_fixed(block) or (
                should_keep and block.element.tag in _LABEL_TAGS
            )
            retained += [block] * should_keep
        return retained[::-1]

    def _main_slot(self) -> list[Element]:
        """Descend from the root into the highest-scoring slot for as long as one clearly dominates its siblings.

        Weights are averaged across the host, so a short article outranks a sidebar that is longer on this page.
        """
        region = self._page.elements[:1]
        while (
            len(region) == 1
            and region[0].tag != "article"
            and (children := self._children[region[0]])
        ):
            scores = {child.token: self._claim(child) for child in children}
            best = max(children, key=lambda child: scores[child.token])
            same_label = [child for child in children if child.label == best.label]
            selected = [child for child in same_label if child.token == best.token]
            total_weight = max(sum(scores.values()), self._weight_around(best))
            if (
                best.tag not in _CONTAINER_TAGS
                or scores[best.token] <= _DOMINANT_SHARE * total_weight
            ):
                break
            if best not in self._marked and (
                len(selected) > 1 or self._is_running_text(children, same_label)
            ):
                break
            region = selected
        return region

    def _weight_around(self, slot: Element) -> float:
        """Return the parent's expected weight, summed from its contents if its mean mostly reflects other layouts."""
        entry = self._template.get(slot.token)
        parent_entry = self._template.get(slot.parent.token)
        if not (entry and parent_entry and 2 * entry.support < parent_entry.support):
            return self._usual_weight(slot.parent)
        children = self._children[slot.parent]
        direct_weight = self._weights[slot.parent] - sum(
            self._weights[child] for child in children
        )
        return direct_weight + sum(
            {child.token: self._usual_weight(child) for child in children}.values()
        )

    def _is_running_text(
        self, children: list[Element], same_label: list[Element]
    ) -> bool:
        """Return whether the children form one body of text: they include prose, or their number varies."""
        prose = {child for child in children if child.tag in _PROSE_TAGS}
        has_prose = any(
            block.element in prose and block.token not in self._template
            for block in self._page.blocks
        )
        return (
            has_prose or len({self._class_of(child.token) for child in same_label}) > 1
        )

    def _headlines_before(
        self, first_block: TextBlock, slot_elements: set[Element]
    ) -> list[TextBlock]:
        """Return the non-template <h1> blocks that precede `first_block`.

        A heading in boilerplate outside the slot counts only if the template shows that it varies by page.
        """
        eligible = slot_elements | _collect_subtrees(
            self._page, self._page.elements[:1], self._furniture
        )
        return [
            block
            for block in self._page.blocks[: self._page.blocks.index(first_block)]
            if block.element.tag == "h1"
            and block.token not in self._template
            and (block.element in eligible or block.element.token in self._template)
        ]

    def _class_of(self, token: int) -> int | None:
        return self._template[token].token_class if token in self._template else None

    def _usual_weight(self, element: Element) -> float:
        return (
            self._template[element.token].weight
            if element.token in self._template
            else self._weights[element]
        )

    def _claim(self, element: Element) -> float:
        weight = self._usual_weight(element)
        return _LANDMARK_WEIGHT * (weight + 1) if element in self._marked else weight

    def _is_fixed(self, block: TextBlock) -> bool:
        """Return whether a block occurs wherever its element does, unlike a line that articles merely share."""
        class_id = self._class_of(block.token)
        return (
            class_id is not None
            and class_id == self._class_of(block.element.token)
            and block.element.tag != "h1"
        )

    def _is_menu_entry(self, block: TextBlock) -> bool:
        plain_length = max(block.plain, self._usual_weight(block.element))
        return plain_length < _MENU_PLAIN_SHARE * len(
            block.text
        ) and block.element.tag not in ("h1", *_PROSE_TAGS)


def _furniture(page: Page) -> set[Element]:
    """Return the boilerplate elements: those marked `barred` and those flagged by name.

    The name is ignored for non-header elements that contain a landmark and most of the page's text. A weak name
    signal is also ignored for mostly plain text inside an article or next to prose.
    """
    plain_lengths = Counter()
    link_lengths = Counter()
    prose_parents = set()
    for block in page.blocks:
        plain_lengths[block.element] += block.plain
        link_lengths[block.element] += len(block.text) - block.plain
        if block.element.tag in _PROSE_TAGS and block.element.parent.tag not in (
            "",
            "body",
        ):
            prose_parents.add(block.element.parent)
    articles = [element for element in page.elements if element.tag == "article"]
    landmarks = {
        *articles[:1],
        *(element for element in page.elements if element.tag in ("h1", "main")),
    }
    content = _collect_subtrees(page, [*articles, *landmarks, *prose_parents], set())
    for element in reversed(page.elements[1:]):
        if not element.barred:
            plain_lengths[element.parent] += plain_lengths[element]
            link_lengths[element.parent] += link_lengths[element]
            if element in landmarks:
                landmarks.add(element.parent)

    def is_boilerplate(element: Element) -> bool:
        if (
            element.naming == BoilerplateSignal.HINTS
            and element in content
            and plain_lengths[element] >= link_lengths[element]
        ):
            return False
        return not (
            element in landmarks
            and 2 * plain_lengths[element] > plain_lengths[page.elements[0]]
            and element.tag != "header"
        )

    return {
        element
        for element in page.elements
        if element.barred or (element.naming and is_boilerplate(element))
    }


def _collect_subtrees(
    page: Page, roots: list[Element], excluded: set[Element]
) -> set[Element]:
    """Return `roots` and their descendants, without descending into `excluded` elements."""
    visited = set(roots)
    for element in page.elements:
        if element.parent in visited and element not in excluded:
            visited.add(element)
    return visited
