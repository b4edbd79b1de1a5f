"""Extract a page's main content, using how often each block occurs across pages of the same host."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from enum import IntEnum

from tapehouse.llm.html_blocks import CELL, PLAIN, Block


class BlockFrequency(IntEnum):
    """How often a block's text occurs across its host's pages."""

    UNIQUE, REPEATED, TEMPLATE = range(3)


# Per-character weights used to locate the article body, indexed by BlockFrequency.
_WEIGHTS = (1.0, 0.5, 0.01)

# Weight multipliers for text inside the page's only article element and inside the headline's container.
_ARTICLE_FACTOR, _HEADLINE_FACTOR = 4, 3


def select_main_blocks(blocks: Sequence[Block], freqs: Sequence[int]) -> list[str]:
    """Return the text of the article's blocks, given the :class:`BlockFrequency` of each block.

    Blocks styled like the anchor (the body's highest-weighted block) are kept unless they are template text. Other
    body blocks are kept if unique, except in a trailing section that also contains repeated text, such as comments.
    """
    candidates = {
        idx: block
        for idx, block in enumerate(blocks)
        if not (block.is_furniture or block.is_links)
    }
    if not candidates:
        return []
    anchor_idx = _find_body_anchor(candidates, freqs)
    anchor = blocks[anchor_idx]
    is_duplicate = freqs[anchor_idx] != BlockFrequency.UNIQUE
    headline_idx = _find_headline(blocks[: anchor_idx + 1], freqs)

    def is_in_body(block: Block) -> bool:
        return (
            block.article == anchor.article
            if anchor.article
            else _is_nested_in(anchor, block)
        )

    def is_main_text(idx: int, block: Block) -> bool:
        if block.box_kind != anchor.box_kind or block.style not in (
            PLAIN,
            anchor.style,
        ):
            return False
        if anchor.article or is_in_body(block):
            return is_in_body(block)
        if (
            headline_idx is not None
            and blocks[headline_idx].box
            and _is_nested_in(blocks[headline_idx], anchor)
        ):
            return _is_nested_in(blocks[headline_idx], block)
        return is_duplicate or freqs[idx] == BlockFrequency.UNIQUE

    main_text = {idx for idx, block in candidates.items() if is_main_text(idx, block)}
    secondary = {
        idx for idx, block in candidates.items() if is_in_body(block)
    } - main_text
    cells = {idx for idx in secondary if blocks[idx].style == CELL}
    end_idx = max(main_text)
    trailing = {
        idx
        for idx in secondary - cells
        if idx > end_idx and blocks[idx].box not in (anchor.box, anchor.article)
    }
    eligible = (
        secondary - trailing
        if not is_duplicate and any(freqs[idx] for idx in trailing)
        else secondary
    )
    extra_text = {
        idx
        for idx in eligible
        if freqs[idx] == freqs[anchor_idx] or (idx < end_idx and not freqs[idx])
    }

    # If even the anchor block of an article element occurs on most pages, those pages are near-duplicates.
    max_freq = max(
        BlockFrequency.REPEATED,
        freqs[anchor_idx] if anchor.article else BlockFrequency.UNIQUE,
    )
    selected = main_text | cells | extra_text | {headline_idx}
    return [
        block.text
        for idx, block in enumerate(blocks)
        if idx in selected and freqs[idx] <= max_freq
    ]


def _is_nested_in(outer: Block, block: Block) -> bool:
    return outer.box <= block.box <= outer.box_end


def _find_body_anchor(candidates: dict[int, Block], freqs: Sequence[int]) -> int:
    """Return the index of the highest-weighted block in the container with the highest total weight."""
    headlines = [
        block
        for idx, block in candidates.items()
        if block.heading == 1 and freqs[idx] < BlockFrequency.TEMPLATE
    ]
    has_one_article = len({block.article for block in candidates.values()} - {0}) == 1
    weights, box_weights = {}, Counter()
    for idx, block in candidates.items():
        weight = len(block.text) * _WEIGHTS[freqs[idx]]
        weight *= _ARTICLE_FACTOR if block.article and has_one_article else 1
        weight *= (
            _HEADLINE_FACTOR if headlines and _is_nested_in(headlines[0], block) else 1
        )
        weights[idx] = weight
        box_weights[block.box] += weight
    body_box = max(box_weights, key=box_weights.get)
    return max(
        (idx for idx, block in candidates.items() if block.box == body_box),
        key=weights.get,
    )


def _find_headline(blocks: Sequence[Block], freqs: Sequence[int]) -> int | None:
    """Return the index of the last block's headline: the nearest h1, or else a heading just before its container.

    An h1 separated from the block by a navigation menu, or repeated in a page header, is treated as the site name.
    """
    anchor, crossed_menu = blocks[-1], False
    for idx, block in reversed(list(enumerate(blocks))):
        if block.heading == 1:
            is_site_name = crossed_menu or (
                block.is_furniture and freqs[idx] != BlockFrequency.UNIQUE
            )
            if block.article == anchor.article != 0 or not is_site_name:
                return idx
            break
        crossed_menu |= block.is_links and not (
            anchor.box and _is_nested_in(anchor, block)
        )
    prev_idx = (
        next(idx for idx, block in enumerate(blocks) if _is_nested_in(anchor, block))
        - 1
    )
    return (
        prev_idx
        if prev_idx >= 0
        and blocks[prev_idx].heading > 1
        and freqs[prev_idx] == BlockFrequency.UNIQUE
        else None
    )
