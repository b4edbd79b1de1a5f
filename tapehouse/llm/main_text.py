"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.article import select_main_blocks
from tapehouse.llm.batches import (
    Columns,
    map_batches,
    map_cogroups,
    lengths_to_offsets,
    small_batches,
)
from tapehouse.llm.frames import sanitize_text
from tapehouse.llm.host_repeats import HostBins, RepeatRules, TokenStream
from tapehouse.llm.html_blocks import BLOCKS_TYPE, Block, parse_page_blocks

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)"


@dataclass(frozen=True)
class ExtractionRules:
    """Thresholds for classifying blocks as repeated or template content.

    A block is repeated if repeated token runs cover at least ``min_cover`` of its words. It is template content if
    that coverage comes from runs found on at least ``template_share`` of the host's pages and on at least
    ``template_pages`` pages.
    """

    repeats: RepeatRules = RepeatRules()
    min_cover: float = 0.8
    template_share: float = 0.75
    template_pages: int = 4


def extract_main_text(
    pages: DataFrame, rules: ExtractionRules = ExtractionRules()
) -> DataFrame:
    """Extract each page's article ``text``, one block per line, from ``page_id``, ``url`` and the full ``html``.

    Per-host suffix arrays find runs of tags and words shared by distinct pages. Blocks covered by these runs are
    boilerplate. The element with the most remaining text is the article body, and its unique blocks are kept.
    Repetition alone would misclassify two cases. Comments and rotating ads are unique, so they are removed based on
    their markup. Syndicated articles and quotations are repeated, so body paragraphs are removed only if they are
    part of the host's template.

    Returns ``page_id``, ``url``, ``text``, ``n_chars``, ``n_blocks`` and ``n_repeated_blocks``; other input columns
    are ignored. Page text is shuffled once, and no task holds more than one bin of pages.

    Null or empty pages yield empty text. Malformed, deeply nested or very long markup is parsed in full. Pages without
    a host are grouped as one host. Each input row produces one output row, but duplicate rows count as one page. Ties
    between candidate bodies go to the first. A page keeps its text if most of its host's pages are duplicates of it.
    Empty input gives empty output.
    """
    url = F.col("url").cast("string")
    html = sanitize_text("html")
    host_hash = F.xxhash64(
        F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1))
    )
    page_hash = F.xxhash64("page_id", url, html)
    keyed_df = pages.select(
        "page_id",
        url.alias("url"),
        html.alias("html"),
        host_hash.alias("host"),
        page_hash.alias("page"),
    )
    bins = HostBins(keyed_df, rules.repeats)

    # All three passes group the same rows by bin, so they reuse a single shuffle.
    id_schema = f"page_id {keyed_df.dtypes[0][1]}, url string"
    binned_df = bins.deal(
        map_batches(
            keyed_df,
            _parse_pages,
            f"{id_schema}, host long, page long, blocks {BLOCKS_TYPE}",
        )
    )
    schema = (
        f"{id_schema}, text string, n_chars long, n_blocks long, n_repeated_blocks long"
    )
    return map_cogroups(
        binned_df,
        bins.repeated_runs(binned_df),
        "bin",
        partial(_extract_articles, rules),
        schema,
    )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in small_batches(batches, "html"):
        blocks = [parse_page_blocks(html) for html in batch["html"].to_pylist()]
        yield {"blocks": blocks, **{name: batch[name] for name in batch.column_names}}


def _extract_articles(
    rules: ExtractionRules, pages: pa.Table, repeats: pa.Table
) -> Columns:
    block_lists = pages["blocks"].combine_chunks()
    blocks = list(
        map(
            Block,
            *(
                field.to_numpy(zero_copy_only=False).tolist()
                for field in block_lists.flatten().flatten()
            ),
        )
    )
    frequencies = _compute_block_frequencies(
        rules, pages, repeats, len(blocks)
    ).tolist()
    page_slices = [
        slice(*bounds)
        for bounds in pairwise(
            lengths_to_offsets(block_lists.value_lengths().to_numpy())
        )
    ]
    texts = [
        "\n".join(select_main_blocks(blocks[page_slice], frequencies[page_slice]))
        for page_slice in page_slices
    ]
    return {
        "page_id": pages["page_id"],
        "url": pages["url"],
        "text": texts,
        "n_chars": list(map(len, texts)),
        "n_blocks": block_lists.value_lengths().to_pylist(),
        "n_repeated_blocks": [
            sum(map(bool, frequencies[page_slice])) for page_slice in page_slices
        ],
    }


def _compute_block_frequencies(
    rules: ExtractionRules, pages: pa.Table, repeats: pa.Table, n_blocks: int
) -> np.ndarray:
    """Return the :class:`~tapehouse.llm.article.BlockFrequency` of every block in ``pages``."""
    run_length = rules.repeats.min_tokens
    stream = TokenStream(pages, run_length)
    n_words = np.bincount(stream.block[stream.is_word], minlength=n_blocks)

    def is_covered(starts: np.ndarray) -> np.ndarray:
        in_run = np.zeros(len(stream.block), bool)
        in_run[starts[:, None] + np.arange(run_length)] = True
        return (
            np.bincount(stream.block[in_run & stream.is_word], minlength=n_blocks)
            >= rules.min_cover * n_words
        )

    starts, run_indices = stream.find(repeats["run"])
    min_pages = np.maximum(
        rules.template_share * repeats["host_pages"].to_numpy(), rules.template_pages
    )
    template_starts = starts[(repeats["n_pages"].to_numpy() >= min_pages)[run_indices]]

    # If all of a page's runs look like template runs, the host is mostly duplicates of that page. Do not treat its
    # content as a template.
    n_runs, n_template_runs = (
        np.bincount(stream.page[positions], minlength=len(pages))
        for positions in (stream.starts, template_starts)
    )
    template_starts = template_starts[
        (n_template_runs < n_runs)[stream.page[template_starts]]
    ]
    return is_covered(starts).astype(int) + is_covered(template_starts)
