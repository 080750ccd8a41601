"""Extract the main text of web pages using tag-path ratios.

The method follows Wu et al., "Web News Extraction via Path Ratios" (2013): the blocks of an
article share a few tag paths, and those paths have far more text and punctuation per block than
the paths of menus and notices. Each page is processed independently, so no shuffle is needed.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length, make_valid_utf8

from layerlake.llm.html_blocks import TextBlock, ParsedPage, TagPath
from layerlake.llm.html_outline import Outline

# Clause and sentence punctuation in Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION_PATTERN = re.compile("[.,;:!?،؟।。，、！？]")

# Per-level decay factors for propagating ratios through the tree: downward, downward into a
# separate container, upward inside an article, and upward anywhere else.
_DECAY_DOWN = 0.9
_DECAY_INTO_CONTAINER = 0.25
_DECAY_UP_IN_ARTICLE = 0.8
_DECAY_UP = 0.15

Ratios = dict[TagPath, float]


def extract_main_text(
    pages: DataFrame, html_col: str = "html", threshold: float = 0.4
) -> DataFrame:
    """Replace `html_col` with the extracted main `text` and its length in code points, `n_chars`.

    All rows are preserved, including duplicates, and existing `text` and `n_chars` columns are
    overwritten. Null or empty HTML, or a page without an article, yields empty text. Empty input
    returns an empty result. See `main_text` for details.
    """
    extracted_df = pages.withColumn("text", main_text(pages[html_col], threshold))
    return extracted_df.drop(*{html_col} - {"text"}).withColumn(
        "n_chars", length("text").cast("long")
    )


def main_text(html: Column, threshold: float = 0.4) -> Column:
    """Return the newline-joined blocks whose tag path scores at least `threshold` times the page's top score.

    Character references are decoded and whitespace within a block is collapsed. Tied paths are all
    kept. Pages are parsed in full regardless of length, nesting depth or malformed markup.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [extract_page_text(page.as_py() or "", threshold) for page in batch],
                pa.string(),
            )

    return extract(make_valid_utf8(html))


def extract_page_text(html: str, threshold: float = 0.4) -> str:
    """Extract the main text of one page.

    Paths are scored by the geometric mean of their smoothed length and punctuation ratios. Blocks
    are kept if their path scores at least `threshold` times the top score.
    """
    page = ParsedPage(html)
    outline = Outline(page)
    length_ratios, punctuation_ratios = _path_ratios(page.blocks, outline.weights)
    smoothed_length, smoothed_punctuation = (
        _smooth_ratios(ratios, page.paths, outline)
        for ratios in (length_ratios, punctuation_ratios)
    )
    scores = {
        path: sqrt(smoothed_length[path] * smoothed_punctuation[path])
        for path in length_ratios
    }
    cutoff = threshold * max(scores.values(), default=0)
    return "\n".join(
        block.text for block in page.blocks if scores.get(block.path, -1) >= cutoff
    )


def _path_ratios(blocks: Sequence[TextBlock], weights: Ratios) -> tuple[Ratios, Ratios]:
    """Compute text length and punctuation ratios, skipping paths with zero weight or high link density.

    Totals are divided by the square root of the block count, giving the geometric mean of total and
    average, so that neither one long notice nor many short labels outweigh an article. Blocks
    spread over many parent elements, such as comments, are down-weighted in the same way.
    """
    blocks_by_path = defaultdict(list)
    for block in blocks:
        if weights[block.path]:
            blocks_by_path[block.path].append(block)
    length_ratios, punctuation_ratios = {}, {}
    for path, path_blocks in blocks_by_path.items():
        total_chars = sum(len(block.text) for block in path_blocks)
        link_chars = (
            0
            if path.tag == "h1" and path.in_article
            else sum(block.link_chars for block in path_blocks)
        )
        if 3 * link_chars <= 2 * total_chars:
            scale = weights[path] / sqrt(
                len(path_blocks) * max(path.parent.elements if path.parent else 1, 1)
            )
            length_ratios[path] = scale * (total_chars - link_chars)
            punctuation_ratios[path] = scale * sum(
                1 + len(_PUNCTUATION_PATTERN.findall(block.text))
                for block in path_blocks
            )
    return length_ratios, punctuation_ratios


def _smooth_ratios(
    ratios: Ratios, paths: Sequence[TagPath], outline: Outline
) -> Ratios:
    """Smooth each path's ratio by adding those of all other paths, decayed by tree distance.

    This boosts headings, lists and quotations located among an article's paragraphs.
    """
    from_children = dict.fromkeys(paths, 0.0)
    to_parent = {}
    for path in reversed(paths[1:]):
        decay = (
            _DECAY_UP_IN_ARTICLE
            if path.parent.in_article or path.parent in outline.stories
            else _DECAY_UP
        )
        to_parent[path] = ratios.get(path, 0.0) + decay * from_children[path]
        from_children[path.parent] += to_parent[path]
    smoothed = {paths[0]: ratios.get(paths[0], 0.0) + from_children[paths[0]]}
    for path in paths[1:]:
        is_container = path.is_named_box or (path.is_layout_box and bool(path.children))
        decay = (
            _DECAY_INTO_CONTAINER
            if is_container and path not in outline.around_headline
            else _DECAY_DOWN
        )
        from_parent = decay * max(smoothed[path.parent] - to_parent[path], 0.0)
        smoothed[path] = ratios.get(path, 0.0) + from_children[path] + from_parent
    return smoothed
