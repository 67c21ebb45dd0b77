"""Extract the main text of web pages using line-block text density.

Stripping the markup turns a page into a list of lines: one per block, with blank lines at layout boundaries.
A sliding-window sum over these lines gives a density curve that surges where the article begins and drops to
zero where it ends. The lines between those points are the main text (based on Chen Xin, 2010).
"""

from dataclasses import dataclass
from itertools import accumulate, compress, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from remitlens.llm.batches import apply_arrow_kernel
from remitlens.llm.columns import sanitize_utf8
from remitlens.llm.markup import Line, strip_markup

_ARTICLE_CONTAINER_SHARE = 1 / 3


@dataclass(frozen=True)
class LineBlockConfig:
    """Sliding-window size, in lines, and density thresholds for main text extraction.

    A region counts as content if its density reaches both ``surge_chars`` and ``surge_share`` of the page's peak.
    The peak region always qualifies, so very short articles are still found. Text outside the article container,
    if there is one, is scaled by ``outside_weight`` so that a long reader comment is not mistaken for content.
    """

    window: int = 3
    surge_chars: int = 120
    surge_share: float = 0.4
    outside_weight: float = 0.02

    def extract(self, html: str) -> str:
        """Extract the main text from a single page."""
        lines = strip_markup(html, gap=self.window)
        return "\n".join(line.text for line in lines[self.locate(lines)] if line.text)

    def distribution(self, lines: list[Line]) -> list[int]:
        """Return the total weight of the trailing window ending at each line."""
        factors = (
            1 if in_container else self.outside_weight
            for in_container in _article_container_mask(lines)
        )
        prefix_sums = [0] * self.window + list(
            accumulate(int(line.weight * x) for line, x in zip(lines, factors))
        )
        return [
            end_sum - start_sum
            for start_sum, end_sum in zip(prefix_sums, prefix_sums[self.window :])
        ]

    def locate(self, lines: list[Line]) -> slice:
        """Return the slice of lines from the start of the first content region to the end of the last."""
        densities = self.distribution(lines)
        regions = [
            list(region)
            for has_text, region in groupby(
                range(len(lines)), lambda i: densities[i] > 0
            )
            if has_text
        ]
        if not regions:
            return slice(0, 0)
        peak = max(densities)
        threshold = min(peak, max(self.surge_chars, self.surge_share * peak))
        content_regions = [
            region
            for region in regions
            if max(densities[i] for i in region) >= threshold
        ]
        # Headlines are too short to reach the threshold, so include the last one before the first content region ends.
        headlines = [
            i for i in range(content_regions[0][-1] + 1) if lines[i].is_headline
        ]
        start = min([content_regions[0][0], *headlines[-1:]])
        return slice(start, max(i for i in content_regions[-1] if lines[i].weight) + 1)


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    config: LineBlockConfig = LineBlockConfig(),
) -> DataFrame:
    """Add ``text``: the article's blocks in page order, one per line, with markup and boilerplate removed.

    Character references are decoded and whitespace within a block is collapsed. Null pages and pages without
    an article yield an empty string. Malformed markup is tolerated, and runtime is linear in the page size.
    """

    def kernel(batch: pa.Array) -> list[list[str]]:
        return [[config.extract(page) for page in batch.to_pylist()]]

    return apply_arrow_kernel(
        pages, sanitize_utf8(html_col), "text string", lambda: kernel
    )


def _article_container_mask(lines: list[Line]) -> list[bool]:
    """Return a mask of the lines inside the article container, or all True if no container is found.

    Prefer an article element that contains the headline. Otherwise fall back to an article element or the
    headline's parent, provided it contains a large enough share of the text.
    """
    in_article = [line.in_article for line in lines]
    total_weight = sum(line.weight for line in lines)
    if any(line.in_article and line.is_headline for line in lines):
        return in_article
    for mask in (in_article, [line.beside_headline for line in lines]):
        if (
            sum(line.weight for line in compress(lines, mask) if not line.is_headline)
            > _ARTICLE_CONTAINER_SHARE * total_weight
        ):
            return mask
    return [True] * len(lines)
