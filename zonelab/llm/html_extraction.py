"""Main-text extraction from web pages, based on line-block text density.

Stripping the markup turns a page into a list of lines: one per text block, with blank lines in
place of markup. Text lengths are summed over a sliding window of these lines. The sum rises sharply
where an article begins and drops to zero where it ends, and the text between those two points is
extracted.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.llm.batches import TextBatch, batched_text_udf
from zonelab.llm.columns import sanitize_text
from zonelab.llm.page_lines import TEXT_PARAGRAPHS, Line, page_lines

WINDOW_LINES = 3
START_THRESHOLD_CHARS = 80

# A span's score is its length, multiplied by these factors if it is body text with a headline and
# if it is an article, respectively.
HEADLINE_FACTOR, ARTICLE_FACTOR = 32, 4

# A span scoring below this fraction of the top score is treated as side content and dropped.
MIN_CANDIDATE_RATIO = 0.5


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    window_lines: int = WINDOW_LINES,
    threshold_chars: int = START_THRESHOLD_CHARS,
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``.

    The text has one line per block, with character references decoded and whitespace collapsed to
    single spaces. Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    user comments are removed. No shuffle is required.

    Pages of any length and depth are parsed in full, in linear time, and may be malformed. A page
    that is null, empty or has no article yields an empty string. Rows are processed independently,
    including duplicates and rows with nulls in other columns, and empty input gives empty output.
    The new columns replace any with the same names.
    """

    def extract(batch: TextBatch) -> pa.Array:
        texts = [
            main_text(page, window_lines, threshold_chars)
            for page in batch.strings.to_pylist()
        ]
        return pa.array(texts, pa.string())

    text = batched_text_udf(lambda: extract, "string")(sanitize_text(html_column))
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(
    page: str,
    window_lines: int = WINDOW_LINES,
    threshold_chars: int = START_THRESHOLD_CHARS,
) -> str:
    """Extract the main text of one page from its text-dense spans.

    The threshold is capped at the length of the longest line not marked as boilerplate. If there
    are several spans, those scoring far below the best are dropped, and those with comparable
    scores are all kept.
    """
    lines = page_lines(page)
    max_length = max((line.length for line in lines if not line.is_marked), default=0)
    lengths = [line.length for line in lines]
    threshold = min(max_length or threshold_chars, threshold_chars)
    spans = [
        lines[line_slice]
        for line_slice in surges_and_dives(lengths, window_lines, threshold)
    ]
    scores = [_score_span(span) for span in spans]
    min_score = MIN_CANDIDATE_RATIO * max(scores, default=0)
    selected_spans = (span for span, score in zip(spans, scores) if score >= min_score)
    return "\n".join(line.text for span in selected_spans for line in span if line.text)


def surges_and_dives(
    lengths: Sequence[float], window_lines: int, threshold: float
) -> Iterator[slice]:
    """Yield spans of lines whose sliding-window sum stays positive and reaches ``threshold``."""
    window_sums = [
        sum(lengths[start : start + window_lines]) for start in range(len(lengths))
    ]
    for has_text, run in groupby(range(len(window_sums)), lambda i: window_sums[i] > 0):
        indices = list(run)
        if has_text and max(window_sums[i] for i in indices) >= threshold:
            yield slice(next(i for i in indices if lengths[i]), indices[-1] + 1)


def _score_span(span: Sequence[Line]) -> float:
    is_article = any(line.in_article for line in span)
    is_body_text = (
        is_article or sum(line.is_paragraph for line in span) >= TEXT_PARAGRAPHS
    )
    has_headline = is_body_text and any(line.is_headline for line in span)
    length = sum(line.length for line in span)
    return length * HEADLINE_FACTOR**has_headline * ARTICLE_FACTOR**is_article
