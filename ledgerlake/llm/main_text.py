"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Each word scores the probability that words with its feature are main text. Each tag scores minus ``tag_cost`` times
the probability that tags with its feature lie outside the main text. A linear scan finds the contiguous region with
the highest sum (Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation",
2009). The result is the text blocks overlapping that region, excluding nested boilerplate and link-only blocks.

The probabilities are estimated from labelled pages, with priors covering the features that those pages lack.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from ledgerlake.llm.batches import computed, split_batch
from ledgerlake.llm.documents import seeded_sample, sanitise_text
from ledgerlake.llm.html_tokens import BOILERPLATE_ZONES, Token, tokenize

Feature = tuple[bool, str, str]
"""A token's (is_tag, zone, kind)."""

# Prior probability that a token is in the main text: by zone, or by kind in the open zone.
_ZONE_PRIORS = {"article": 0.98, "dense": 0.98, "outside": 0.05, "furniture": 0.001}
_WORD_PRIORS = {"paragraph": 0.35, "heading": 0.9, "link": 0.05}
_TAG_PRIORS = {"inline": 0.98, "paragraph": 0.95, "heading": 0.9, "container": 0.3}
# Smoothing pseudo-count: each prior has the weight of this many labelled tokens.
_PRIOR_TOKENS = 50


def _prior(is_tag: bool, zone: str, kind: str) -> float:
    if zone == "insert":
        return _ZONE_PRIORS["article" if is_tag else "furniture"]
    if zone == "open" or (kind == "link" and not is_tag):
        return _TAG_PRIORS.get(kind, 0.85) if is_tag else _WORD_PRIORS.get(kind, 0.25)
    return _ZONE_PRIORS[zone]


@dataclass(frozen=True)
class PageModel:
    """Token scoring model. ``learned`` maps features to main-text probabilities. ``tag_cost`` is measured in words."""

    learned: dict[Feature, float] = field(default_factory=dict)
    tag_cost: float = 6.0

    def score(self, token: Token) -> float:
        feature = (token.text is None, token.zone, token.kind)
        probability = self.learned.get(feature) or _prior(*feature)
        return (
            self.tag_cost * (probability - 1)
            if token.text is None
            else token.words * probability
        )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the slice with the highest sum, or an empty one if no sum is positive. Ties go to the first and shortest."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, i + 1)
            best_sum = running_sum
    return best_slice


def _lines(tokens: Iterable[Token]) -> dict[int, str]:
    """Map line numbers to block text with whitespace collapsed, skipping boilerplate and link-only blocks."""
    text_tokens = (
        token for token in tokens if token.text and token.zone not in BOILERPLATE_ZONES
    )
    blocks = (
        (line, list(block_tokens))
        for line, block_tokens in groupby(text_tokens, attrgetter("line"))
    )
    return {
        line: " ".join("".join(token.text for token in block_tokens).split())
        for line, block_tokens in blocks
        if any(token.words and token.kind != "link" for token in block_tokens)
    }


def extract_article(html: str, model: PageModel) -> str:
    tokens = tokenize(html)
    selected_lines = {
        token.line for token in tokens[find_max_subarray(map(model.score, tokens))]
    }
    return "\n".join(
        _lines(token for token in tokens if token.line in selected_lines).values()
    )


def _extract_article_batch(pages: pa.Array, model: PageModel) -> pa.Array:
    return pa.array(
        [extract_article(html, model) for html in pages.to_pylist()], pa.string()
    )


def main_text(html: Column | str, model: PageModel) -> Column:
    """Extract a page's article text, one block per line in document order, with character references decoded.

    Pages are never truncated. Null, empty and boilerplate-only pages return an empty string. If several regions have
    the same score, the first is used.
    """
    return computed(
        partial(_extract_article_batch, model=model), "string", sanitise_text(html)
    )


def _extract_marked_texts(pages: pa.Array) -> pa.Array:
    articles = (
        (token for token in tokenize(html) if token.zone == "article")
        for html in pages.to_pylist()
    )
    return pa.array(
        ["\n".join(_lines(tokens).values()) for tokens in articles], pa.string()
    )


def label_by_markup(
    pages: DataFrame, max_pages: int = 2000, seed: int = 1
) -> DataFrame:
    """Build ``html`` and ``main_text`` training rows from an unlabelled crawl, using article markup as the label.

    Pages are drawn from a seeded sample of at most ``max_pages`` values of ``page_id``.
    """
    sampled_ids = broadcast(seeded_sample(pages, "page_id", max_pages, seed))
    sampled_pages = pages.select("page_id", "html").join(sampled_ids, "page_id")
    return sampled_pages.select(
        "html",
        computed(_extract_marked_texts, "string", sanitise_text("html")).alias(
            "main_text"
        ),
    )


def _label_features(
    tokens: list[Token], expected_texts: set[str]
) -> Iterator[tuple[Feature, bool, int]]:
    """Yield (feature, is_main, count) for each token, excluding the two tags that delimit the main text."""
    main_lines = {
        line for line, text in _lines(tokens).items() if text in expected_texts
    }
    if not main_lines:
        return
    first_line = min(main_lines)
    last_line = max(main_lines)
    span_indices = [
        i for i, token in enumerate(tokens) if first_line <= token.line <= last_line
    ]
    for i, token in enumerate(tokens):
        if token.text is not None:
            is_main = token.line in main_lines and token.zone not in BOILERPLATE_ZONES
            yield (False, token.zone, token.kind), is_main, token.words
        elif i not in (span_indices[0], span_indices[-1] + 1):
            yield (
                True,
                token.zone,
                token.kind,
            ), first_line <= token.line <= last_line, 1


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each page's features with and without its article markup, so the model also learns about unmarked pages."""
    total_counts, main_counts = Counter(), Counter()
    for page in (
        page
        for batch in batches
        for chunk in split_batch(batch)
        for page in chunk.to_pylist()
    ):
        expected_texts = {
            " ".join(line.split()) for line in page["main_text"].split("\n")
        }
        for trust_article in (True, False):
            for feature, is_main, count in _label_features(
                tokenize(page["html"], trust_article), expected_texts
            ):
                total_counts[feature] += count
                main_counts[feature] += count * is_main
    if rows := [
        (*feature, count, main_counts[feature])
        for feature, count in total_counts.items()
    ]:
        yield pa.record_batch(
            [*map(list, zip(*rows))], ["is_tag", "zone", "kind", "seen", "main"]
        )


def fit_page_model(
    labelled_pages: DataFrame, tag_cost: float = PageModel.tag_cost
) -> PageModel:
    """Fit a model on pages with ``html`` and ``main_text`` columns, where ``main_text`` has one block per line.

    A page is ignored if either column is null or empty, or if none of its labelled lines is found in the HTML. With no
    pages, the model uses the priors. Only one pair of counts per feature is collected to the driver.
    """
    pages = labelled_pages.select(
        *(sanitise_text(name).alias(name) for name in ("html", "main_text"))
    )
    counts = pages.mapInArrow(
        _count_features,
        "is_tag boolean, zone string, kind string, seen long, main long",
    )
    totals = counts.groupBy("is_tag", "zone", "kind").sum("seen", "main").collect()
    probabilities = {
        tuple(feature): (main_count + _PRIOR_TOKENS * _prior(*feature))
        / (total_count + _PRIOR_TOKENS)
        for *feature, total_count, main_count in totals
    }
    return PageModel(probabilities, tag_cost)
