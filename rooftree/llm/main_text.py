"""Extract the main text of a web page as its maximum-scoring subsequence (Pasternack and Roth, "Extracting Article Text
from the Web with Maximum Subsequence Segmentation", 2009).

Words have positive scores and tags negative ones. A single linear scan finds the span with the highest sum. Weights
are learned from labelled pages: a word scores the fraction of words with the same feature that were content, and a tag
scores the log of the fraction of tags with the same feature that were inside content. `page_runs` defines the features.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.blocks import Blocks, Columns, map_blocks, map_texts, sanitize_text
from rooftree.llm.markup import Page
from rooftree.llm.page_runs import CLUES, Run, page_runs
from rooftree.llm.sampling import bounded_sample
from rooftree.llm.stored import stored_briefly
from rooftree.operators.sizes import shuffle_partitions

MAX_TRAINING_PAGES = 2_000

# Candidate multipliers for the tag cost. Ties go to the earlier candidate.
TAG_COSTS = (1.0, 2.0, 0.5, 4.0, 0.25)

# Prior fraction of the words and tags in each zone that are content.
PRIOR_SHARES = {
    (unit, zone): share
    for zone, shares in {
        "article": (0.99, 0.99),
        "links": (0.05, 0.2),
        "titled": (0.95, 0.95),
        "outside": (0.1, 0.1),
        "cleaned": (0.9, 0.7),
        "plain": (0.8, 0.4),
    }.items()
    for unit, share in zip(("word", "tag"), shares)
}

# Each labelled page is featurized with each set of markup hints, so the weights also cover pages with fewer hints.
CLUE_SETS = (CLUES, {"furniture", "headline"}, {"furniture"}, {"headline"}, set())

# Pseudocount used to smooth each estimate toward the next coarser one.
PRIOR_STRENGTH = 20

BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class Weights:
    """The learned content fraction for each `Run` feature and for each (unit, zone) pair."""

    shares: Mapping[tuple[str, ...], float] = field(default_factory=PRIOR_SHARES.copy)
    tag_cost: float = TAG_COSTS[0]

    def weight(self, feature: tuple[str, str, str]) -> float:
        share = self.shares.get(feature) or self.shares[feature[:2]]
        return share if feature[0] == "word" else self.tag_cost * math.log(share)

    def best_region(self, runs: Sequence[Run]) -> slice:
        return max_sum_subarray([self.weight(run.feature) * run.count for run in runs])


def max_sum_subarray(scores: Iterable[float]) -> slice:
    """Return the slice with the highest sum: the first and shortest on ties, or empty if no score is positive."""
    best_sum = 0.0
    best_slice = slice(0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, end
        elif running_sum > best_sum:
            best_sum = running_sum
            best_slice = slice(start, end)
    return best_slice


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add a `text` column with the main text of each full `html` page, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    Two consecutive line breaks also end a block. A page that is null, empty, or contains only boilerplate and links
    yields an empty string. Duplicate rows are kept. An existing `text` column is replaced; other columns are preserved,
    including nulls. Empty input yields empty output.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [main_text(html, weights) for html in batch.to_pylist()], pa.string()
            )

    return pages.withColumn("text", map_texts("html", extract, "string"))


def main_text(html: str, weights: Weights) -> str:
    runs = page_runs(Page(html))
    text_runs = [run for run in runs[weights.best_region(runs)] if run.text]
    only_links = all(run.feature[1] == "links" for run in text_runs)
    return "" if only_links else BLOCK_SEPARATOR.join(run.text for run in text_runs)


def learn_weights(
    pages: DataFrame,
    content_col: str | None = None,
    max_pages: int = MAX_TRAINING_PAGES,
) -> Weights:
    """Fit the weights on a sample of at most `max_pages` labelled pages.

    `content_col` holds the main text of each `html`, one block per line. If it is omitted, labels come from explicit
    article markup. Unlabelled pages are skipped, and the prior weights are returned if no page has a label.
    """
    label = F.col(content_col) if content_col else F.lit(None).cast("string")
    examples = pages.select(sanitize_text("html").alias("html"), label.alias("content"))
    sample = bounded_sample(
        examples.dropna(subset="content") if content_col else examples,
        "html",
        max_pages,
    )
    n_partitions = min(
        shuffle_partitions(pages.sparkSession), math.ceil(max_pages / 100)
    )
    with stored_briefly(sample, "labelled-pages") as stored_sample:
        labelled_pages = stored_sample.repartition(n_partitions)
        weights = Weights(_estimate_content_shares(labelled_pages))
        return replace(weights, tag_cost=_best_tag_cost(labelled_pages, weights))


def _estimate_content_shares(labelled_pages: DataFrame) -> dict[tuple[str, ...], float]:
    def count_features(batches: Blocks) -> Iterator[Columns]:
        total_counts = Counter()
        content_counts = Counter()
        for runs, labels in _training_examples(batches):
            for run, is_content in zip(runs, labels):
                total_counts[run.feature] += run.count
                content_counts[run.feature] += run.count * is_content
        yield list(total_counts), list(total_counts.values()), [
            content_counts[feature] for feature in total_counts
        ]

    # Safe to collect: there are only a few dozen features, regardless of the input.
    counts = map_blocks(
        labelled_pages, count_features, "feature array<string>, seen long, inside long"
    )
    totals = {
        tuple(feature): sums
        for feature, *sums in counts.groupBy("feature").sum("seen", "inside").collect()
    }

    def estimate_share(prefix: tuple[str, ...], prior: float) -> float:
        n_total, n_content = np.sum(
            [
                (0, 0),
                *(sums for key, sums in totals.items() if key[: len(prefix)] == prefix),
            ],
            axis=0,
        )
        return float((n_content + PRIOR_STRENGTH * prior) / (n_total + PRIOR_STRENGTH))

    zone_shares = {
        zone: estimate_share(zone, prior) for zone, prior in PRIOR_SHARES.items()
    }
    return zone_shares | {
        feature: estimate_share(feature, zone_shares[feature[:2]]) for feature in totals
    }


def _best_tag_cost(labelled_pages: DataFrame, weights: Weights) -> float:
    """Return the tag cost that misclassifies the fewest words in the labelled pages."""
    candidates = [replace(weights, tag_cost=cost) for cost in TAG_COSTS]

    def count_errors(batches: Blocks) -> Iterator[Columns]:
        errors = np.zeros(len(candidates), np.int64)
        for runs, labels in _training_examples(batches):
            gains = [
                bool(run.text) * (run.count if label else -run.count)
                for run, label in zip(runs, labels)
            ]
            max_gain = sum(gain for gain in gains if gain > 0)
            errors += [
                max_gain - sum(gains[candidate.best_region(runs)])
                for candidate in candidates
            ]
        yield np.arange(len(candidates)), errors

    totals = (
        map_blocks(labelled_pages, count_errors, "candidate long, mistakes long")
        .groupBy("candidate")
        .sum("mistakes")
    )
    return TAG_COSTS[
        min(((errors, index) for index, errors in totals.collect()), default=(0, 0))[1]
    ]


def _training_examples(batches: Blocks) -> Iterator[tuple[list[Run], list[bool]]]:
    """Yield the runs and their labels for each labelled page, once per hint set in `CLUE_SETS`."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        page = Page(row["html"])
        if row["content"] is not None:
            content_texts = {
                " ".join(line.split()) for line in row["content"].splitlines()
            } - {""}
        elif not (
            content_texts := {
                run.text
                for run in page_runs(page)
                if run.feature[:2] == ("word", "article")
            }
        ):
            continue
        for runs in (page_runs(page, hints) for hints in CLUE_SETS):
            yield runs, _label_content_runs(runs, content_texts)


def _label_content_runs(runs: Sequence[Run], content_texts: set[str]) -> list[bool]:
    """Label as content the runs matching `content_texts`, all tags between them, and the surrounding article tags."""
    matches = [index for index, run in enumerate(runs) if run.text in content_texts]
    if not matches:
        return [False] * len(runs)
    article_tag_mask = [
        not run.text and run.feature[1] in ("article", "titled") for run in runs
    ]
    bounds = [
        -1,
        *(
            index
            for index, is_article_tag in enumerate(article_tag_mask)
            if not is_article_tag
        ),
        len(runs),
    ]
    lower, upper = (
        bounds[bounds.index(matches[0]) - 1],
        bounds[bounds.index(matches[-1]) + 1],
    )
    # Always include the opening tags of the first block and the closing tags of the last.
    lower, upper = min(lower, matches[0] - 2), max(upper, matches[-1] + 2)
    return [
        run.text in content_texts if run.text else lower < index < upper
        for index, run in enumerate(runs)
    ]
