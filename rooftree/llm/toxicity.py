"""Score document toxicity per category with a classifier chain trained on labelled documents.

Every word and stem in the labelled sample is a candidate feature, and only the L1 penalty determines which get a
nonzero weight. Feature counts stay in a Spark table. During training, Spark repeatedly computes the loss gradient for
each feature and adds those whose gradient exceeds the penalty to the active set, until none remain. The trained chain
then scores each full text without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.arrays import lengths_to_offsets, run_offsets
from rooftree.llm.blocks import (
    ROW_OVERHEAD_BYTES,
    Blocks,
    Columns,
    map_blocks,
    map_texts,
    select_texts,
)
from rooftree.llm.classifier_chain import (
    LASSO,
    Input,
    ChainLink,
    fit_chain,
    predict_chain,
)
from rooftree.llm.sampling import bounded_sample
from rooftree.llm.stored import stored_briefly
from rooftree.llm.word_features import STYLE_MEASURES, Features, text_features
from rooftree.operators.lineage import materialize
from rooftree.operators.sizes import repartition_if_small

MAX_TRAINING_ROWS = 20_000
FOLDS = 3
THRESHOLD = 0.5

# Each round adds up to max(this, active set size) features. Affects training speed, not what the model can learn.
FEATURES_PER_ROUND = 2_000

# Also select features whose gradient exceeds this fraction of the penalty, to reduce the number of rounds.
NEAR_MISS = 0.7

FEATURES_PER_BLOCK = 8_192
INPUTS_PER_FEATURE = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain with one link per category, over the style measures and `features` with nonzero weights."""

    categories: Sequence[str]
    features: Sequence[int]
    links: Sequence[ChainLink]

    def probabilities(self, text: Column | str = "text") -> Column:
        """Return a struct of per-category probabilities for the full text. Null text is treated as empty."""

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                extracted = text_features(texts, self.features)
                inputs = [
                    *map(Input.dense, extracted.style.T),
                    *_build_inputs(extracted, self.features),
                ]
                yield pa.StructArray.from_arrays(
                    predict_chain(self.links, inputs, len(texts)), self.categories
                )

        return map_texts(
            text,
            predict,
            f"struct<{', '.join(f'`{name}` double' for name in self.categories)}>",
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train a classifier chain on a sample of at most `max_rows` documents.

    `categories` lists the 0/1 columns of `labels` in chain order. A null label is treated as missing for that category
    only, and labels with no matching document are ignored. Duplicate labels resolve to the maximum value, and duplicate
    document ids to the minimum text. Identical texts share a fold. A category with no positive examples, as with empty
    input, gets probability 0.
    """
    with stored_briefly(
        _labelled_sample(documents, labels, categories, max_rows), "labelled-texts"
    ) as sample:
        examples = repartition_if_small(sample, "text")
        table = _featurize(examples).toArrow().sort_by("doc_id")
        style = (
            pc.list_flatten(table["style"]).to_numpy().reshape(-1, len(STYLE_MEASURES))
        )
        targets = (
            pc.list_flatten(table["labels"]).to_numpy().reshape(-1, len(categories))
        )
        with stored_briefly(
            _occurrences(examples, table["doc_id"].to_numpy()), "occurrences"
        ) as occurrences:
            vocabulary = _Vocabulary(occurrences, table["n_words"].to_numpy())
            links = fit_chain(
                [*map(Input.dense, style.T)],
                targets,
                table["fold"].to_numpy(),
                vocabulary.draw,
            )
    return ToxicityModel(
        list(categories), *_prune_unused_features(vocabulary.drawn, links)
    )


def rate_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    rejecting: Sequence[str] | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score each full `text` and add `probabilities` and `rejected` columns, without a shuffle.

    A row is rejected if the probability of any category in `rejecting` (default: all) exceeds `threshold`. Null text
    is treated as empty, and duplicate rows are scored independently. Other columns are preserved, including nulls, but
    existing `probabilities` and `rejected` columns are overwritten. Empty input produces empty output.
    """
    scored = documents.withColumn("probabilities", model.probabilities())
    max_probability = F.array_max(
        F.array(
            *(F.col("probabilities")[name] for name in rejecting or model.categories)
        )
    )
    return scored.withColumn("rejected", max_probability > threshold)


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    rejecting: Sequence[str] | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop the rows that `rate_toxicity` rejects, preserving the input columns."""
    scored = rate_toxicity(
        documents.select("text", F.struct("*").alias("row")),
        model,
        rejecting,
        threshold,
    )
    return scored.filter(~F.col("rejected")).select("row.*")


def _labelled_sample(
    documents: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    """Return a sample with `doc_id`, `fold`, `labels` and `text`. Sampling ids first avoids shuffling unused texts."""
    max_labels = F.array(
        *(F.max(F.col(name).cast("double")) for name in categories)
    ).alias("labels")
    ids = documents.select("doc_id").distinct().hint("merge")
    matched_labels = materialize(
        labels.groupBy("doc_id").agg(max_labels).join(ids, "doc_id"), "labels"
    )
    texts = select_texts(documents).join(
        F.broadcast(bounded_sample(matched_labels, "doc_id", max_rows)), "doc_id"
    )
    deduped = texts.groupBy("doc_id", "labels").agg(F.min("text").alias("text"))
    return deduped.select(
        "doc_id",
        F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold"),
        "labels",
        "text",
    )


def _featurize(examples: DataFrame) -> DataFrame:
    def extract_style_features(batches: Blocks) -> Iterator[Columns]:
        for batch in batches:
            extracted = text_features(batch["text"], ())
            yield batch["doc_id"], batch["fold"], batch[
                "labels"
            ], extracted.n_words, extracted.style.tolist()

    schema = "doc_id long, fold long, labels array<double>, n_words long, style array<double>"
    return map_blocks(examples, extract_style_features, schema)


def _occurrences(examples: DataFrame, doc_ids: np.ndarray) -> DataFrame:
    """Build an inverted index from each `feature` to its `rows` (indices into the sorted `doc_ids`) and `counts`."""

    def build_postings(batches: Blocks) -> Iterator[Columns]:
        for batch in batches:
            extracted = text_features(batch["text"])
            rows = np.searchsorted(doc_ids, batch["doc_id"].to_numpy())[
                extracted.document
            ]
            order = np.argsort(extracted.feature, kind="stable")
            offsets = run_offsets(extracted.feature[order])
            list_columns = (
                pa.LargeListArray.from_arrays(offsets, values[order])
                for values in (rows, extracted.count)
            )
            yield extracted.feature[order[offsets[:-1]]], *list_columns

    postings = map_blocks(
        examples, build_postings, "feature long, rows array<int>, counts array<int>"
    ).repartition("feature")
    grouped = postings.groupBy("feature").agg(
        F.collect_list(F.struct("rows", "counts")).alias("pieces")
    )
    return grouped.select(
        "feature",
        *(F.flatten(f"pieces.{name}").alias(name) for name in ("rows", "counts")),
    )


class _Vocabulary:
    """Holds a sample's candidate features (the stored `_occurrences` table) and the active set, `drawn`."""

    def __init__(self, occurrences: DataFrame, n_words: np.ndarray) -> None:
        self._occurrences = occurrences
        self._n_words = n_words
        self.drawn: list[int] = []

    def draw(self, residuals: np.ndarray) -> list[Input]:
        """Select the top new features and return their inputs, or an empty list if no gradient exceeds the penalty."""
        n_words = self._n_words
        active = np.array(self.drawn, np.int64)

        def score_features(batches: Blocks) -> Iterator[Columns]:
            for batch in batches:
                rows, counts = (
                    batch[name].flatten().to_numpy() for name in ("rows", "counts")
                )
                starts, row_residuals = (
                    lengths_to_offsets(batch["rows"].value_lengths().to_numpy())[:-1],
                    residuals[rows],
                )
                measures = _occurrence_measures(counts, n_words[rows])
                grads = np.abs(
                    [
                        np.add.reduceat(row_residuals * values, starts)
                        for values in measures
                    ]
                )
                squared_norms = np.array(
                    [np.add.reduceat(values**2, starts) for values in measures]
                )
                max_grad = grads.max(axis=0).round(6)
                gain = (grads**2 / (squared_norms + 1)).max(axis=0).round(6)
                candidates = np.flatnonzero(
                    (max_grad > NEAR_MISS * LASSO)
                    & ~np.isin(batch["feature"].to_numpy(), active)
                )
                yield *batch.take(candidates).columns, max_grad[
                    candidates
                ] > LASSO, gain[candidates]

        schema = f"{self._occurrences.schema.toDDL()}, needed boolean, gain double"
        scored = map_blocks(
            self._occurrences,
            score_features,
            schema,
            FEATURES_PER_BLOCK * ROW_OVERHEAD_BYTES,
        )
        ranked = scored.orderBy(F.desc("needed"), F.desc("gain"), "feature")
        top_features = ranked.limit(max(FEATURES_PER_ROUND, len(active))).toArrow()
        if not pc.any(top_features["needed"]).as_py():
            return []
        self.drawn += top_features["feature"].to_pylist()
        inputs = []
        for row_indices, counts in zip(top_features["rows"], top_features["counts"]):
            rows, order = np.unique(
                row_indices.values.to_numpy().astype(np.int64), return_index=True
            )
            inputs += _feature_inputs(rows, counts.values.to_numpy()[order], n_words)
        return inputs


def _prune_unused_features(
    features: Sequence[int], links: Sequence[ChainLink]
) -> tuple[list[int], list[ChainLink]]:
    """Remove features whose weights are zero in every link, and return the remaining features and pruned links."""
    columns = len(STYLE_MEASURES) + np.arange(
        len(features) * INPUTS_PER_FEATURE
    ).reshape(-1, INPUTS_PER_FEATURE)
    is_used = np.any([link.weights[columns].any(axis=1) for link in links], axis=0)
    pruned_links = [
        ChainLink(bias, np.delete(weights, columns[~is_used].ravel()))
        for bias, weights in links
    ]
    return np.array(features, np.int64)[is_used].tolist(), pruned_links


def _build_inputs(extracted: Features, features: Sequence[int]) -> Iterator[Input]:
    indices = pc.index_in(extracted.feature, pa.array(features, pa.int64())).to_numpy()
    by_feature = np.split(
        np.argsort(indices, kind="stable"),
        np.cumsum(np.bincount(indices, minlength=len(features))),
    )
    for entries in by_feature[: len(features)]:
        yield from _feature_inputs(
            extracted.document[entries], extracted.count[entries], extracted.n_words
        )


def _feature_inputs(
    rows: np.ndarray, counts: np.ndarray, n_words: np.ndarray
) -> list[Input]:
    is_present, is_repeated, density = _occurrence_measures(counts, n_words[rows])
    rows_with_repeats = rows[is_repeated > 0]
    return [
        Input(rows, is_present),
        Input(rows_with_repeats, is_present[: len(rows_with_repeats)]),
        Input(rows, density),
    ]


def _occurrence_measures(
    counts: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return presence and repetition indicators and the log-scaled term frequency for each text with a feature."""
    return (
        np.ones(len(counts)),
        (counts > 1).astype(float),
        np.log1p(100 * counts / n_words),
    )
