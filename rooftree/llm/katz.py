"""An n-gram language model with Katz backoff (Katz, 1987), trained on all words in a corpus.

    P(w | h) = discounted(c(h w)) / total(h)      if h w was seen
             = backoff(h) * P(w | h shortened)    otherwise, where backoff(h) is 1 for an unseen h

Low counts use Good-Turing discounting. `backoff(h)` redistributes exactly the leftover mass to words not seen after h,
so every distribution sums to 1. If no count is discounted, `total(h)` is incremented by one to reserve some mass.
The leftover unigram mass is split among out-of-vocabulary words, whose number is estimated (Chao, 1984).

A model is a directory of tables, partitioned by order and then by hash. No large table is collected to a single node:

    vocabulary          word, count, word_id
    ngrams/order=N      w1 ... wN, count                 for each order N from 2
    contexts/order=N    w1 ... wN-1, total, backoff
    discounts           order, discounted                written last
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rooftree.llm.arrays import lengths_to_offsets
from rooftree.llm.blocks import Columns
from rooftree.llm.packed_shuffles import Keys, LookupTable, count_keys, look_up_keys
from rooftree.llm.stored import brief_folder, store
from rooftree.llm.varints import unpack_runs
from rooftree.llm.word_ids import START, UNKNOWN, build_vocabulary, store_encoded
from rooftree.operators.joins import lookup_join
from rooftree.sources.scratch import scratch_folder

# Higher counts are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5


def good_turing(count_of_counts: Mapping[int, int]) -> list[float]:
    """Return the discounted counts for 0 to `MAX_DISCOUNTED_COUNT`, given the number of n-grams with each count.

    Duplicate texts can skew those numbers. In that case the cutoff is lowered until the formula applies. A count is
    left unchanged if the formula would not reduce it, or would reduce it to zero or below.
    """
    mass = [
        count * count_of_counts.get(count, 0)
        for count in range(MAX_DISCOUNTED_COUNT + 2)
    ]
    cutoff = max(
        (
            count
            for count in range(1, MAX_DISCOUNTED_COUNT + 1)
            if mass[count + 1] < mass[1]
        ),
        default=0,
    )
    discounted = [float(count) for count in range(MAX_DISCOUNTED_COUNT + 1)]
    for count in filter(mass.__getitem__, range(1, cutoff + 1)):
        correction = mass[cutoff + 1] / mass[1]
        ratio = (mass[count + 1] / mass[count] - correction) / (1 - correction)
        discounted[count] *= ratio if 0 < ratio < 1 else 1
    return discounted


@dataclass(frozen=True)
class Unigrams:
    """Unigram counts and probabilities, with one bucket per distinct count. Word ids are ordered by descending count.

    N tokens have fewer than sqrt(2N) distinct counts, so all buckets can be sent to every task.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    probabilities: np.ndarray
    tokens: int
    words: int
    unseen_words: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "Unigrams":
        buckets = vocabulary.groupBy("count").agg(
            F.min("word_id").alias("first"), F.count("*").alias("words")
        )
        counts, first_ids, sizes = (
            column.to_numpy() for column in buckets.toArrow().sort_by("first").columns
        )
        count_of_counts = dict(
            zip(
                counts[-MAX_DISCOUNTED_COUNT - 1 :].tolist(),
                sizes[-MAX_DISCOUNTED_COUNT - 1 :].tolist(),
            )
        )
        singletons = count_of_counts.get(1, 0)
        doubletons = count_of_counts.get(2, 0)
        n_unseen_words = 1 + singletons * (singletons - 1) // (2 * (doubletons + 1))
        n_tokens = int(counts @ sizes)

        discounted = _discount(counts, good_turing(count_of_counts))
        leftover_mass = (counts - discounted) @ sizes
        probabilities = np.append((leftover_mass or 1) / n_unseen_words, discounted) / (
            n_tokens + (not leftover_mass)
        )
        buckets = np.append(UNKNOWN, first_ids), np.append(0, counts), probabilities
        return cls(*buckets, n_tokens, int(sizes.sum()), n_unseen_words)

    def step_of(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's bucket index. Low ids are very frequent, so they use a precomputed lookup table."""
        lookup = np.searchsorted(
            self.first_ids[1:], np.arange(len(ids) // 8 + 1), side="right"
        )
        buckets = lookup.take(ids, mode="clip")
        misses = np.flatnonzero(ids >= len(lookup))
        buckets[misses] = np.searchsorted(self.first_ids[1:], ids[misses], side="right")
        return buckets


class KatzModel:
    """A model stored in `model_dir`. Texts are split on ASCII whitespace, A-Z lowercased, and an end token appended."""

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        discounts: dict[int, list[float]] | None = None,
    ) -> None:
        self._spark, self._folder = spark, model_dir
        self._discounts = (
            dict(sorted(self.table("discounts").collect()))
            if discounts is None
            else discounts
        )
        self.unigrams = Unigrams.of(self.table("vocabulary"))

    @classmethod
    def train(
        cls, documents: DataFrame, model_dir: str | None = None, order: int = 2
    ) -> "KatzModel":
        """Count all n-grams up to `order` in each full `text`, without pruning, and save the model to a new directory.

        A null or empty text is just an end token. Duplicate rows are each counted, `doc_id` may be null, and other
        columns are ignored. A model trained on an empty table has a single unseen word with probability 1.
        """
        with brief_folder(documents.sparkSession, "training-texts") as scratch_dir:
            return cls._learn(documents, F.lit(False), model_dir, order, scratch_dir)[0]

    @classmethod
    def train_and_score(
        cls,
        documents: DataFrame,
        held_out: Column,
        model_dir: str | None = None,
        order: int = 2,
    ) -> tuple["KatzModel", DataFrame]:
        """`train` on the documents that are not `held_out`, then `score` all documents, encoding each text only once.

        `held_out` must be a deterministic predicate and may use any column; null is treated as false. It is appended
        to the scores as a column of the same name.
        """
        scratch_dir = scratch_folder(documents.sparkSession, "scored-texts")
        model, blocks = cls._learn(
            documents, held_out.eqNullSafe(True), model_dir, order, scratch_dir
        )
        return model, model._score_blocks(blocks)

    @classmethod
    def _learn(
        cls,
        documents: DataFrame,
        held_out: Column,
        model_dir: str | None,
        order: int,
        scratch_dir: str,
    ) -> tuple["KatzModel", DataFrame]:
        """Return the trained model and all documents encoded as blocks of word ids, stored in `scratch_dir`."""
        if order < 1:
            raise ValueError("order must be at least 1")
        spark = documents.sparkSession
        model_dir = model_dir or scratch_folder(spark, "katz")
        vocabulary = build_vocabulary(
            documents.filter(~held_out), f"{model_dir}/vocabulary"
        )
        model = cls(spark, model_dir, {})
        blocks = store_encoded(documents, held_out, vocabulary, scratch_dir)
        for ngram_order in range(2, order + 1):
            model._add_order(blocks, ngram_order)
        discounts = spark.createDataFrame(
            list(model._discounts.items()), "order int, discounted array<double>"
        )
        store(discounts.coalesce(1), f"{model_dir}/discounts")
        return model, blocks

    def table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{name}")

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens), `base_score` and `score`.

        `score` is the log10 probability of the full text. `base_score` is the same under a unigram baseline with
        add-0.5 smoothing. A null or empty text is a single end token. Each input row yields one output row, including
        duplicates and rows with a null `doc_id`. Other columns are ignored, and empty input yields empty output.
        """
        return self._score_blocks(self._encode(documents)).drop("held_out")

    def token_scores(self, documents: DataFrame) -> DataFrame:
        """Like `score`, but return `doc_id` and a `scores` array of per-token log10 probabilities."""

        def to_score_arrays(
            row: pa.RecordBatch, _: np.ndarray, scores: np.ndarray
        ) -> Columns:
            offsets = lengths_to_offsets(row["sizes"].flatten().to_numpy())
            return row["doc_ids"].flatten(), pa.LargeListArray.from_arrays(
                offsets, scores
            )

        return self._evaluate(
            self._encode(documents),
            to_score_arrays,
            "doc_id long, scores array<double>",
        )

    def _encode(self, documents: DataFrame) -> DataFrame:
        scratch_dir = scratch_folder(self._spark, "scored-texts")
        return store_encoded(
            documents, F.lit(True), self.table("vocabulary"), scratch_dir
        )

    def _score_blocks(self, blocks: DataFrame) -> DataFrame:
        unigrams = self.unigrams
        baseline = np.log10(
            (unigrams.counts + 0.5) / (unigrams.tokens + 0.5 * (unigrams.words + 1))
        )

        def sum_by_document(
            row: pa.RecordBatch, buckets: np.ndarray, scores: np.ndarray
        ) -> Columns:
            sizes = row["sizes"].flatten().to_numpy()
            sums = (
                np.add.reduceat(values, lengths_to_offsets(sizes)[:-1])
                for values in (np.sign(buckets), baseline[buckets], scores)
            )
            return row["doc_ids"].flatten(), sizes, *sums, row["held_out"].flatten()

        schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, held_out boolean"
        return self._evaluate(blocks, sum_by_document, schema)

    def _add_order(self, blocks: DataFrame, order: int) -> None:
        word_cols = _word_columns(order)
        count = F.col("count")
        observation = Observation()
        ngram_counts = count_keys(
            blocks,
            lambda row: _training_ngrams(row, order),
            word_cols,
            self.unigrams.tokens,
        )
        count_of_counts = (
            F.count_if(count == value).alias(str(value))
            for value in range(1, MAX_DISCOUNTED_COUNT + 2)
        )
        ngrams = store(
            ngram_counts.observe(observation, *count_of_counts),
            f"{self._folder}/ngrams/order={order}",
        )
        self._discounts[order] = good_turing(
            {int(value): frequency for value, frequency in observation.get.items()}
        )

        context_stats = (
            self._with_lower_probability(ngrams, order)
            .groupBy(*word_cols[:-1])
            .agg(
                F.sum(count).alias("seen"),
                F.sum(count - self._discounted(count, order)).alias("freed"),
                F.sum("lower").alias("covered"),
            )
        )
        pseudocount = (F.col("freed") == 0).cast("long")
        total = F.col("seen") + pseudocount
        backoff = (F.col("freed") + pseudocount) / total / (1 - F.col("covered"))
        contexts = context_stats.select(
            *word_cols[:-1], total.alias("total"), backoff.alias("backoff")
        )
        store(contexts, f"{self._folder}/contexts/order={order}")

    def _with_lower_probability(self, ngrams: DataFrame, order: int) -> DataFrame:
        """Add `lower`, the lower-order probability of each n-gram's last word. The n-gram's suffix was always seen."""
        unigrams = self.unigrams
        suffix_cols = _word_columns(order)[1:]
        if order == 2:

            @F.arrow_udf("double")
            def probability(ids: pa.Array) -> pa.Array:
                return pa.array(
                    unigrams.probabilities[unigrams.step_of(ids.to_numpy())]
                )

            return ngrams.withColumn("lower", probability(*suffix_cols))

        counts = self.table(f"ngrams/order={order - 1}").toDF(
            *suffix_cols, "lower_count"
        )
        totals = (
            self.table(f"contexts/order={order - 1}")
            .drop("backoff")
            .toDF(*suffix_cols[:-1], "lower_total")
        )
        joined = lookup_join(
            lookup_join(ngrams, counts, suffix_cols),
            totals,
            suffix_cols[:-1],
            counted_in=ngrams,
        )
        return joined.withColumn(
            "lower",
            self._discounted(F.col("lower_count"), order - 1) / F.col("lower_total"),
        )

    def _discounted(self, count: Column, order: int) -> Column:
        return F.when(
            count <= MAX_DISCOUNTED_COUNT, F.lit(self._discounts[order])[count]
        ).otherwise(count)

    def _evaluate(
        self,
        blocks: DataFrame,
        build_output: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Look up each block's keys in all tables in one round trip, then apply the backoff recursion per token."""
        unigrams = self.unigrams
        discounts = self._discounts
        max_order = max(discounts, default=1)

        def extract_keys(row: pa.RecordBatch) -> list[Keys]:
            words = _ngrams(row, max_order)
            return [
                keys
                for order in discounts
                for keys in (words[-order:], words[-order:-1])
            ]

        def score_block(row: pa.RecordBatch, values: list[list[np.ndarray]]) -> Columns:
            buckets = unigrams.step_of(*_ngrams(row, 1))
            values_by_order = dict(zip(discounts, zip(values[::2], values[1::2])))

            def probability(order: int) -> np.ndarray:
                if order == 1:
                    return unigrams.probabilities[buckets]
                (count,), (total, backoff) = values_by_order[order]
                backoff_probs = np.where(total > 0, backoff, 1) * probability(order - 1)
                return np.divide(
                    _discount(count, discounts[order]),
                    total,
                    out=backoff_probs,
                    where=count > 0,
                )

            return build_output(row, buckets, np.log10(probability(max_order)))

        tables = [
            LookupTable(self.table(f"{table_name}/order={order}"), key_width)
            for order in discounts
            for table_name, key_width in (("ngrams", order), ("contexts", order - 1))
        ]
        return look_up_keys(blocks, tables, extract_keys, score_block, schema)


def _word_columns(order: int) -> list[str]:
    return [f"w{position}" for position in range(1, order + 1)]


def _ngrams(row: pa.RecordBatch, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token of a block, as columns. Each text is left-padded with `START`."""
    columns, _ = unpack_runs(row["ids"])
    doc_starts = lengths_to_offsets(row["sizes"].flatten().to_numpy())[:-1]
    for _ in range(order - 1):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][doc_starts] = START
    return columns


def _training_ngrams(row: pa.RecordBatch, order: int) -> list[np.ndarray]:
    """Return the `_ngrams` of the texts that are not held out."""
    train_mask = np.repeat(
        ~row["held_out"].flatten().to_numpy(zero_copy_only=False),
        row["sizes"].flatten().to_numpy(),
    )
    return [column[train_mask] for column in _ngrams(row, order)]


def _discount(counts: np.ndarray, discounted: list[float]) -> np.ndarray:
    return np.where(
        counts <= MAX_DISCOUNTED_COUNT, np.take(discounted, counts, mode="clip"), counts
    )
