"""Small test corpora. All text is synthetic."""

import random
from functools import cache

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rooftree.llm.tokenizing import TokenizerFile

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "It's  a DOG'S life,\n\n\nisn't it?  \n",
    "ÄÖÜ straße İstanbul ǅ naïve — 東京 🙂🙂 é",
    "wide  spaces  　 \nand\u0085 \n\x1c controls\x00 too  ",
    "before <|endoftext|> after\n\n<|endoftext|><|endoftext|>x <|endof",
    "a" * 3_000,
    "12345678901234567890 3.14 ... !!! ---",
]

# Column names that the operators use internally, plus names that need quoting.
CLASHING_NAMES = (
    "row identity key lane shard slot number first count length start ids n_tokens n_chars fingerprint label leader "
    "probabilities rejected term segment block task digest _range _serial _lane a.b"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 500) -> str:
    """Generate random words with Zipf-distributed frequencies, as in natural text."""
    ranks = range(1, vocab_size + 1)
    return " ".join(
        f"w{rank}"
        for rank in random.Random(seed).choices(
            ranks, [1 / rank for rank in ranks], k=num_words
        )
    )


def edge_case_documents() -> list[Document]:
    """Return documents covering unusual and very long texts, a duplicate row, and conflicting, null and extreme IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 5 + 20 * seed) for seed in range(12)),
        generate_text(99, 30_000, 5_000),
    ]
    duplicates = [(40, "the same row twice")] * 2 + [
        (41, "one id"),
        (41, "with another text"),
    ]
    return [
        *enumerate(texts),
        *duplicates,
        (None, "no id at all"),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "most"),
    ]


def create_documents_df(spark: SparkSession, documents: list[Document]) -> DataFrame:
    return spark.createDataFrame(documents, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(None).cast("string").alias(name) for name in CLASHING_NAMES)
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all of its rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    return df.mapInArrow(inject_failure, df.schema)


def reference_token_ids(text: str | None) -> list[int]:
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_str(TokenizerFile.read().content)
