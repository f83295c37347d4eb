"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.frames import literal_frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th er on an ing ed wh sh ly".split(),
    "de": "sch ein ung keit ä ü tz pf en".split(),
    "fr": "eau é è oi que ment eux ç en".split(),
    "es": "ción ñ os as rr ll ado í que".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key id node owner size score Score position digest fields language place source_size draw tie slice "
    "host path rule samples fingerprint sentences removed seen_before keeper class_id rank width vector"
).split()


def make_words(seed: object, count: int, lang: str = "en") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count)
    ]


def prose(seed: object, num_sentences: int, lang: str = "en") -> str:
    """Generate deterministic text with eight words per sentence."""
    return " ".join(
        " ".join(make_words((seed, i), 8, lang)).capitalize() + "."
        for i in range(num_sentences)
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    rows_with_defaults = [
        (*row, "en", "web")[:4] if len(row) == 2 else (*row, "web")[:4] for row in rows
    ]
    return literal_frame(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in rows_with_defaults],
        DOCUMENT_SCHEMA,
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate IDs and duplicate rows."""
    duplicate_row = (7, prose("repeated", 6), "en", "web")
    return [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \n\t ", "de", ""),
        (4, "12 + 34 = 46!", "fr", "web"),
        (5, prose("long", 12_000), "en", "books"),
        (6, "th" * 4000, "en", "books"),
        duplicate_row,
        duplicate_row,
        (7, prose("same id", 6, "de"), "de", None),
        (None, prose("no id", 6, "fr"), "fr", "web"),
        (None, None, None, None),
        (-(2**63), "Éé 🙂 中文 \x00 ▁ one", "fr", "wéb"),
        (2**63 - 1, prose("last", 6, "es"), "es", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = dict.fromkeys(
        name.lower() for name in CONFLICTING_COLUMNS if name.lower() not in df.columns
    )
    extra_columns = [F.lit("extra").alias(name) for name in [*names, "a.b", "c`d"]]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("a map")
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
