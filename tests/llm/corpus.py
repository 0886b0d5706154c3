"""Synthetic text corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka lo mi ten sor va qui ne bal du rho sim".split(),
    "bb": "szcz wy prz ję dło ńsk ów ch rzy gę zd ść".split(),
    "cc": "ка ло ми тен сор ва жи не бал ду ры щим".split(),
}

# Names that the operators also use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    score kept size target taken weight row slot offset content document group shard anchor digest text_hash first spans
    removed_bytes lang_pred n_tokens n_words words label start length rank cell lane _lanes _rank count scope
""".split()


def words(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    """Split ``text`` into words, lowercasing ASCII letters only."""
    return words((text or "").encode().lower().decode())


def generate_text(seed: object, length: int, lang: str = "aa") -> str:
    """Generate ``length`` synthetic words with random sentence and line breaks."""
    rng = random.Random(str(seed))
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(length)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0] for word in tokens
    ).strip()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples and add the conflicting columns."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, full_rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add every column in ``CONFLICTING_COLUMNS``, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, unusual whitespace, and duplicate IDs and rows."""
    return [
        (9000, None, "aa", "web"),
        (9001, "", "aa", "web"),
        (9002, " \t\r\n\v\f", None, None),
        (9003, "12 34 !?", "aa", "web"),
        (
            9004,
            "Non breaking ÉTÉ İ é 😀\vtab\tform\ffeed\x00nul\x1c\x85\r\nend",
            None,
            "web",
        ),
        (9005, generate_text("long", 30_000), "aa", None),
        (9006, "x" * 50_000, "aa", "web"),
        (9007, generate_text("twice", 80), "aa", "web"),
        (9007, generate_text("twice", 80), "aa", "web"),
        (9008, generate_text("one", 60), "aa", "web"),
        (9008, generate_text("other", 70), "aa", "web"),
        (None, generate_text("nameless", 50), "aa", "web"),
        (None, None, None, None),
        (-(2**63), generate_text("lowest", 40), "aa", "web"),
        (2**63 - 1, generate_text("highest", 40), "aa", "web"),
    ]
