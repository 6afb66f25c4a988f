"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from loanloom.session import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an ing ed wh ly ou st".split(),
    "de": "sch ung ein keit ver ü ä ß pf tz".split(),
    "fr": "eau oi é è ment eux ç ai ier elle".split(),
}
# Names that collide with intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc key score lang_pred fingerprint root host path keys hits verdict words hash position spans removed kept piece"
    " anchor offset count tokens features odds shares lot rate copies n_words token_bytes others a.b"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words."""
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def edge_case_texts() -> list[str | None]:
    """Return texts that cover the edge cases of every operator."""
    return [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "Two Words",
        "12 345 ... !!!",
        "ÄÖÜ İstanbul \u212a e\u0301 naïve\u00a0nbsp\u2003  wide \u0085 next",
        "日本語のテキスト" * 40,
        "😀 emoji 👩‍👩‍👧 \x00 nul \x1c\x7f",
        "it's they'll I'M 'tis  two  spaces \n\n\n end  ",
        "before<|endoftext|>after <|endoftext|> <|endoftext",
        "a" * 250,
        "ab" * 5_000,
        "same line\nsame line\n\n\nsame line\r\n  \n  \n#$%&*|<>",
        generate_text(1, 300),
        generate_text(1, 300).upper(),
        generate_text(2, 40_000),
    ]


def edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus null IDs, an ID with two texts, exact duplicates and null labels."""
    rows = [
        (doc_id, text, "en", f"src{doc_id % 3}")
        for doc_id, text in enumerate(edge_case_texts())
    ]
    rows += [
        (None, generate_text(3, 90), "en", "src0"),
        (None, generate_text(4, 90), None, None),
        (None, None, None, None),
    ]
    rows += [
        (50, generate_text(5, 90, "de"), "de", None),
        (50, generate_text(6, 90, "fr"), "fr", "src1"),
    ]
    rows += [(51, generate_text(7, 90), "en", "src1")] * 3 + [
        (-7, generate_text(8, 90), "en", "src2"),
        (2**62, generate_text(8, 90), "en", ""),
    ]
    return rows


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples with an optional language and source."""
    full_rows = [
        (*row, *("en", "src0")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_local_dataframe(spark, full_rows, SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMN_NAMES`` columns, each with its own name as the value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))
