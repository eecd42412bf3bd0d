"""Synthetic documents for the corpus tests, with words generated from random letters."""

import random
import re
import string

from eventlens.llm.documents import DOCUMENTS
from tests.support import create_dataframe, physical_plan

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' own columns, some only case-insensitively.
CONFLICTING_COLUMN_NAMES = """
    SHARD slot keys node cell weight values size count Kept rejected_by n_words words trial keep_id
    group_size digest survives passes sieve_word sieve_bits row head length n_tokens n_bytes bucket
    copy rank score predicted component_id n_shingles row_hash entry verdict found checksum starts
    removed_spans kept_bytes plan copies target source_size label draw
""".split()


def generate_text(n_words, seed):
    """Generate random text that shares no phrases with text from other seeds."""
    rng = random.Random(seed)
    word_chars = (
        rng.choices("abcdefghijklmnopqrsté", k=rng.randint(3, 8))
        for _ in range(n_words)
    )
    return " ".join(map("".join, word_chars))


def edited(text, *indices, word="changed"):
    """Replace the words at ``indices`` with ``word`` followed by the index."""
    return " ".join(
        f"{word}{i}" if i in indices else old for i, old in enumerate(text.split(" "))
    )


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_dataframe(
        spark, [(i, text, "xx", "s", 1) for i, text in enumerate(texts)], DOCUMENTS
    )


LONG_TEXT = generate_text(50_000, "long")

# Nulls in every column, empty and very long texts, duplicate rows and IDs, and int64 boundaries.
EDGE_CASE_ROWS = [
    (1, generate_text(80, 1), "en", "a", 500),
    (1, generate_text(80, 1), "en", "a", 500),
    (2, generate_text(80, 1).replace("a", "A"), None, "a", 500),
    (3, None, "en", "b", None),
    (4, "", "en", None, 0),
    (5, " \t\n", "de", "b", 3),
    (6, LONG_TEXT, "de", "b", len(LONG_TEXT)),
    (7, generate_text(70, 7), "fr", "é", -1),
    (7, edited(generate_text(80, 1), 79), "fr", "Z", 500),
    (None, generate_text(70, 7), "fr", "a", 400),
    (None, generate_text(60, 8), "fr", "a", 400),
    (None, None, None, None, None),
    (2**63 - 1, f"🙂\0 {LONG_TEXT[:999]}", "en", "a", 2**63 - 1),
    (-(2**63), "x" * 5000, "en", "a", 5000),
]


def create_edge_case_documents(spark):
    """Create a DataFrame of the edge-case rows, with an extra column for each conflicting name."""
    extra_schema = "".join(f", `{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    return create_dataframe(
        spark,
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_ROWS],
        DOCUMENTS + extra_schema,
    )


def assert_extra_columns_preserved(result, *replaced_cols):
    """Assert that each extra column appears once and is unchanged, except ``replaced_cols``."""
    column_names = [name.lower() for name in result.columns]
    assert len(set(column_names)) == len(column_names)
    preserved_cols = tuple(
        name for name in CONFLICTING_COLUMN_NAMES if name.lower() not in replaced_cols
    )
    assert tuple(result.select(*preserved_cols).first()) == preserved_cols


def assert_jvm_only_plan(result):
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(result))
