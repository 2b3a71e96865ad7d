"""Builders for small test corpora. All texts are synthetic."""

import random
import re

from tracklake.frames import create_small_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row digest precedence hashed block bitmap variant rank score kept rate copies document"
    " dropped_id spans label turns _position"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate lines of sentences made of random words and English stop words."""
    rng = random.Random(seed)

    def generate_word(index: int) -> str:
        random_word = "".join(rng.choices("bcdfgklmnprstvaeiouéü", k=rng.randint(3, 8)))
        word = (
            rng.choice(["the", "of", "and", "to", "in"])
            if index % 4 == 1
            else random_word
        )
        return word + (".\n" if index % 40 == 39 else ". " if index % 10 == 9 else " ")

    return "".join(map(generate_word, range(n_words))).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near duplicate of `text` with `n_edits` randomly chosen words replaced."""
    words = split_words(text)
    rng = random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(spark, rows):
    """Create a DataFrame from `(doc_id, text)` rows."""
    return create_small_df(spark, rows, "doc_id long, text string")


LONG_TEXT = generate_text(1, 60_000)

# Each row is (doc_id, text, source).
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "a"),
    (4, "one", "b"),
    (5, "é🎵 İ ß x y \x00", None),
    (6, generate_text(6, 80), "a"),
    (6, generate_text(6, 80), "a"),
    (7, generate_text(6, 80), "b"),
    (8, generate_text(8, 70), "a"),
    (8, generate_text(9, 70), "a"),
    (None, generate_text(10, 90), None),
    (None, None, None),
    (-(2**62), LONG_TEXT, "b"),
]


def make_edge_case_documents_df(spark):
    """Create a DataFrame of `EDGE_CASE_ROWS` plus columns with conflicting or dotted names."""
    extra_schema = ", ".join(
        f"`{name}` string" for name in [*CONFLICTING_COLUMNS, "odd.name"]
    )
    rows = [(*row, *CONFLICTING_COLUMNS, None) for row in EDGE_CASE_ROWS]
    return create_small_df(
        spark, rows, f"doc_id long, text string, source string, {extra_schema}"
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
