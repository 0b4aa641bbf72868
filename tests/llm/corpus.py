"""Small corpora made up for the tests: odd rows, copies and shared passages."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, row string"


def prose(seed: int, words: int) -> str:
    """Invented words, different for every seed."""
    source = random.Random(seed)
    return " ".join("".join(source.choice("abdeginorstu") for _ in range(source.randint(2, 8))) for _ in range(words))


SHARED = prose(99, 60)
TEXTS = [
    None, "", " \n\t ", "one", "one two", prose(1, 80), prose(1, 80), prose(1, 80) + " end",
    prose(2, 50) + "\n" + SHARED + "\n" + prose(3, 40), SHARED + " " + prose(4, 30), prose(5, 3000),
    "again and again " * 60, "ÄÖ é 漢字 <|endoftext|> ▁ x  y\r\n", "a" * 3000, "Same TEXT here", "same text here",
]


def rows(texts=TEXTS):
    """One row per text, a repeated row, a repeated id and a null id; columns with clashing names."""
    made = [(number, text, "en" if number % 3 else None, "made up", None, "x", "y") for number, text in enumerate(texts)]
    return made + [made[5], (4, "other text of id four", "en", None, None, None, None), (None, "no id", "en", None, 5, None, None)]
