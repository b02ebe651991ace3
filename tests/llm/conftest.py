import random

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_texts(count: int, seed: int = 1) -> list[str]:
    """Texts made up for the tests: random words in lines, with shared passages."""
    dice = random.Random(seed)
    vocabulary = ["".join(dice.choices("abcdeéß", k=dice.randint(1, 7))) for _ in range(400)]
    passage = " ".join(dice.choices(vocabulary, k=70))
    texts = []
    for i in range(count):
        lines = [" ".join(dice.choices(vocabulary, k=dice.randint(1, 30))).capitalize() + "." for _ in range(dice.randint(1, 12))]
        if i % 5 == 0:
            lines.insert(dice.randrange(len(lines) + 1), passage)
        texts.append("\n".join(lines))
    return texts


@pytest.fixture(scope="session")
def documents(spark):
    texts = invented_texts(60)
    texts[7], texts[20], texts[41] = texts[3], texts[3] + "  ", texts[12].replace(" ", "  ")
    rows = [(i, text, "en", "made up", len(text)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and very long texts, ties, repeated rows, and clashing names."""
    long_text = " ".join(f"w{i % 977}" for i in range(60_000))
    rows = [
        (1, "same text here", None, "a", None),
        (1, "same text here", "en", "a", 14),
        (2, "sametext here", "en", None, 13),
        (3, "", "en", "a", 0),
        (4, None, None, None, None),
        (None, "no id at all", "en", "a", 12),
        (None, None, None, None, None),
        (5, " \n\t ", "en", "a", 4),
        (6, long_text, "en", "a", len(long_text)),
        (7, "x" * 70_000, "en", "a", 70_000),
        (8, "<|endoftext|> </s> \u0000 İ 🧬", "en", "a", 22),
    ]
    names = "kept string, text_hash string, fold string, row string, score string, id string, lines string, words string"
    clashing = [(*row, *["made up"] * 8) for row in rows]
    return spark.createDataFrame(clashing, f"{DOC_SCHEMA}, {names}")
