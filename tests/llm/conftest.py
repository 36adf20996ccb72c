import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, part int, size string, label double"


def document(doc_id, text, source="a"):
    return (doc_id, text, "en", source, None if text is None else len(text), 1, "extra", 0.5)


def invented_texts(n, seed=1):
    """Texts made up for the tests, with passages that several of them share."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    passages = [" ".join(rng.choices(words, k=40)) for _ in range(5)]
    texts = []
    for i in range(n):
        own = " ".join(rng.choices(words, k=rng.randint(1, 120)))
        texts.append(f"{own}\n{rng.choice(passages)}  {own[::-1]}" if i % 3 == 0 else own)
    return texts


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Shared passages, copies, null and empty texts, a long one, a repeated row, and columns with common names."""
    texts = invented_texts(60)
    rows = [document(i * 3, t, "ab"[i % 2]) for i, t in enumerate(texts)]
    rows += [document(1, None), document(2, ""), document(4, " \n\t "), document(5, texts[0]), document(7, texts[3].upper(), None),
             document(8, texts[6] + " end", None), document(10, "One"), document(11, "one"), document(13, " ".join(texts) * 20, "c"),
             document(14, texts[9]), document(14, texts[9])]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
