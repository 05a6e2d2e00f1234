import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, region string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts, with extra columns whose names the operators use inside."""

    def build(texts, lang="en", source="web"):
        rows = [(i, t, lang, source, len(t or ""), "extra", None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def prose():
    """Random words from a small vocabulary, made up for the tests."""
    import random

    def build(seed, n):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(["ka", "lo", "mi", "ne", "su", "ra"], k=rng.randint(1, 4))) for _ in range(n))

    return build
