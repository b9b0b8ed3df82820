import os
import random

import pytest


@pytest.fixture(scope="session")
def pieces():
    from touchline.llm.sentence_pieces import Pieces

    return Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="session")
def docs(spark):
    """Texts made up for the tests: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(400)] + ["Überfluß", "être", "日本語", "don't", "x=1;"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, rows = text(60), []
    for i in range(60):
        rows.append(f"{text(rng.randint(5, 120))}\n{text(30)}")
    rows += rows[3:9] * 3 + [rows[10][:200] + " new words " + rows[10][200:], rows[10] + " end"]
    rows += [f"{text(20)}\n{passage}\n{text(10)}" for _ in range(12)] + [f"{text(4)} {passage}" for _ in range(3)]
    rows += [None, "", " ", "a", "...", "ab " * 300, "a" * 500, "\n\n\n", "  two  spaces   three    four ", "\x00nul\tTab\r\n", "long " * 20_000, "🙂 smile", "Ab, aB; AB."]
    data = [(i, t, "en", i % 7) for i, t in enumerate(rows)]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, found_hits int").repartition(5).cache()
