import random

import pytest


@pytest.fixture()
def made_up_texts():
    """Texts invented for the tests: shared passages, copies, and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["é", "Über", "a b", "x" * 40]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passages = [text(n) for n in (7, 12, 13, 14, 30, 60)]
    texts = []
    for _ in range(120):
        parts = [text(rng.randrange(0, 40)) for _ in range(3)]
        parts.insert(rng.randrange(3), rng.choice(passages))
        texts.append(rng.choice(["\n", " ", "\t \x0b"]).join(parts))
    texts += [texts[3]] * 6 + [texts[4] + " end", None, "", "  \n", "one", "one two", "the " * 50, "the " * 70]
    return texts
