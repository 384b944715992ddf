"""Language models against a plain Kneser-Ney calculation, also for a large alphabet."""

import math
import random
from collections import Counter

from tests.llm.rows import documents
from zipfolio.llm import language


def plain_costs(texts, text, alphabet, discount=0.75):
    """Bits for each character of a text under a model of ``texts``, straight from the definition."""
    def grams(t):
        padded = "  " + " ".join("".join(c if c.isalpha() else " " for c in t.lower()).split()) + " "
        return [padded[i:i + 3] for i in range(len(padded) - 2)]

    counts = [Counter(g for t in texts for g in grams(t))]
    for _ in range(2):
        counts.append(Counter(g[1:] for g in counts[-1]))

    def chance(gram):
        if not gram:
            return 1 / (alphabet + 1)
        own = counts[3 - len(gram)]
        after = [n for g, n in own.items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        return max(own[gram] - discount, 0) / sum(after) + discount * len(after) / sum(after) * chance(gram[1:])

    wanted = grams(text)
    return -sum(math.log2(chance(g)) for g in wanted) / len(wanted)


def test_costs_match_the_definition(spark):
    texts = {"a": ["The cat sat.", "A cat, a hat"], "b": ["Der Hut", "eine Katze saß"], "c": ["漢字 仮名", "漢語"]}
    docs = documents(spark, [t for lang in texts for t in texts[lang]]).drop("lang")
    of = {t: lang for lang in texts for t in texts[lang]}
    labelled = spark.createDataFrame([(r.text, of[r.text]) for r in docs.collect()], "text string, lang string")
    model = language.train_model(labelled)
    alphabet = len({c for t in of for c in t.lower() if c.isalpha()}) + 1
    for text in ["the hat", "Katze", "漢名 cat", "zzz Ω", "saß"]:
        bits = model.bits(text)
        assert all(math.isclose(bits[i], plain_costs(texts[lang], text, alphabet)) for i, lang in enumerate("abc"))
    assert model.bits(None) is None and model.bits("12 - 3") is None


def test_languages_of_one_large_alphabet_stay_apart(spark):
    """Two made-up languages whose characters come from the same 4,000, each in an order of its own."""
    rng = random.Random(1)
    letters = [chr(0x4E00 + i) for i in range(4000)]
    follows = {lang: dict(zip(letters, rng.sample(letters, 4000))) for lang in "xy"}

    def text(lang):
        found = [rng.choice(letters)]
        while len(found) < 60:
            found.append(follows[lang][found[-1]] if rng.random() < 0.8 else rng.choice(letters))
        return "".join(found)

    rows = [(text(lang), lang) for lang in "xy" for _ in range(400)]
    model = language.train_model(spark.createDataFrame(rows, "text string, lang string"))
    assert all(model.languages[int(model.bits(text(lang)).argmin())] == lang for lang in "xy" for _ in range(100))
