"""Collocations against a plain count of all phrases, on small texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from lapsekit.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase int, f string, n double, words string"


def by_hand(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    want = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least:
                cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                inside = [b for longer, b in f.items() if len(longer) == 3 > len(phrase) and b >= least and phrase in (longer[:2], longer[1:])]
                if not any(100 * b >= 50 * a for b in inside):
                    found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            want.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(want)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = ["ba", "KO", "ti", "ré", "mu", "a\xa0b", "日本", "x" * 300, "so", "li", "pa", "qu"] + [f"w{i}" for i in range(40)]
    rows = [(None, None), ("en", ""), ("en", " \t\n.;"), (None, "one, two"), ("und", "one two three")]
    for i in range(160):
        text = ""
        for _ in range(rng.randint(1, 60)):
            text += rng.choice(words[:12] if rng.random() < 0.6 else words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"])
            if rng.random() < 0.05:
                text += "New York City "
        rows.append((rng.choice(["en", "en", "en", "fr", None]), text))
    return rows + rows[20:40] + rows[20:30]


@pytest.mark.parametrize("words_at_once,sample_least", [(phrases.WORDS_AT_ONCE, 2), (50, 2), (400, 10**9)])
def test_collocations_match_a_plain_count(spark, monkeypatch, texts, words_at_once, sample_least):
    """With a sample that proposes nothing, all phrases come from failures of the border."""
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", words_at_once)
    monkeypatch.setattr(phrases.frequent_phrases, "__defaults__", (8, sample_least))
    docs = spark.createDataFrame([(i, t, lang, 1, "x", 0.5, "y") for i, (lang, t) in enumerate(texts)], DOCS).repartition(4)
    assert sorted(tuple(r) for r in phrases.collocations(docs, least=5, top=300).collect()) == by_hand(texts, 5, 300)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0
