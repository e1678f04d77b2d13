"""Groups of similar documents against all pairs, on small texts made up for the tests."""

import random

import pytest

from lapsekit.llm import jaccard

DOCS = "doc_id long, text string, ref long, n int, bits string, component_id int"


def shingles(text, words=4):
    tokens = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").split()
    return {tuple(tokens[i:i + words]) for i in range(max(len(tokens) - words + 1, min(len(tokens), 1)))}


def by_hand(rows, percent=85):
    sets = [(key, shingles(text)) for key, text in rows]
    root = list(range(len(rows)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {}
    for r, (key, _) in zip(root, sets):
        least[r] = min(least.get(r, key), key)
    return sorted((key, len(s), least[r]) for r, (key, s) in zip(root, sets))


@pytest.fixture(scope="module")
def texts():
    """Copies, texts changed more and more, a passage that many share, and odd texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 6)))
    passage = [word() for _ in range(60)]
    out = [None, "", " \t\n", "One", "one", "one two", "One  two ", "a\x0bb c", "x " * 3000, "日本語 текст ß é"]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([5, 30, 200, 700]))]
        for changes in (0, 0, 1, 2, 4, 8, 16):
            new = list(base)
            for _ in range(changes):
                new[rng.randrange(len(new))] = word()
            out.append(" ".join(new))
        out.append(" ".join(passage + base))
    return out


@pytest.mark.parametrize("rows_in_tile", [jaccard.TILE_ROWS, 5])
def test_groups_match_all_pairs(spark, monkeypatch, texts, rows_in_tile):
    monkeypatch.setattr(jaccard, "TILE_ROWS", rows_in_tile)
    rows = list(enumerate(texts)) + [(7, texts[7])]
    docs = spark.createDataFrame([(*r, 0, 0, "x", 1) for r in rows], DOCS).repartition(5)
    assert sorted(tuple(r) for r in jaccard.similar_documents(docs).collect()) == by_hand(rows)


def test_without_first_comparisons_tiles_find_every_link(spark, monkeypatch, texts):
    """With no least hashes in use, every link has to come from the tiles."""
    monkeypatch.setattr(jaccard, "LEAST_HASHES", 0)
    docs = spark.createDataFrame([(i, t, 0, 0, "x", 1) for i, t in enumerate(texts)], DOCS)
    assert sorted(tuple(r) for r in jaccard.similar_documents(docs).collect()) == by_hand(list(enumerate(texts)))


def test_empty_table(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_word_hashes_in_long_texts():
    """Parts of a long text, one with a word longer than a part, give each word the same hash."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(300_000)] + ["y" * 2_500_000, "z", "ab", "ba"]
    codes = jaccard.word_codes(("  " + " \n".join(words) + " ").encode()).tolist()
    assert len(codes) == len(words)
    assert len(set(zip(words, codes))) == len(set(words)) == len(set(codes))
