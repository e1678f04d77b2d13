"""Text operators against brute force, exact round trips and held-out labels, on small rows made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from lapsekit.llm import bpe, decontaminate, language, licenses, quality, repeats, simhash, token_files, topk
from lapsekit.llm.license_texts import BSD
from lapsekit.llm.words import word_hashes

DOCS = "doc_id long, text string, lang string, source string, n_chars int, fp string, k string, score double"


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "ti", "re", "mu", "sa", "no", "li"]) for _ in range(rng.randint(1, 5))) for _ in range(words))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x", "y", 1.0) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, a very long text, copies, near copies, a repeated row and columns with clashing names."""
    base = prose(1, 200)
    texts = [None, "", " \n", "a", base, base, base + " end", "long " * 30_000, prose(2), "日本語 текст ß", prose(3) + "\n\n\tx  y"]
    docs = table(spark, texts)
    return docs.union(docs.where("doc_id = 8"))


def test_simhash_components_match_all_pairs(spark, odd):
    rows = simhash.near_duplicates(odd).collect()
    prints = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    assert len(rows) == odd.count()
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    label = np.array([r.doc_id for r in rows])
    for _ in rows:
        label = np.where(near, label[None, :], 99).min(axis=1)
    assert [r.component_id for r in rows] == label.tolist()
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_vantage_point_trees_find_every_link():
    rng = np.random.default_rng(0)
    points = [int(x) for x in rng.integers(0, 1 << 63, 1500)]
    for p in points[:60]:  # clusters of fingerprints a few bits apart
        points += [p ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 5)))) for _ in range(40)]
    points = np.unique(np.array(points, np.uint64))
    links = np.concatenate([simhash.shard_links(points, half, 3) for half in (0, 1)])
    root = {int(p): int(p) for p in points}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links.tolist():
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    rows, columns = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 3)
    assert all(find(int(points[i])) == find(int(points[j])) for i, j in zip(rows, columns))


def test_repeated_strings_match_brute_force(spark, odd):
    length = 40
    rows = [(r.doc_id, (r.text or "").encode()) for r in odd.where("doc_id != 7").collect()] + [(7, b"long " * 100)]
    docs = spark.createDataFrame([(i, t.decode()) for i, t in rows], "doc_id long, text string")
    seen = Counter(t[i:i + length] for _, t in rows for i in range(len(t) - length + 1))
    want = Counter()
    for key, text in rows:
        gone = [any(seen[text[s:s + length]] > 1 for s in range(max(0, i - length + 1), min(i, len(text) - length) + 1)) for i in range(len(text))]
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        want[key, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, repeats.repeat_digests(docs, length).collect())) == want
    by_window = repeats.repeated_windows(docs, length, max_group=0).groupBy("k").count().count()
    assert by_window == repeats.repeated_windows(docs, length).groupBy("k").count().count() > 0
    assert repeats.remove_repeats(odd.limit(0), length).columns == odd.columns


@pytest.mark.parametrize("chunks", [{}, {"chunk_chars": 90, "overlap_chars": 30}])
def test_byte_bpe_equals_the_library(spark, odd, chunks):
    docs = odd.where("doc_id != 7") if chunks else odd
    words = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding, tokens = words.open()
    assert isinstance(encoding, tiktoken.Encoding)
    want = Counter((r.doc_id, tuple(encoding.encode_ordinary(r.text or ""))) for r in docs.collect())
    rows = bpe.encode_documents(docs, words, **chunks).collect()
    assert Counter((r.doc_id, tuple(r.token_ids)) for r in rows) == want
    assert {(r.doc_id, bpe.decode(r.token_ids, tokens).decode()) for r in rows} == {(r.doc_id, r.text or "") for r in docs.collect()}


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 6).tolist()) for i in range(60)] + [(60, None), (61, [1, None]), (62, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_k(vectors, vectors.where("vec_id % 10 = 0"), k=4, block_items=16, block_queries=3).collect()
    good = [(i, np.pad(v, (0, 6 - len(v)))) for i, v in rows if v is not None and None not in v]
    want = set()
    for q, v in good:
        if q % 10 == 0:
            best = sorted((-int(v @ w), i) for i, w in good if i != q)[:4]
            want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want
    assert topk.top_k(vectors.limit(0), vectors, k=4).count() == 0


def test_languages_and_mixed_spans(spark, odd):
    samples = {"aa": "kuta moki lupa tiko nalu", "bb": "schren grüft zwölk strunz pfahl", "cc": "дома мир вода небо река"}
    learned = spark.createDataFrame([(t + " " + " ".join(reversed(t.split())), lang) for lang, t in samples.items() for _ in range(5)], "text string, lang string")
    profile = language.learn(learned)
    mixed = " ".join([samples["aa"]] * 3 + [samples["bb"]] * 4)
    assert language.label(mixed, profile)[0] == "bb"
    assert [s[2] for s in language.label(mixed, profile)[2]] == ["aa", "bb"]
    assert language.label("небо", profile)[0] == "cc"
    assert language.label(None, profile) == language.label("12 !", profile) == ("und", 0.0, [])
    assert language.identify(odd, profile).count() == odd.count()


def test_quality_on_held_out_rows():
    good, bad = [prose(i).encode() for i in range(150)], [prose(i).upper().encode() for i in range(150, 300)]
    model = quality.fit(good[:100] + bad[:100], np.array([1] * 100 + [0] * 100))
    assert np.mean([model.score(t, 0.3) >= 0.3 for t in good[100:]]) > 0.95
    assert np.mean([model.score(t, 0.3) < 0.3 for t in bad[100:]]) > 0.95
    assert 0 <= model.score(None, 0.3) <= 1


def test_benchmark_items_are_found_in_paraphrase(spark, odd):
    items = [(i, prose(100 + i, 30)) for i in range(8)] + [(8, None), (9, "too short")]
    changed = items[0][1].split()
    changed[4:6] = ["other"]
    texts = [prose(50 + i, 60) + " " + (items[i][1] if i else " ".join(changed)) + " " + prose(70 + i, 60) for i in range(5)] + [prose(90), None, ""]
    found = decontaminate.contaminated(table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(5)}


def test_benchmark_search_does_not_depend_on_neighbouring_texts():
    items = [word_hashes(prose(i, n).encode())[0] for i, n in enumerate([6, 12, 30, 70])]
    vocabulary = decontaminate.Vocabulary(np.concatenate(items))
    space = np.vstack([np.random.default_rng(1).standard_normal((len(vocabulary), 16)), np.zeros((1, 16))]).astype(np.float32)
    matcher = decontaminate.Matcher([(i, w, w[-3:]) for i, w in enumerate(items)], vocabulary, space, 0.45, 0.7)
    texts = [prose(0, 6), None, prose(1, 12) + " " + prose(9, 300), "", prose(8, 90) + " " + prose(2, 30), prose(3, 70), "x", prose(7, 5)]
    texts = [t and t.encode() for t in texts]
    alone = {(i, item): hit for i, text in enumerate(texts) for (_, item), hit in matcher.find([text]).items()}
    assert matcher.find(texts) == alone
    assert {(0, 0), (2, 1), (4, 2), (5, 3)} <= alone.keys()


def test_license_notices(spark, odd):
    notice = "Released under the MIT License."
    docs = table(spark, [prose(1) + "\n" + notice, prose(2), notice, None, "", "Licensed under the Apache License, Version 2.0."])
    assert {(r.doc_id, r.license) for r in licenses.scan(docs).collect()} == {(0, "MIT"), (2, "MIT"), (5, "Apache-2.0")}
    assert licenses.scan(odd).count() == 0


def test_short_license_notices():
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.8)
    reserved = "LicenseRef-All-Rights-Reserved"
    assert scanner.find(b"All rights reserved.") == [(reserved, 1.0, 0, 2)]
    text = prose(1, 20) + "\nAll Rights Reserved\nReleased under the MIT License.\n" + prose(2, 20) + "\nall rights reserved"
    assert scanner.find(text.encode()) == [(reserved, 1.0, 20, 22), ("MIT", 1.0, 23, 27), (reserved, 1.0, 48, 50)]
    assert scanner.find(b"all rights are reserved") == []


@pytest.mark.parametrize("subject", ["This program", "This library", "Lapse Tools"])
def test_gnu_headers_are_told_apart(subject):
    header = """{} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as
        published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
    kinds = {
        "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.0": ("Library General", "2"),
        "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3"),
    }
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.8)
    for name, (kind, version) in kinds.items():
        text = prose(1, 90) + "\n" + header.format(subject, kind, version) + "\n" + prose(2, 90)
        assert [hit[0] for hit in scanner.find(text.encode())] == [name]
    both = [header.format(subject, *kinds[name]) for name in ("GPL-2.0", "AGPL-3.0")]
    assert [hit[0] for hit in scanner.find("\n".join(both).encode())] == ["GPL-2.0", "AGPL-3.0"]


def test_every_notice_is_named_as_itself():
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.8)
    for name, notice in licenses.TEMPLATES:
        assert [hit[0] for hit in scanner.find((prose(3, 70) + "\n" + notice + "\n" + prose(4, 70)).encode())] == [name]


@pytest.mark.parametrize("marks", [["1. ", "2. ", "3. "], ["* ", "* ", "* "]])
@pytest.mark.parametrize("holder", ["the copyright holder", "Lapse Tools Incorporated"])
def test_bsd_licenses_are_told_apart(marks, holder):
    clauses = [mark + clause.replace("the copyright holder", holder) for mark, clause in zip(marks, BSD[1:])]
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.8)
    for count, name in ((2, "BSD-2-Clause"), (3, "BSD-3-Clause")):
        text = "\n".join([BSD[0], *clauses[:count], 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS"'])
        assert [hit[0] for hit in scanner.find(text.encode())] == [name]


def test_notices_are_found_as_by_trying_all_windows():
    def shingles(words):
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    def split(text):
        return re.findall(r"[a-z0-9]+", text.lower())

    scanner, rng = licenses.Scanner(licenses.TEMPLATES, 0.8), np.random.default_rng(1)
    found = 0
    for seed in range(60):
        _, notice = licenses.TEMPLATES[seed % len(licenses.TEMPLATES)]
        words = notice.split()
        for at in rng.integers(0, len(words), seed % 4):
            words[at] = "changed"  # a damaged notice, made up for the test
        text = prose(seed, 40) + " " + " ".join(words) + " " + prose(seed + 99, 40)
        all_words, near = split(text), set()
        for name, template in licenses.TEMPLATES:
            want, size = shingles(split(template)), len(split(template))
            if any(len(want & shingles(all_words[i:i + size])) >= 0.8 * len(want) for i in range(len(all_words)) if want):
                near.add(name)
        names = {hit[0] for hit in scanner.find(text.encode())} - {"LicenseRef-All-Rights-Reserved"}
        assert names <= near and bool(names) == bool(near)
        found += bool(names)
    assert 20 < found < 60


def test_token_files_round_trip(spark, tmp_path):
    path, definition = str(tmp_path / "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "a <|endoftext|> b", prose(1), "ß\n" * 50]
    token_files.write_tokens(table(spark, texts), path, definition, file_bytes=400)
    tokenizer, start = Tokenizer.from_file(definition), 0
    for row, text in zip(token_files.read_tokens(spark, path).sort("doc_id").collect(), texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    damaged = bytearray(b"\n".join(token_files.pack(np.array([1]), [np.arange(9)])))
    damaged[-1] ^= 1
    with pytest.raises(ValueError):
        token_files.unpack(bytes(damaged))


def test_token_blocks_keep_any_ids():
    rng = np.random.default_rng(3)
    for documents in ([], [rng.integers(0, 1 << 16, 9000)], [np.zeros(0, np.int64), np.full(5000, 65535), np.arange(300) % 7, np.array([4])]):
        ids, found = token_files.unpack(b"\n".join(token_files.pack(np.arange(len(documents)), [d.astype(np.uint16) for d in documents])))
        assert len(ids) == len(documents)
        assert all(np.array_equal(a, b) for a, b in zip(found, documents))


def test_parts_are_encoded_as_in_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    texts = ["", " \n\n x  ", "it's 12ab!?", "a<|endoftext|>b", "\u1c8a\u1c8a! \U00010d50 \u088f\u088f!! \u3000 \u00a0x", prose(5)] * 2
    tokenizer = Tokenizer.from_str(definition)
    encoder = token_files.PartEncoder(definition, max_parts=10)
    for text in texts:
        assert encoder.encode([text]) == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint16).tobytes()]
    assert encoder.unlike


def test_pipeline_stages(spark, odd, tmp_path):
    spark.createDataFrame([(1, prose(2)[:200])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    docs = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == odd.columns
    ids = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 8 not in ids and 10 in ids and not {0, 1, 2} & ids


def test_pipeline_decides_by_row_where_ids_are_missing_or_shared(spark, tmp_path):
    leak = prose(40, 30)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(None, prose(41)), (None, prose(42)), (7, prose(43)), (7, prose(44))]
    rows = [*clean, clean[0], clean[2], (None, "12 !"), (7, None), (None, prose(45) + " " + leak), (7, leak + " " + prose(46)), (9, clean[1][1])]
    docs = spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, n_chars int")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        if name != "repeated passages":
            docs = stage(spark, docs, str(tmp_path))
    # of the copies with and without an id, the one with an id stays
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter([clean[0], (9, clean[1][1]), *clean[2:]])


def test_pipeline_keeps_documents_in_several_known_languages(spark):
    samples = {"aa": "kuta moki lupa tiko nalu", "bb": "schren grüft zwölk strunz pfahl", "cc": "дома мир вода небо река"}
    rows = [(i, " ".join([text] * 4), lang) for i, (lang, text) in enumerate(samples.items())]
    rows += [(3, " ".join(" ".join([t] * 4) for t in samples.values()), None), (4, "αβγδε ζηθικ λμνξο " * 9 + samples["aa"], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.label(rows[3][1], language.learn(docs))[1] < 0.5
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1, 2, 3}


def test_words_of_scripts_without_spaces():
    def words(text):
        data = text.encode()
        return [data[a:b].decode() for a, b in zip(*word_hashes(data)[1:])]

    assert words("“Hello”—wörld… том、日本語x。ไทย 𠀀𠀁!") == ["Hello", "wörld", "том", "日", "本", "語", "x", "ไ", "ท", "ย", "𠀀", "𠀁"]
    hashes = word_hashes("日本 x日 本".encode())[0].tolist()
    assert hashes[:2] == hashes[3:]


def test_short_and_unspaced_benchmark_items_are_found(spark):
    chinese = "长江流经哪些省份，最后在什么地方入海？"
    items = [(0, chinese), (1, "Who wrote Faust?"), (2, "?!"), (3, "ไทย")]
    texts = ["今天天气很好。" + chinese + "我们去公园。", prose(1) + " who wrote Faust " + prose(2), "who wrote", "Faust who", "wrote faust", "?! 今天天气很好。", "ภาษาไทย"]
    found = decontaminate.contaminated(table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found if r.item_id} == {(1, 1, 80), (6, 3, 4)}
    assert [(r.doc_id, r.overlap) for r in found if r.item_id == 0] == [(0, 1.0)]
    asked = spark.createDataFrame([(1, "Who wrote Faust?", "Goethe")], "item_id long, text string, answer string")
    answered = decontaminate.contaminated(table(spark, ["Who wrote Faust? Goethe did.", "Who wrote Faust?"]), asked, answer_col="answer")
    assert [r.doc_id for r in answered.collect()] == [0]


def test_language_path_is_the_best_of_all():
    assert language.viterbi(np.array([[10, -30, 0], [-30, 10, 0]]), 12).tolist() == [0, 1]
    rng = np.random.default_rng(3)
    paths = np.array(list(itertools.product(range(3), repeat=5)))
    for _ in range(300):
        scores = rng.integers(-12, 13, (5, 3))
        values = scores[np.arange(5), paths].sum(axis=1) - 12 * (np.diff(paths, axis=1) != 0).sum(axis=1)
        path = language.viterbi(scores, 12)
        assert scores[np.arange(5), path].sum() - 12 * np.count_nonzero(np.diff(path)) == values.max()


def test_totals_are_merged_eight_at_a_time(spark):
    parts = spark.createDataFrame([(i, np.array([i, 1.0]).tobytes()) for i in range(100)], "part int, total binary")
    merged = {r.part: np.frombuffer(r.total).tolist() for r in decontaminate.merge_totals(parts).collect()}
    assert merged == {i: [float(sum(range(100)[8 * i:8 * i + 8])), float(min(8, 100 - 8 * i))] for i in range(13)}


def test_letters_beyond_the_first_plane(spark):
    adlam, gothic, bold, han = "𞤀𞤣𞤤𞤢𞤥 𞤆𞤵𞤤𞤢𞤪", "𐌲𐌿𐍄𐌹𐍃𐌺", "𝐛𝐨𝐥𝐝", "𠀀𠀁"
    found = [language.letter_words(text) for text in (adlam, gothic, bold, han, "😀 \U000e0001")]
    assert [[language.SCRIPTS[s] for s in scripts] for _, _, _, scripts in found] == [["Adlam"] * 2, ["Gothic"], ["Latin"], ["Han"], []]
    samples = spark.createDataFrame([(adlam, "ff"), ("kuta moki lupa", "aa"), ("日本 かな カナ", "ja")], "text string, lang string")
    assert language.label(adlam, language.learn(samples))[:2] == ("ff", 1.0)
    lang, score, spans = language.label(adlam, language.learn(samples.where("lang != 'ff'")))
    assert lang != "und" and score == 0 and spans
