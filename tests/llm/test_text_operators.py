"""The text operators against plain versions of what they promise, on small rows and the sample tables.

All texts written here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import contamination, jobs, language, licenses, near_copies, pieces, repeats, token_files, toxicity
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Clashing names on purpose: the operators use such columns themselves.
ODD = DOCS + ", node long, start string, component string, _node string, _row string, label int"
ODD_TEXTS = [None, "", " ", "\n\n", "!!! ???", "a", "a b", "ab" * 3000, "the " * 20000, "x\u00a0y\u2028z \U0001f600", "\x00", "▁ ▁"]


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("bcdfglmnrst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(n)]


def sentences(seed: int, n: int) -> str:
    w = words(seed, n)
    return " ".join(" ".join(w[i : i + 9]).capitalize() + "." for i in range(0, n, 9))


def table(spark, texts, schema=DOCS):
    rest = (None,) * (schema.count(",") - 1)
    return spark.createDataFrame([(i, t, *rest) for i, t in enumerate(texts)], schema)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i % 4 else None, t, "en", None, None, 1, "s", "c", "n", "r", 2) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[:3] + rows, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], ODD)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()


# Licences


def plain_scan(text: str | None):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    at = [(i, label) for i in range(len(w)) for p, label in licenses.BASE_PHRASES.items() if w[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in at]
    return len(w), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))


def test_license_phrases_match_a_plain_scan(spark, folder, odd):
    extra = table(spark, ["CC BY cc-by; All RIGHTS, reserved", "general public licenses", "cc\u00e9 by cc by", "\u212acc by"])
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    docs = docs.union(extra.select("doc_id", "text")).union(odd.select("doc_id", "text"))
    found = licenses.license_summary(docs).collect()
    want = [plain_scan(r.text) for r in docs.collect()]
    got = [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)


def test_covered_license_detections_are_dropped(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "This is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: MIT",
        "a mit b",
    ]
    got = {r.doc_id: r.labels for r in licenses.license_summary(table(spark, texts)).collect()}
    assert got == {0: "apache-2.0", 1: "gpl,gpl-3.0", 2: "mit", 3: ""}


# Repeated passages


def test_pasted_passage_is_found_and_cut(spark):
    passage = sentences(1, 60)
    a, b, c = sentences(2, 90), sentences(3, 90), sentences(4, 90)
    pasted = b[:200].rsplit(" ", 1)[0].rstrip(".,")
    docs = table(spark, [f"{a} {passage} {a[:50]}", f"{pasted} {passage} {b[200:]}", c, f"{c}\nAll rights reserved.", None])
    rows = {r.doc_id: r for r in repeats.repeated_passages(docs).collect()}
    assert set(rows) == {1, 3}
    text = docs.collect()[1].text
    assert text[rows[1].start : rows[1].stop] == passage and rows[1].first_doc_id == 0
    left = {r.doc_id: r.text for r in repeats.without_repeated_passages(docs).collect()}
    assert left[1] == text.replace(passage, "") and left[0] == docs.collect()[0].text and left[4] is None
    assert "rights" in left[3] and c not in left[3]


def plain_repeats(texts: list[str | None], width: int) -> set[tuple[int, int, int, int]]:
    """(text, first word, one after the last, earliest text) of every passage, by looking up all windows."""
    met, out = {}, []
    for i, t in enumerate(texts):
        w = (t or "").lower().split()
        for a in range(len(w) - width + 1):
            text, place = met.setdefault(tuple(w[a : a + width]), (i, a))
            if text != i or a - place >= width:
                if out and out[-1][0] == i and a <= out[-1][2]:
                    out[-1][2:] = [a + width, min(out[-1][3], text)]
                else:
                    out.append([i, a, a + width, text])
    return set(map(tuple, out))


def test_passages_within_sentences_match_comparing_all_windows(spark):
    shared, draw = words(21, 300), random.Random(22)
    texts = [" ".join(words(23, 90) + shared + words(24, 90)), None, "the " * 300, "Caf\u00c9\u2003\U0001f600 " * 70]
    # Passages of 39, 40 and 51 words that begin and end in mid-sentence, in texts without any capital or stop.
    for i, n in enumerate([39, 40, 51, 51, 120, 299] * 3):
        a = draw.randrange(len(shared) - n)
        texts.append(" ".join(words(30 + i, 50) + shared[a : a + n] + words(60 + i, 50)))
    texts.append(sentences(90, 15) + " And then " + sentences(1, 51)[20:] + " " + texts[4].upper())
    want = plain_repeats(texts, repeats.PASSAGE_WORDS)
    assert len(want) > 15
    got = set()
    for r in repeats.repeated_passages(table(spark, texts)).collect():
        first = len(texts[r.doc_id][: r.start].split())
        assert len(texts[r.doc_id][r.start : r.stop].split()) == r.n_words
        got.add((r.doc_id, first, first + r.n_words, r.first_doc_id))
    assert got == want


# Languages


def test_best_path_matches_trying_all_paths():
    import itertools

    import numpy as np

    draw = np.random.default_rng(5)
    offsets = np.array([0, 6, 6, 7, 12])
    fit = draw.normal(0, 2, (12, 3))
    got = language.best_path(fit, offsets, 1.5)
    for a, b in zip(offsets, offsets[1:]):
        score = lambda p: sum(fit[a + i, x] for i, x in enumerate(p)) - 1.5 * sum(x != y for x, y in zip(p, p[1:]))
        assert b == a or np.isclose(score(got[a:b]), max(map(score, itertools.product(range(3), repeat=b - a))))


def test_language_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    known = {r.doc_id: r.lang for r in documents(spark, folder)}
    found = jobs.language_of_documents(spark, folder).collect()
    assert len(found) == len(known)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    held = [r for r in found if r.held_out]
    assert sum(r.lang_pred == known[r.doc_id] for r in held) >= 0.97 * len(held)


# Pieces and token files


def test_piece_ids_match_the_library(spark, folder, odd):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.model_bytes())
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").union(odd.select("doc_id", "text"))

    def digest(x):
        return hashlib.sha256(x.encode()).hexdigest()

    want = []
    for r in docs.collect():
        ids = library.encode(r.text or "", add_eos=True)
        want.append((r.doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids))))
    assert sorted(map(tuple, pieces.encoding_digests(docs, pieces.model_bytes()).collect()), key=str) == sorted(want, key=str)


def test_token_files_match_the_library(spark, folder):
    import numpy as np
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(token_files.tokenizer_definition())
    start, want = 0, []
    rows = sorted(documents(spark, folder), key=lambda r: (r.doc_id is not None, r.doc_id))
    for r in rows:
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, token_files.END_ID]
        want.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    got = jobs.token_file_index(spark, folder).collect()
    if len({r.doc_id for r in rows}) == len(rows):
        assert sorted(map(tuple, got)) == want
    assert sorted((r.doc_id or -1, r.n_tokens, r.ids_crc32) for r in got) == sorted((d or -1, n, c) for d, _, n, c in want)


def test_odd_words_match_the_tokenizers_library():
    import numpy as np

    ours = token_files.WordTokenizer(token_files.tokenizer_definition())
    texts = [t for t in ODD_TEXTS if t] + [
        "It's WE'LL don't!!'s 'S", "Stra\u00dfe \u00c9T\u00c9 \u0130x \u00d7\u00f7 e\u0301", "a<|endoftext|>b", "x\ty\r\nz\x1cw", "12\u00b2 \u0394\u03a3 \u03a3",
    ]
    for text, ids in zip(texts, ours.encode(texts)):
        assert np.frombuffer(ids, np.uint32).tolist() == [*ours.library.encode(text, add_special_tokens=False).ids, 2]


def test_packed_blocks_round_trip():
    import numpy as np

    draw = np.random.default_rng(3)
    for n in (0, 1, 1023, 1024, 5000):
        for top in (1, 2, 50_000, 2**32):
            ids = draw.integers(0, top, n).astype(np.uint32)
            ids[::97] = top - 1
            page = token_files.pack(ids)
            assert (token_files.unpack(page)[:n] == ids).all()
            assert (token_files.unpack(page, 1, 2)[: max(0, n - 1024)] == ids[1024:2048]).all()


# Benchmark passages


def test_benchmark_passages_exact_edited_and_absent(spark):
    item, short = words(11, 50), words(12, 3)
    edited = item[:20] + ["changed"] + item[21:]
    broken = [w for i, w in enumerate(item) if i % 4]
    around = sentences(13, 80)
    texts = [f"{around} {' '.join(x)} {around}" for x in (item, edited, broken, short)] + [around, " ".join(item).upper(), None, ""]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short)), (9, None), (10, "")], "item_id long, text string")
    docs = table(spark, texts)
    got = {(r.doc_id, r.item_id): r for r in contamination.benchmark_matches(docs, bench).collect()}
    assert set(got) == {(0, 7), (1, 7), (3, 8), (5, 7)}
    assert (got[0, 7].first_word, got[0, 7].n_words, got[0, 7].similarity) == (80, 50, 1.0)
    assert {r.doc_id for r in contamination.without_benchmark(docs, bench).collect()} == {2, 4, 6, 7}


# Near-copies


def plain_classes(texts: list[str | None]) -> list[int]:
    sets = []
    for t in texts:
        w = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    top = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            a, b = sets[i], sets[j]
            if (texts[i] or "") == (texts[j] or "") or a and b and len(a & b) >= 0.8 * len(a | b):
                x, y = sorted((top[i], top[j]))
                top = [x if k == y else k for k in top]
    return top


def test_near_copy_classes_match_comparing_all_pairs(spark):
    draw, texts = random.Random(8), list(ODD_TEXTS)
    for seed in range(12):
        chain = words(100 + seed, 150 if seed else 400)
        for _ in range(30 if not seed else seed):
            texts.append(" ".join(chain))
            chain = [*chain]
            chain[draw.randrange(len(chain))] = f"edit{draw.random()}"[2:]
    texts += [texts[20], texts[20].upper(), None]
    got = {r.doc_id: r for r in near_copies.near_copy_classes(table(spark, texts)).collect()}
    want = plain_classes(texts)
    assert [got[i].class_id for i in range(len(texts))] == want
    assert [i for i in got if got[i].kept] and {i for i in got if got[i].kept} == set(want)
    left = near_copies.without_near_copies(table(spark, texts)).collect()
    assert {r.doc_id for r in left} == set(want) and len(left) == len(set(want))


def test_similar_pairs_in_a_hot_group(spark):
    """Texts that all share two thirds of their words, in similar pairs; words are made up for the test."""
    draw = random.Random(11)
    common = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(300):
        own = common[:]
        start = draw.randrange(160)
        own[start : start + 40] = [f"own{i}x{j}" for j in range(40)]
        near = own[:]
        near[draw.randrange(200)] = f"edit{i}"
        texts += [" ".join(own), " ".join(near)]
    got = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == plain_classes(texts)


def test_texts_of_one_template_are_compared_only_once(spark, monkeypatch):
    """Texts 0.7 alike share bands, but none of the shingles by which similar texts would meet; words are made up for the test."""
    common = [f"w{i}" for i in range(169)]
    texts = [" ".join([*common[:50], *(f"own{i}x{j}" for j in range(31)), *common[50:]]) for i in range(60)]
    compared, verified = [], near_copies._verified
    monkeypatch.setattr(near_copies, "_verified", lambda pairs, of: compared.append(pairs.count()) or verified(pairs, of))
    got = near_copies.near_copy_classes(table(spark, texts)).collect()
    assert all(r.class_id == r.doc_id for r in got) and len(got) == 60
    assert len(compared) == 1 and compared[0] <= 60 * near_copies.BANDS


# Toxicity


def test_toxicity_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = jobs.toxicity_scores(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id in toxic]
    right = [r for r in held if r.predicted == toxic[r.doc_id]]
    assert len(right) >= 0.98 * len(held)


def test_example_index_is_filled_in_little_memory():
    """Filling needs little beyond the postings themselves, and parts give what all examples at once give."""
    n, each, n_terms = 2000, 500, 5000
    draw = np.random.default_rng(4)
    term = np.concatenate([np.sort(draw.choice(n_terms, each, replace=False)) for _ in range(n)]).astype(np.int32)
    times = draw.integers(1, 9, len(term), np.int32)

    def empty():
        return toxicity.Examples(np.arange(n_terms, dtype=np.uint64), np.ones(n_terms), np.arange(n), np.zeros(n), 0.1)

    def parts():
        for i in range(0, n, 100):
            some = slice(i * each, (i + 100) * each)
            yield np.repeat(np.arange(i, i + 100), each), term[some], times[some]

    whole, model = empty(), empty()
    whole.fill(np.repeat(np.arange(n), each), term, times)
    tracemalloc.start()
    model.fill_from(np.bincount(term, minlength=n_terms), parts())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * len(term)
    assert all(np.array_equal(getattr(model, a), getattr(whole, a)) for a in ("starts", "owner", "own"))


def test_toxic_word_in_long_clean_text(spark):
    """Clean examples count too: one foul word makes a short text toxic, but not a long one like the clean examples."""
    draw = random.Random(3)
    common = words(1, 400)
    clean = [" ".join(draw.choices(common, k=600)) for _ in range(60)]
    # "zurgle" is a foul word made up for the test.
    toxic = [" ".join([*draw.choices(common, k=12), "zurgle", "zurgle"]) for _ in range(30)]
    texts = [*clean, *toxic, " ".join([*draw.choices(common, k=3000), "zurgle"]), " ".join([*draw.choices(common, k=12), "zurgle"])]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(90)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    learnt = [i for i in range(90) if zlib.crc32(str(i).encode()) % 3 != 1]
    assert sorted(model.doc_ids.tolist()) == learnt
    assert len(model.terms) == len({w for i in learnt for w in texts[i].split()})
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert scores[90] < toxicity.TOXIC_FROM <= scores[91]


def test_outlines_never_part_similar_texts():
    """Two texts differ in at most as many cells as there are shingles that only one of them has."""
    rng = np.random.default_rng(5)
    for size in (1, 40, 3000):
        first = rng.integers(0, 2**63, size).astype(np.uint64)
        second = np.concatenate([first[: size * 9 // 10], first[:3], rng.integers(0, 2**63, size // 10).astype(np.uint64)])
        offsets = np.array([0, len(first), len(first) + len(second), len(first) + len(second)])
        sizes, parity = near_copies.outlines(np.concatenate([first, second]), offsets)
        assert sizes.tolist() == [len(set(first)), len(set(second)), 0] and not parity[2].any()
        cells = sum(int(x).bit_count() for x in (parity[0] ^ parity[1]).view(np.uint64))
        assert cells <= len(set(first) ^ set(second))


def test_nearest_examples_match_comparing_with_all():

    draw = np.random.default_rng(2)
    counts = draw.poisson(0.15, (700, 30))
    counts[counts.sum(axis=1) == 0, 0] = 1
    idf = draw.uniform(1, 5, 30)
    model = toxicity.Examples(np.arange(30, dtype=np.uint64), idf, np.arange(700), draw.integers(0, 2, 700).astype(float), 0.1)
    owner, term = np.nonzero(counts)
    model.fill(owner, term, counts[owner, term])
    weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * idf
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    for q in weights[:40]:
        _, cosine = model.nearest(np.flatnonzero(q), q[q > 0])
        assert np.allclose(cosine, np.sort(weights @ q)[::-1][: toxicity.NEIGHBOURS])


# Odd and empty tables for all


def operators(spark):
    labels = spark.createDataFrame([(1, 1, 1), (2, None, None), (None, 1, 1), (3, 0, 0)], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([(1, "the the the the the the the"), (None, None)], "item_id long, text string")
    return {
        "licences": licenses.license_summary,
        "languages": lambda d: language.label_spans(d, language.learn_languages(d)),
        "pieces": lambda d: pieces.encode_documents(d, pieces.model_bytes()),
        "classes": near_copies.near_copy_classes,
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.learn_toxicity(d, labels)),
    }, {
        "one of each": near_copies.without_near_copies,
        "no repeats": repeats.without_repeated_passages,
        "no benchmark": lambda d: contamination.without_benchmark(d, bench),
        "not toxic": lambda d: toxicity.without_toxic(d, toxicity.learn_toxicity(d, labels)),
    }


def test_odd_and_empty_tables(spark, odd, empty):
    per_row, filters = operators(spark)
    for name, run in per_row.items():
        assert run(odd).count() == odd.count(), name
        assert run(empty).count() == 0, name
    for name, run in filters.items():
        left = run(odd)
        assert left.columns == odd.columns and left.count() <= odd.count(), name
        assert run(empty).count() == 0, name
    assert near_copies.without_near_copies(odd).count() == len({t or "" for t in ODD_TEXTS})
    assert filters["not toxic"](odd).count() == odd.count()
    assert repeats.repeated_passages(empty).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert 0.6 * docs.count() < out.count() < docs.count()
    assert out.where("not round_trip").count() == 0
    assert out.select(F.min(F.size("ids") == F.col("n_tokens"))).first()[0]
    assert os.environ["TOKENIZER_DIR"]


def test_names_heads_and_clauses_of_licences(spark):
    texts = {
        "Apache License Version 2.0, January 2004": "apache-2.0",
        "Mozilla Public License Version 2.0": "mpl-2.0",
        "Eclipse Public License - v 2.0": "epl-2.0",
        "Boost Software License - Version 1.0": "boost-1.0",
        "SIL Open Font License 1.1": "ofl-1.1",
        "available under Apache 2.0": "apache-2.0",
        "GNU General Public License Version 3": "gpl,gpl-3.0",
        "CC BY-SA 4.0": "cc-by,cc-by-sa",
        "Redistributions of source code must retain the above copyright notice, this list": "bsd",
        "This permission notice shall be included in all copies or substantial portions of it": "mit",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General": "agpl-3.0",
        "we met at mit and at the zlib of apache": "",
    }
    got = [r.labels for r in licenses.license_summary(table(spark, list(texts))).orderBy("doc_id").collect()]
    assert got == list(texts.values())


def test_many_languages_keep_their_numbers():
    draw = np.random.default_rng(4)
    fit = draw.normal(size=(40, 300)).astype(np.float32)
    fit[:20, 277] += 9
    fit[20:, 131] += 9
    assert language.best_path(fit, np.array([0, 40]), 12.0).tolist() == [277] * 20 + [131] * 20


def test_numbers_are_no_letters(spark):
    docs = table(spark, ["one two three", "½ 12", "²", "un deux", "é"]).drop("lang").selectExpr("*", "if(doc_id = 0, 'en', 'fr') AS lang")
    got = {r.doc_id: r.lang_pred for r in language.label_spans(docs, language.learn_languages(docs)).collect()}
    assert got[1] == got[2] == language.UNKNOWN and language.UNKNOWN not in (got[0], got[4])


def plain_windows(text: list[str], item: list[str]) -> float:
    """Greatest weighted similarity of the item's shingles with any window of as many shingles."""
    grams = lambda w: [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    mine, theirs, best = Counter(grams(item)), grams(text), 0.0
    for start in range(len(theirs)):
        window = Counter(theirs[start : start + mine.total()])
        best = max(best, (mine & window).total() / (mine | window).total())
    return best


def test_benchmark_matches_equal_comparing_every_window(spark):
    items = [words(900 + i, n) for i, n in enumerate((12, 60, 300, 1000))]
    draw, texts = random.Random(6), []
    for item in items:
        for changes in (0, 1, len(item) // 70, len(item) // 50, len(item) // 30, len(item) // 10):
            text = list(item)
            for i in range(changes):  # words added at even distances
                text.insert((i + 1) * len(text) // (changes + 1), f"added{i}")
            texts.append(words(draw.randrange(10**6), 40) + text + words(draw.randrange(10**6), 30))
    docs = table(spark, [" ".join(t) for t in texts])
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.benchmark_matches(docs, benchmark).collect()}
    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if plain_windows(t, item) >= contamination.SIMILARITY}
    assert got == want and len(want) > len(items) * 2
