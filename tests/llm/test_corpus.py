"""Corpus operators against brute force, exact round trips and odd rows.

All texts, vectors and pages here are made up for the tests.
"""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockbook.llm import tokens, toxicity
from stockbook.llm.exact_search import exact_top_k
from stockbook.llm.mixing import mix_sources, repetition_rates
from stockbook.llm.multi_index import nearest_neighbours
from stockbook.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from stockbook.llm.packing import best_two_fit, pack_documents
from stockbook.llm.preferences import format_preferences
from stockbook.llm.token_files import token_files_read_back
from stockbook.llm.tokens import default_tokenizer, word_encoder
from stockbook.llm.url_filters import filter_urls
from stockbook.llm.warc import archives_read_back, read_archives, write_archives

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts, source="web"):
    return spark.createDataFrame([(k, t, "en", source, None, "own") for k, t in enumerate(texts)], DOCS)


ODD_TEXTS = [None, "", " \n ", "one", "ein Worté Σ", "same text here", "same text here", "x " * 30_000, "a\u0000b <|endoftext|>"]


def test_token_files_hold_the_tokenizer_s_ids_in_document_order(spark):
    got = token_files_read_back(documents(spark, ODD_TEXTS)).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(default_tokenizer()), 0
    for row, text in zip(got, ODD_TEXTS, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files_read_back(documents(spark, [])).count() == 0


def test_packing_places_every_piece_once_without_gaps(spark):
    rows = pack_documents(documents(spark, ODD_TEXTS)).collect()
    assert {r.doc_id for r in rows} == set(range(len(ODD_TEXTS)))
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert all(r.length == 2048 or r.start + r.length == max(q.start + q.length for q in rows if q.doc_id == r.doc_id) for r in rows)
    assert pack_documents(documents(spark, [])).count() == 0


def test_packed_pieces_are_the_tokenizer_s_ids(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = Counter()
    texts = [*ODD_TEXTS, ODD_TEXTS[5]]
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), 2048):
            part = ids[start : start + 2048]
            expected[doc, start // 2048, start, len(part), zlib.crc32(part.tobytes())] += 2
    docs = documents(spark, texts)
    rows = pack_documents(docs.union(docs)).collect()  # every row twice
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)


def test_two_pieces_replace_a_smaller_one_that_fills_less():
    # Greedy filling takes 6 and 3; 2 and 2 fill the gap of 4 better.
    assert sorted(map(sorted, best_two_fit(np.array([6, 3, 2, 2]), 10))) == [[0, 2, 3], [1]]
    lengths = np.random.default_rng(0).integers(1, 101, 3000)
    packed = best_two_fit(lengths, 100)
    assert sorted(k for b in packed for k in b) == list(range(3000))
    # No two pieces of over half a sequence fit together.
    assert len(packed) <= 1.01 * max(lengths.sum() / 100, (lengths > 50).sum()) + 1


def overlap(a, b):
    both = sum((a & b).values())
    return both / max(1, sum(a.values()) + sum(b.values()) - both)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(60):
        base = words(rng, rng.randint(20, 150)).split()
        for edits in (0, 0, 1, 3):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert len(classes) == len(texts)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append(Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter({(): 1}))
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(texts)):
        for j in range(i):
            if overlap(sets[i], sets[j]) >= 0.8:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    wrong = sum(classes[k] != root(k) for k in range(len(texts)))
    assert wrong <= 2  # pairs right at the bound may share no band
    kept = without_near_duplicates(documents(spark, texts))
    assert kept.columns == documents(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes.values()))


def test_pairs_within_a_large_family_are_found(spark):
    # All texts share a template and overlap by 0.78; the two of each pair share two shingles more and overlap by 0.802.
    rng = random.Random(6)
    template = words(rng, 164)
    texts = []
    for _ in range(40):
        own = words(rng, 2)
        texts += [f"{template} {own} {words(rng, 20)}" for _ in range(2)]
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert classes == {k: k - k % 2 for k in range(len(texts))}


def test_a_repeated_document_and_one_without_an_id(spark):
    rows = [(1, "some words that are here twice", None, None, None, None)] * 2 + [(None, "no id", None, None, None, None)] * 2
    kept = without_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 0, 1]


def test_mixing_reaches_the_weights_and_repeats_itself(spark):
    a = documents(spark, ["ten chars!"] * 3000, "a")
    b = spark.createDataFrame([(10_000 + k, "ten chars!", None, None, None, None) for k in range(1000)], DOCS)
    docs = a.union(b)
    rates = {r.source: r.rate for r in repetition_rates(docs, {"a": 1, None: 3}).collect()}
    assert rates == {"a": pytest.approx(1 / 3), None: pytest.approx(3)}
    mixed = [r.doc_id for r in mix_sources(docs, {"a": 1, None: 3}).collect()]
    small = sum(k >= 10_000 for k in mixed)
    assert abs(small - 3000) < 250 and abs(len(mixed) - small - 1000) < 150
    assert mixed != sorted(mixed)
    assert Counter(mixed) == Counter(r.doc_id for r in mix_sources(docs, {"a": 1, None: 3}).collect())
    counts = Counter(Counter(k for k in mixed if k >= 10_000).values())
    assert abs(counts[3] / 1000 - 0.224) < 0.05  # Poisson(3) at 3
    assert mix_sources(documents(spark, [])).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score long")


def test_exact_search_breaks_ties_by_id_and_skips_odd_vectors(spark):
    rng = np.random.default_rng(1)
    points = np.round(rng.standard_normal((400, 6)), 1)
    points[100:350] = points[100]  # a vector that occurs 250 times
    rows = [(k, v.tolist(), 0) for k, v in enumerate(points)]
    odd = [(1000, None, 0), (1001, [], 0), (1002, [float("nan")] * 6, 0), (1003, [None] * 6, 0), (1004, [float("inf")] * 6, 0), (1005, [1.0], 0)]
    table = vectors(spark, rows + odd)
    found = exact_top_k(table, table.filter("vec_id % 50 = 0"), 5).collect()
    whole = np.floor(256 * points.astype(np.float32).astype(float)).astype(int)
    want = set()
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        order = sorted((k for k in range(400) if k != q), key=lambda k: (-scores[k], k))[:5]
        want |= {(q, r, k, int(scores[k])) for r, k in enumerate(order, 1)}
    assert {tuple(r) for r in found} == want
    assert exact_top_k(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_of_a_small_table_are_complete_and_recall_is_high(spark):
    rng = np.random.default_rng(2)
    few = vectors(spark, [(k, v.tolist(), 0) for k, v in enumerate(rng.standard_normal((7, 4)))] + [(9, [0.0] * 4, 0), (10, None, 0)])
    assert nearest_neighbours(few, few, 20).count() == 7 * 6
    points = rng.standard_normal((3000, 16)).astype(np.float32)
    table = vectors(spark, [(k, v.tolist(), 0) for k, v in enumerate(points)])
    got = {(r.query_id, r.vec_id) for r in nearest_neighbours(table, table.filter("vec_id % 100 = 0")).collect()}
    scores = points[::100].astype(float) @ points.astype(float).T
    scores[np.arange(30), np.arange(30) * 100] = -np.inf
    want = {(100 * q, int(k)) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :20]) for k in row}
    assert len(got & want) >= 0.9 * len(want)


def test_neighbours_of_odd_vectors(spark):
    rows = [(k, [float(k % 5 - 2)]) for k in range(40)] + [(3, [1.0]), (3, [1.0]), (90, [0.0]), (91, None), (92, []), (93, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(vectors, vectors.filter("vec_id IN (4, 90, 93)"), k=3).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(4, 1, 9, 4.0), (4, 2, 14, 4.0), (4, 3, 19, 4.0)]
    empty = vectors.filter("vec_id < 0")
    assert nearest_neighbours(empty, empty).count() == nearest_neighbours(empty, vectors).count() == nearest_neighbours(vectors, empty).count() == 0


def test_mixing_at_the_edges(spark):
    blank = documents(spark, [None] * 300, "blank")
    assert mix_sources(blank).count() == 300  # no text can reach a share, so each stays once
    texts = documents(spark, ["some words"] * 50)
    assert mix_sources(texts, {"elsewhere": 1.0}).count() == 0
    tiny = documents(spark, ["ab"], "tiny").union(documents(spark, ["x" * 1000] * 200, "large"))
    copies = {r.source: r["count"] for r in mix_sources(tiny, {"tiny": 1.0, "large": 1.0}).groupBy("source").count().collect()}
    assert abs(copies["tiny"] - 50_000) < 1500 and 50 < copies["large"] < 150
    assert mix_sources(documents(spark, [])).count() == 0


def test_archives_round_trip_and_roll(spark):
    long = "<p>" + "shared " * 30
    pages = [(3, "http://a/", long), (1, "http://b/ x\r\n", long), (2, None, None), (5, "", "short"), (4, "http://c/", "short"), (6, "http://d/é", long + "é\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in archives_read_back(table).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        again = (("revisit", 1) if page == 3 else ("response", None))
        assert got[page] == (len(data), hashlib.sha256(data).hexdigest(), *again)
    assert archives_read_back(table.limit(0)).count() == 0


def test_archives_are_the_same_bytes_each_time(spark, scratch_dir):
    rng = random.Random(3)
    table = spark.createDataFrame([(k, f"http://a/{k}", words(rng, 50)) for k in range(40)], "page_id long, url string, html string").coalesce(1)
    digests = []
    for name in ("one", "two"):
        manifest = write_archives(table, f"{scratch_dir}/{name}", file_bytes=2000)
        files = [f for _, _, fs in os.walk(f"{scratch_dir}/{name}") for f in fs if not f.startswith(".")]
        assert len(files) == manifest.count() > 3 and not any(f.endswith(".tmp") for f in files)
        digests.append({f: hashlib.sha256(open(f"{scratch_dir}/{name}/{f}", "rb").read()).digest() for f in files})
        assert read_archives(manifest).count() == 40
    assert digests[0] == digests[1]


def test_toxicity_learns_words_and_stems():
    rng = random.Random(4)
    clean = [words(rng, rng.randint(10, 200)) for _ in range(500)]
    # Made-up insults: one whole word and one stem with changing endings.
    toxic = [t + " zorgon vexil" + rng.choice("abcdefgh") * 2 + " " + words(rng, 5) for t in clean[:200]]
    net = toxicity.fit(clean + toxic, np.array([0.0] * 500 + [1.0] * 200, np.float32))
    scorer = toxicity.Scorer(net)
    fresh = [words(rng, 150) for _ in range(100)]
    hit = scorer.scores([words(rng, 700) + " zorgon vexilcc " + t for t in fresh])
    miss = scorer.scores(fresh)
    assert (hit >= 0.5).mean() > 0.9 and (miss >= 0.5).mean() < 0.1
    assert scorer.scores([None, "", "..."]).tolist() == [0, 0, 0]
    assert toxicity.Scorer(toxicity.fit([], np.zeros(0, np.float32))).scores(["word"])[0] < 0.5


def test_toxicity_is_learnt_from_long_texts(spark):
    rng = random.Random(8)
    # Made-up insults in every third text; no text is under 3,000 characters.
    texts = [words(rng, 700) + (" zorgon vexil " + words(rng, 50)) * (k % 3 == 0) for k in range(240)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(240)], "doc_id long, toxic int")
    sample, kinds = toxicity.training_sample(documents(spark, texts), labels)
    assert sorted(sample) == sorted(texts) and kinds.sum() == 80
    assert len(toxicity.training_sample(documents(spark, texts), labels, 10)[0]) == 20
    with pytest.raises(ValueError, match="toxic = 1"):
        toxicity.training_sample(documents(spark, texts).filter("doc_id % 3 != 0"), labels)


def test_an_entry_with_a_query_blocks_only_that_address(spark):
    entries = spark.createDataFrame(
        [("l", "http://a.example/view?id=7", "2024-01-01", True), ("l", "a.example/all/", "2024-01-01", True)],
        "list_name string, value string, noted_at string, listed boolean",
    )
    seen = {
        "https://A.example/view/?id=7#top": 1, "http://a.example/view?id=8": 0, "http://a.example/view": 0, "http://a.example/view?id=7/8": 0,
        "http://a.example/all?id=7": 1, "http://a.example/all": 1, "?id=7": 0,
    }
    captures = spark.createDataFrame([(k, u, "2024-02-01") for k, u in enumerate(seen)], "page_id long, url string, fetched_at string")
    assert {r.url: r.matches for r in filter_urls(captures, entries).collect()} == seen


def test_urls_are_judged_by_the_lists_of_their_day(spark):
    notes = [
        ("l", "Bad.example", "2024-01-10", True), ("l", "bad.example", "2024-02-10", False), ("l", "http://ok.example/ads/", "2024-01-01", True),
        ("l", None, "2024-01-01", True), ("l", "never.example", None, True),
    ]
    entries = spark.createDataFrame(notes, "list_name string, value string, noted_at string, listed boolean")
    seen = [
        (1, "https://www.bad.example/x?y", "2024-01-10", 1), (2, "http://bad.example:80", "2024-02-10", 0), (3, "http://bad.example", "2024-01-09", 0),
        (4, "http://ok.example/ads/1", "2024-06-01", 1), (5, "http://ok.example/adverts", "2024-06-01", 0), (6, None, "2024-06-01", 0),
        (7, "http://never.example/", "2024-06-01", 0), (8, "http://bad.example/", None, 0), (9, "http://notbad.example/", "2024-01-15", 0),
    ]
    captures = spark.createDataFrame([r[:3] for r in seen], "page_id long, url string, fetched_at string")
    got = {r.page_id: (r.matches, r.blocked) for r in filter_urls(captures, entries).collect()}
    assert got == {page: (n, n > 0) for page, _, _, n in seen}
    assert filter_urls(captures, entries.limit(0)).filter("blocked").count() == 0


def test_preferences_share_a_prompt_and_mark_answers(spark):
    # Invented chat turns.
    turns = [(1, s, 0, "user", "Hi") for s in ("chosen", "rejected")]
    turns += [(1, "chosen", 1, "assistant", "Hello!"), (1, "rejected", 1, "assistant", "What?"), (1, "rejected", 2, "user", None)]
    turns += [(2, s, 0, None, "Same") for s in ("chosen", "rejected")] + [(3, "chosen", 0, "assistant", "Alone")]
    table = spark.createDataFrame(turns + turns[:1], "pair_id long, side string, turn long, role string, text string")
    rows = {r.pair_id: r for r in format_preferences(table).collect()}
    assert rows[1].prompt == "<|user|>\nHi<|end|>\n" and rows[1].prompt_turns == 1
    assert rows[1].chosen == "<|assistant|>\nHello!<|end|>\n"
    assert [rows[1].rejected[s.start : s.start + s.length] for s in rows[1].rejected_learnt] == ["What?<|end|>"]
    assert (rows[2].prompt, rows[2].chosen, rows[2].rejected) == ("<|user|>\nSame<|end|>\n", "", "")
    assert rows[3].prompt == "" and rows[3].rejected == "" and len(rows[3].chosen_learnt) == 1


def test_word_by_word_ids_are_those_of_the_whole_text():
    texts = ["It's 10. a0b, no... x!! ok? a_.", "é́. ², ½. ΣΑΣ. İs", "a .b\n.\tc.\r\nd", "<|endoftext|>. a<|endoftext|>b", "x." * 5, "0", "", None]
    encoder = word_encoder(open(default_tokenizer(), encoding="utf-8").read())
    whole = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    for _ in range(2):  # new words first, then known ones
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [found.ids for found in whole]


def test_frequent_words_reach_the_tokenizer_once(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 30)
    encoder = tokens.WordEncoder(open(default_tokenizer(), encoding="utf-8").read())
    asked, ids = [], encoder.ids
    encoder.ids = lambda *given: asked.extend(" ".join(given[-1]).split()) or ids(*given)
    rng = random.Random(1)
    texts = [f"Often, {words(rng, 10)} ÉTÉ## İ. чай?! {k}" for k in range(40)]
    found = [next(encoder.encode([text])) for text in texts]
    assert asked.count("Often") == asked.count("ÉTÉ") == asked.count("чай") == 1
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
