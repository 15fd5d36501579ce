"""The filter audit against filters applied one after another, on made-up texts."""

import random
import re
from collections import Counter
from itertools import permutations

from stockbook.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, lang string, source string, quality string, toxic string"
LABELS = "doc_id long, quality int, toxic int"


def one_by_one(docs, labels):
    marks = {d: (q, t) for d, q, t in labels}
    fails = []
    for doc, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in docs),
        }
        fails.append((lang or "", {f for f, yes in found.items() if yes}, marks.get(doc, (None, None))))
    out, total = {}, Counter()
    for part in {p for p, _, _ in fails}:
        for order in map("".join, permutations("ABCDE")):
            left = [(f, m) for p, f, m in fails if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [(f, m) for f, m in left if name in f]
                left = [(f, m) for f, m in left if name not in f]
                out[part, order, step] = (
                    len(left), len(removed), sum(name in f for f in gone), sum(p == part and f == {name} for p, f, _ in fails),
                    sum(m[0] == 1 for _, m in removed), sum(m[1] == 1 for _, m in removed),
                )
                gone += [f for f, _ in removed]
                total[part, name] += len(removed)
    return {(*key, *row, total[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_every_order_matches_filters_applied_one_by_one(spark):
    rng = random.Random(4)
    vocabulary = ["Ärger", "wort", "NASA", "le", "|", "a#b", "x y", "\U0001f600"] + [f"w{k}" for k in range(300)]
    texts = [rng.choice([" ", "\n", "\t\x0b "]).join(rng.choices(vocabulary[rng.choice([0, 6, 8]) :], k=rng.choice([3, 99, 100, 140]))) for _ in range(60)]
    texts += ["AB" + "c" * 17, "AB" + "c" * 18, "AB" + "c" * 19, "", None, " \n", *texts[:20], *texts[:5], *["the same"] * 30]
    docs = [(k, t, rng.choice(["en", "de", None, ""])) for k, t in enumerate(texts)]
    docs += [docs[3], docs[61], (None, "the same", "en"), (None, texts[0], "de")]
    rng.shuffle(docs)
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, len(texts), 2)]
    table = spark.createDataFrame([(d, t, lang, "web", "own", "own") for d, t, lang in docs], DOCS)
    got = audit_filters(table, spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == 3 * 600 and {tuple(r) for r in got} == one_by_one(docs, labels)


def test_without_documents_or_labels(spark):
    none = spark.createDataFrame([], LABELS)
    assert audit_filters(spark.createDataFrame([], DOCS), none).count() == 0
    one = audit_filters(spark.createDataFrame([(1, None, None, None, None, None)], DOCS), none).collect()
    assert len(one) == 600 and {(r.part, r.removed) for r in one if r.filter_order[r.step - 1] == "A"} == {("", 1)}
