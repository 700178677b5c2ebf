"""Every order of the filters against a plain count over small odd documents."""

import random
import re
from itertools import permutations

from carelake.llm import filter_audit


def plain_failures(docs):
    for key, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((t or "") == text and k < key for k, t, _ in docs)
        yield part or "", {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                           "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier}


def plain_audit(docs, labels):
    rows = [(part, fails, *labels.get(key, (0, 0))) for (part, fails), (key, *_) in zip(plain_failures(docs), docs)]
    out = {}
    for part in {r[0] for r in rows}:
        mine, shapley = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[1][f]]
                before = sum(r[1][f] for r in mine) - len(gone)
                only = sum(r[1][f] and sum(r[1].values()) == 1 for r in mine)
                left = [r for r in left if not r[1][f]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), before, only, sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return out


def audited(spark, docs, labels):
    frame = spark.createDataFrame([(*d, "clash", 7) for d in docs], "doc_id long, text string, lang string, digest string, words int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.failures(frame, marks)).collect()
    got = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in found}
    assert len(got) == len(found)
    return got


def test_all_orders_match_a_plain_count(spark):
    draw = random.Random(3)
    texts = [None, "", "  \n", "a|b", "ÀÉ Ω x y", "\x1c\x85 A", "one " * 300, "x" * 30_000]
    for k in range(40):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice([150, 199, 200, 201, 500]))]
        if k % 3 == 0:
            words += draw.choices(["LOUD", "#", "é"], k=9)
        texts.append(draw.choice([" ", "\t", "\r\n"]).join(words))
    texts += draw.choices(texts, k=20)
    docs = [(k, t, draw.choice(["en", "de", None, ""])) for k, t in enumerate(draw.sample(texts, len(texts)))]
    labels = {k: (draw.randrange(2), draw.choice([0, 1, None])) for k in range(0, len(docs), 3)}
    assert audited(spark, docs, labels) == plain_audit(docs, labels)


def test_repeated_rows_and_rows_without_a_key(spark):
    text = " ".join(f"w{k}" for k in range(250))
    got = audited(spark, [(1, text, "en"), (1, text, "en"), (None, text, "en"), (None, "own " + text, "en")], {})
    assert got["en", "EABCD", 1][:2] == [2, 2]  # one row of each text stays


def test_no_documents(spark):
    assert audited(spark, [], {}) == {}
