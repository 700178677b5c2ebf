"""Line de-duplication on small rows, and the whole pipeline on a small corpus."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from carelake.llm import lines

LONG = " ".join(f"{a}{b}" for a in "red green blue cyan pink grey teal".split() for b in "one two three four five six seven eight nine ten".split())


def texts_of(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, line string")
    return [tuple(r)[1:] for r in sorted(lines.drop_repeated_lines(docs).collect())]


def test_alike_lines_stay_once(spark):
    other = LONG.replace("greenfour", "greenfive")
    got = texts_of(spark, [f"Alpha beta 12\n\n{LONG}", "own line\nALPHA, beta 97!\n***", f"{other}\nlast", None, "", "\n\n", f"{LONG} "])
    assert got[0] == (f"Alpha beta 12\n\n{LONG}", 3, 0)
    assert got[1] == ("own line\n***", 3, 1)
    assert got[2] in ((f"{other}\nlast", 2, 0), ("last", 2, 1))
    assert got[3][0] is None and got[3][2] == 0
    assert got[4:] == [("", 1, 0), ("\n\n", 3, 0), ("", 1, 1)]


def test_small_edits_in_long_lines_are_found(spark):
    words = (LONG + " " + LONG.replace("e", "i") + " " + LONG.replace("o", "u")).split()
    edited = [" ".join(words[:k] + ["changed"] + words[k + 1:]) for k in range(0, 200, 20)]
    left = [t for t, *_ in texts_of(spark, [" ".join(words), *edited]) if t]
    assert len(left) <= 4
    unlike = " ".join(reversed(words))  # the same words, so the same fingerprint, but far apart in edits
    assert texts_of(spark, [" ".join(words), unlike])[1][2] == 0


def test_numbers_count(spark):
    texts = ["apples", "12 apples", "97 apples", "12 34 56 pears and plums", "pears and plums", "2024", "1999", "31"]
    assert [n for *_, n in texts_of(spark, texts)] == [0, 0, 1, 0, 0, 0, 1, 0]


def test_recall_of_lines_at_the_least_similarity(spark):
    draw = random.Random(5)
    word = lambda n: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    for least, most in ((5, 9), (10, 19), (20, 50)):
        plain, edited = [], []
        for k in range(200):
            words = [word(draw.randint(3, 8)) for _ in range(draw.randint(least, most))]
            plain.append(" ".join(words))
            for i in draw.sample(range(len(words)), len(words) // 5 if k % 2 else 3 * len(words) // 10):
                words[i] = word(len(words[i])) if k % 2 else "q" + words[i][1:]  # another word, or a typo
            edited.append(" ".join(words))
        # Edits that keep the length: the share of changed characters bounds the edit distance.
        alike = [sum(x != y for x, y in zip(a, b)) <= 0.2 * len(a) for a, b in zip(plain, edited)]
        got = texts_of(spark, plain + edited)
        assert not any(n for *_, n in got[:200])
        found = [n for (*_, n), close in zip(got[200:], alike) if close]
        assert len(found) > 120 and sum(found) >= 0.85 * len(found), (least, sum(found), len(found))


def test_lines_unlike_the_first_are_compared_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(lines, "CROWD", 2)
    monkeypatch.setattr(lines, "LEADS", 1)
    draw = random.Random(2)
    parts = [" ".join(f"{a}{draw.randrange(10)}{b}" for a in "klmnp" for b in "rstvw") for _ in range(6)]
    texts = [" ".join(draw.sample(parts, 6)) for _ in range(6)]  # the same passages in another order
    texts = [t.translate(str.maketrans("0123456789", "abcdefghij")) for t in texts]
    got = texts_of(spark, texts + [t + " end" for t in texts])
    assert [n for *_, n in got[6:]] == [1] * 6


def test_lines_that_share_only_what_very_many_have(spark):
    texts = [f"alphabetical order {a}{b}" for a in "abcdefghij" for b in "klmnopqr"]
    assert [n for *_, n in texts_of(spark, texts)] == [0] + [1] * 79


def test_unlike_lines_with_the_same_short_words_share_no_block(spark):
    texts = [f"{a} of the {b} in an {c}" for a, b, c in (("cathedral", "village", "evening"), ("magazine", "printer", "archive"), ("stonework", "bridges", "estuary"))]
    table = lines.with_words(spark.createDataFrame([(t,) for t in texts], "text string"))
    keys = [r[0] for r in table.select(F.explode(lines.blocks())).collect()]
    assert len(set(keys)) == len(keys) > 12


def test_lines_linked_already_are_not_compared_again(spark, monkeypatch):
    compared = []
    alike = lines.alike
    monkeypatch.setattr(lines, "alike", lambda pairs, texts: compared.append(pairs.count()) or alike(pairs, texts))
    texts = [f"{LONG} {end}" for end in "one two three four five six seven eight nine ten eleven twelve".split()]
    assert [n for *_, n in texts_of(spark, texts)] == [0] + [1] * 11
    assert sum(compared) == 11


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_compared_lines_by_brute_force(spark):
    draw = random.Random(8)
    texts = ["a", "a a", "a a a", "b", "a b a", "ab a", "é", "é é é é é"]
    for _ in range(60):
        words = [draw.choice(["a", "bb", "ccc", "dddd", "ééééé"]) for _ in range(draw.randint(5, 14))]
        texts.append(" ".join(words))
        words[draw.randrange(len(words))] = draw.choice(["a", "bx", "a bb"])
        texts.append(" ".join(words))
        del words[draw.randrange(len(words))]
        texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "line long, text string")
    pairs = [(a, b) for a in range(len(texts)) for b in range(a + 1, min(a + 6, len(texts)))]
    got = {tuple(r) for r in lines.alike(spark.createDataFrame(pairs, "a long, b long"), table).collect()}
    want = {(a, b) for a, b in pairs if 5 * edits(texts[a], texts[b]) <= max(len(texts[a]), len(texts[b]))}
    assert got == want and len(want) > 60


def test_no_lines(spark):
    assert texts_of(spark, []) == []
    assert texts_of(spark, [None, None]) == [(None, 0, 0)] * 2


def test_pipeline(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(60), small_dir).columns == docs.columns
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() > 0.5 * docs.count()
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 4096").count() == 0


def test_repeated_rows_and_rows_without_id_pass_all_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").filter("length(text) > 1000").orderBy("doc_id").limit(40).toPandas()
    docs = docs.drop_duplicates("text").reset_index(drop=True)
    ids = docs["doc_id"].astype(object)
    ids[3] = ids[4] = None
    ids[6] = ids[5]  # two texts under one id
    rows = [tuple(r) for r in docs.assign(doc_id=ids).itertuples(index=False)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    clean = spark.createDataFrame([tuple(r) for r in docs.itertuples(index=False)], schema)
    odd = spark.createDataFrame([*rows, rows[0], rows[3], (None, "12 34", "en", "none", 5)], schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        clean, odd = (spark.createDataFrame(stage(spark, d, small_dir).collect(), schema) for d in (clean, odd))
        assert odd.count() == clean.count() > 20
        assert odd.filter("doc_id IS NULL").count() == 2
    packed = corpus_pipeline.packed_sequences(spark, odd, small_dir)
    assert packed.agg({"length": "sum"}).first() == corpus_pipeline.packed_sequences(spark, clean, small_dir).agg({"length": "sum"}).first()
