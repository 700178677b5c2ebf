"""Language prediction on held-out documents; vector links against brute force."""

import math

import numpy as np
import pyarrow as pa

from carelake.llm import language, vector_join


def test_language_of_held_out_documents(spark, medium_dir):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    rows = [r for r in language.identify_documents(spark, medium_dir).collect() if r.held_out]
    assert len(rows) > 200 and all(0 <= r.score <= 1 for r in rows)
    known = [r.lang_pred == truth[r.doc_id] for r in rows if r.lang_pred != "und" and truth[r.doc_id]]
    assert np.mean(known) > 0.95


def test_language_holds_little_text_at_once(spark, monkeypatch):
    taken, grams = [], language.grams
    monkeypatch.setattr(language, "grams", lambda texts: taken.append(texts.nbytes) or grams(texts))
    docs = spark.createDataFrame([], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: run)  # what a task does, here
    model = language.Model(["de", "en"], language.codewords(2), np.zeros((language.BUCKETS + 1, 1), np.float32), np.ones(1))
    batch = pa.RecordBatch.from_pydict({"key": range(4000), "value": ["the and with " * 100] * 4000})
    assert sum(b.num_rows for b in language.identify(docs, model)([batch])) == 4000
    assert max(taken) < 1 << 20 < sum(taken)


def test_language_of_odd_texts(spark):
    texts = [None, "", "123 !!", "é", "the and with " * 3000, "der die und " * 9, "the and with " * 9, "la les une " * 9]
    langs = [None, None, None, None, "en", "de", "en", "fr"]
    docs = spark.createDataFrame([(i, t, g, "x") for i, (t, g) in enumerate(zip(texts, langs))], "doc_id long, text string, lang string, value string")
    got = [r.lang_pred for r in sorted(language.identify(docs, language.train(docs)).collect())]
    assert got[:3] == ["und"] * 3 and got[4:] == langs[4:]
    assert language.train(docs.filter("lang IS NULL")) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}
    assert language.identify(docs.limit(0), None).count() == 0


def test_codewords_are_distinct():
    for k in (1, 2, 3, 4, 6, 7, 30):
        code = language.codewords(k)
        assert len(np.unique(code, axis=0)) == k or k == 1


def brute_force(rows, least):
    def unit(v):
        if not v or any(e is None or not math.isfinite(e) for e in v) or not any(v):
            return None
        v = np.array(v) / max(map(abs, v))
        return v / np.linalg.norm(v)

    units = {i: unit(v) for i, v in rows}
    near = {i: [j for j in units if units[i] is not None and units[j] is not None and len(units[i]) == len(units[j])
                and units[i] @ units[j] >= least - 1e-12] or [i] for i in units}
    group = {i: i for i in units}
    for _ in units:
        group = {i: min(group[j] for j in near[i]) for i in units}
    return {i: (len(near[i]) - 1, group[i], group[i] == i) for i in units}


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 40)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + rng.normal(scale=0.28, size=6)).tolist()) for i in range(300)]
    rows += [(300 + k, rows[k % 5][1]) for k in range(60)]
    odd = [None, [], [0.0] * 6, [math.nan] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.inf] + [0.0] * 5, [1.0, 2.0], [2.0, 4.0], [1e-300] * 6]
    rows += [(400 + k, v) for k, v in enumerate(odd)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, id string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_join.link_vectors(table).collect()}
    assert got == brute_force(rows, 0.9)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_join.link_vectors(none).count() == 0
