"""Secrets found by the automaton against Python's regular expressions. All texts and secrets are made up for the tests."""

import random
import re
from hashlib import sha256

import pytest

from carelake.llm import secrets
from carelake.llm.secrets import BASE, MORE, Rule

PLAIN = [("assign", r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
         ("access", "(AKIA[A-Z0-9]+)", 16), ("hex", "([0-9a-f]+)", 32),
         ("host_token", "gh[pousr]_([A-Za-z0-9]+)", 36), ("chat_token", "xox[abprs]-([A-Za-z0-9-]+)", 10), ("private_key", "-----BEGIN (?:[A-Z]+ )*PRIVATE KEY(-+)", 5)]


def plain_spans(text):
    found = [(m.start(), k, kind, m.end()) for k, (kind, pattern, least) in enumerate(PLAIN) for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_spans_match_regular_expressions(spark):
    draw = random.Random(4)
    bits = ["password", "PassWd", "secret", "secretoken", "api_key", "apikey", "Token", "ſecret", "=", ":", " ", "  ", "'", '"', "\n", "é", "日本", "AKIA", "AKI", "A", "Z9", "AKIAAKIA",
            "abcdef01", "0" * 32, "f" * 31, "hunter22", "x", "ghp_", "a1B2" * 9, "xoxb-", "-", "-----BEGIN ", "RSA ", "PRIVATE KEY", "-----"]
    texts = ["".join(draw.choices(bits, k=draw.randrange(1, 40))) for _ in range(3000)]
    texts += [None, "", "token=", "password=token= abcdefgh", "password=token=abcdefgh", "ab" * 50_000, "secret = '" + "z" * 100_000, "api key: abcdefghij"]
    frame = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(frame).collect()}
    assert got == {k: plain_spans(t) for k, t in enumerate(texts)}
    assert len({kind for spans in got.values() for kind, *_ in spans}) == 6


def test_repeated_rows_rows_without_key_and_no_rows(spark):
    text = "secret=0123456789"
    frame = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert [len(r.spans) for r in secrets.find_secrets(frame).collect()] == [1, 1, 1]
    assert secrets.find_secrets(frame.limit(0)).collect() == []


def test_fewest_states():
    scan = secrets.combine([secrets.positions("a(b|c)d+"), secrets.positions("xb?y+")])
    assert len(scan.matching) == 7  # nothing, a, ab or ac, x, xb, and the two matches


@pytest.mark.parametrize("pattern", ["a", "(a+b)?", "ab*", "a(bc)+", "a^b+"])
def test_patterns_must_end_in_a_run(pattern):
    with pytest.raises(ValueError):
        secrets.scanner((Rule("odd", pattern),))


def test_secrets_of_documents(spark, medium_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    rows = secrets.find_document_secrets(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        every = plain_spans(texts[r.doc_id])
        base = [s for s in every if s[0] in ("assign", "access", "hex")]
        joined = [",".join(":".join(map(str, s)) for s in some) for some in (base, every)]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == kind for s in base) for kind in ("assign", "access", "hex"))
        assert (r.base_sha256, r.spans) == (sha256(joined[0].encode()).hexdigest(), joined[1])
    assert sum(r.n_assign for r in rows) > 0


def test_rules_can_be_chosen(spark):
    frame = spark.createDataFrame([("k", "id-12345 id-9")], "name string, body string")
    assert secrets.find_secrets(frame, (Rule("number", "id-[0-9]+", 3),), "name", "body").first().spans == [("number", 0, 8)]
    assert len(BASE + MORE) == 6
