"""Secret scans against Python's regular expressions. All credentials here are made up."""

import hashlib
import re

from storepulse.llm.secret_scan import RULES, Rule, document_secrets, findings_by_document, scan_unseen

SCHEMA = "doc_id long, text string, findings int, rules int"
TEXTS = [
    None, "", "Password = 'abc123' and é token:short; secret=token: abcdefgh", "x AKIA" + "Q" * 16 + " AKIA123 " + "ab" * 15 + "z",
    "API_KEY: abcdef.ghi apikey=AKIA" + "B" * 17, "😀 token=aaaaaa token=bbbbbb", "-----BEGIN RSA PRIVATE KEY-----", "word " * 20000,
    "token=aaaa", "😀 token=aaaaaa token=bbbbbb", "secret=" + "0123456789abcdef" * 3,
]
PATTERNS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24),
}


def expected(text):
    found = [
        (m.start(), kind, name, m.end())
        for kind, (name, (pattern, group, least)) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "") if len(m[group]) >= least
    ]
    return ",".join(f"{name}:{start}:{end}" for start, _, name, end in sorted(found))


def test_every_document_has_its_secrets(spark, scratch_dir):
    documents = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(TEXTS)], SCHEMA)
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r.doc_id: r for r in document_secrets(spark, scratch_dir).collect()}
    assert len(rows) == len(TEXTS)
    for doc_id, text in enumerate(TEXTS):
        base, row = expected(text), rows[doc_id]
        assert ",".join(s for s in row.spans.split(",") if not s.startswith("private_key")) == base
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [base.count(f"{k}:") for k in PATTERNS]
    assert rows[6].spans.startswith("private_key:0:")


def test_only_unseen_texts_and_rules_are_scanned(spark):
    first = spark.createDataFrame([(1, "token=aaaaaa", 0, 0), (2, "token=aaaaaa", 0, 0), (3, None, 0, 0)], SCHEMA)
    ledger = scan_unseen(first)
    assert ledger.count() == 2
    assert scan_unseen(first, ledger).count() == 0

    more = first.union(spark.createDataFrame([(4, "new aaa", 0, 0)], SCHEMA))
    assert [r.rules for r in scan_unseen(more, ledger).collect()] == [[r.key for r in RULES]]
    rules = (*RULES, Rule("triple", 1, "aaa"))
    added = scan_unseen(more, ledger, rules)
    assert sorted(len(r.rules) for r in added.collect()) == [1, 1, 5]
    found = findings_by_document(more, ledger.union(added), rules)
    spans = {r.doc_id: [(f.rule, f.start) for f in r.findings] for r in found.collect()}
    assert spans == {1: [("assign", 0), ("triple", 6), ("triple", 9)], 2: [("assign", 0), ("triple", 6), ("triple", 9)], 3: [], 4: [("triple", 4)]}
    assert scan_unseen(first.limit(0)).count() == 0


def test_a_text_of_many_secrets(spark):
    """A log of 60,000 digests, which a scan in time square to them would not finish."""
    line = "é " + "0123456789abcdef" * 2 + " token=abcdefg;\n"
    documents = spark.createDataFrame([(1, line * 60_000, 0, 0)], SCHEMA)
    [row] = scan_unseen(documents).collect()
    assert [(f.rule, f.start, f.end) for f in row.findings] == [
        (rule, n * len(line) + start, n * len(line) + end) for n in range(60_000) for rule, start, end in (("hex", 2, 34), ("assign", 35, 48))
    ]
