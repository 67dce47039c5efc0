"""Test secret spans against Python's ``re`` module, and ownership-based verdicts.

All credentials in this module are fake test data.
"""

import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq

from tests.llm.corpora import EDGE_CASE_ROWS, digest, documents, write_corpus
from tests.support import row_multiset, make_df
from wardflow.llm import queries
from wardflow.llm.secret_scan import find_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def scan_by_brute_force(doc_id, text) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(kind for _, _, kind, _ in spans)
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return doc_id, *(counts[kind] for kind in BASE_RULES), digest(serialized_spans)


def test_base_rule_spans_match_brute_force(spark, samples, tmp_path):
    fragments = [
        "token",
        "API_key",
        "paſſword",
        "toKen",
        "Passwd",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
    ]
    fragments += ["AKIA", "TESTTEST", "0123456789ab", "abc", "😀", "é", "secret=", "x"]
    rng = Random(0)
    rows = [(1000 + n, "".join(rng.choices(fragments, k=150))) for n in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        *[(None, "token=token:abcdefg secret=abcdefg")] * 2,
        (8, "passwd:123456"),
    ]
    rows += [
        (20, "token=abcdef " * 5000),
        (21, f"AKIA{'T' * 15} AKIA{'T' * 16} {'f' * 23}"),
    ]
    sample = pq.read_table(samples / "sf0.001/documents.parquet").to_pydict()
    rows += zip(sample["doc_id"], sample["text"])

    findings_df = queries.secret_findings(spark, write_corpus(tmp_path, rows))
    columns = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    assert row_multiset(findings_df, *columns) == Counter(
        scan_by_brute_force(*row) for row in rows
    )


def test_classifies_secrets_by_ownership_across_repositories(spark, as_if_large):
    rows = [
        *(("token=Tut0rial9", owner, "demo") for owner in ("ann", "bob", None)),
        *(("password: 'Own3dKey7'", "ann", f"fork{n % 30}") for n in range(90)),
        *(("secret=Sh4redKey", owner, "app") for owner in ("ann", "bob")),
        *(("secret=V3ndored1", ("ann", "bob")[n % 2], f"app{n}") for n in range(20)),
        ("api_key = your_key_here", "ann", "app"),
        ("passwd=aaaabbbb", "ann", None),
    ]
    schema = "doc_id long, text string, user string, repo string"
    docs = make_df(spark, schema, [(n, *row) for n, row in enumerate(rows)])
    findings = find_secrets(docs, owner="user", repository="repo").collect()
    assert len(findings) == len(rows)
    assert {
        (rows[f.doc_id][0], f.n_owners, f.n_repositories, f.verdict) for f in findings
    } == {
        ("token=Tut0rial9", 3, 3, "copied"),
        ("password: 'Own3dKey7'", 1, 30, "live"),
        ("secret=Sh4redKey", 2, 2, "live"),
        ("secret=V3ndored1", 2, 20, "copied"),
        ("api_key = your_key_here", 1, 1, "placeholder"),
        ("passwd=aaaabbbb", 1, 1, "placeholder"),
    }


def test_extended_rules_report_only_single_owner_secrets(spark):
    single_owner_secrets = {
        "vendor": "ghp_" + "MadeUp0" * 3,
        "bearer": "Bearer made.up.for.the.test",
        "url": "://user:n0tReal@",
        "opaque": "MadeUp12" * 4,
    }
    shared_secret = "Bearer copied.by.everyone"
    texts = [
        f"ü {'! '.join(single_owner_secrets.values())}! {shared_secret}",
        shared_secret,
        shared_secret,
    ]
    docs = documents(spark, enumerate(texts), source=["a", "b", "c"])
    findings = find_secrets(docs).collect()
    assert sorted(
        (f.kind, texts[f.doc_id][f.start : f.end]) for f in findings
    ) == sorted(single_owner_secrets.items())
