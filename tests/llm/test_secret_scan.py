"""Tests for secret spans against Python regexes and for ownership-based verdicts. All credentials are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tarnhouse.llm.secret_scan import scan_secrets
from tests.building import get_final_plan
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, make_documents

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_spans(text):
    spans = [
        ("assign", *match.span())
        for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def get_findings(spark, rows, *fields):
    scanned = scan_secrets(
        make_documents(spark, rows), owner="source", repository="doc_id"
    )
    return scanned.select("doc_id", F.inline("secrets")).select("doc_id", *fields)


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = ["Token=", "api_KEY' : \"", "ſecret=", "passwd", "="]
    parts += ["abc", "0123456789ab", "AKIA", "ABCD2345", " ", "😀", "\n"]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 60))))
        for doc_id in range(300)
    ]
    rows += [
        rows[0],
        rows[1],
        (None, rows[2][1]),
        (None, rows[3][1]),
        (800, "token=abcdef " * 20_000),
        *make_edge_case_rows(),
    ]
    scanned = scan_secrets(
        make_documents(spark, rows), owner="source", repository="doc_id"
    )
    base_spans = F.expr(
        "transform(filter(secrets, span -> span.base), span -> struct(span.kind, span.start, span.end))"
    )
    assert_same_rows(
        scanned.select("doc_id", base_spans),
        [(row[0], plain_spans(row[1] or "")) for row in rows],
    )
    assert not re.search(
        "Python|Pandas|ArrowEval",
        get_final_plan(scanned.select("doc_id", F.size("secrets"))),
    )


def test_owner_and_repository_counts_determine_verdict(spark):
    rows = [
        *((doc_id, "token=Zq81mVx0", "ada") for doc_id in (1, 2, 2)),
        *(
            (doc_id, "token=Hh73kLp2", owner)
            for doc_id, owner in ((3, "ada"), (4, None))
        ),
        *(
            (doc_id, "secret: Tt55nBw9", owner)
            for doc_id, owner in ((5, "ada"), (6, "bo"), (7, "cy"))
        ),
        (8, "password=changeme1", "ada"),
        *((doc_id, "token=Rr20cXy7", "ab"[doc_id % 2]) for doc_id in range(10, 20)),
    ]
    expected = [
        *((doc_id, 1, 2, "live") for doc_id in (1, 2, 2)),
        *((doc_id, 2, 2, "shared") for doc_id in (3, 4)),
        *((doc_id, 3, 3, "example") for doc_id in (5, 6, 7)),
        (8, 1, 1, "example"),
        *((doc_id, 2, 10, "example") for doc_id in range(10, 20)),
    ]
    assert_same_rows(
        get_findings(spark, rows, "n_owners", "n_repositories", "verdict"), expected
    )


def test_heuristic_secret_is_reported_only_if_unique_to_one_owner(spark):
    shared_token = "Xk29" + "mQ7vLp4Z" * 4
    unique_url = "db://app:u7Hq2xKv@host.invalid"
    rows = [
        (1, f"{shared_token} {unique_url}", "ada"),
        (2, shared_token, "bo"),
        (3, f"{shared_token} {shared_token[::-1]}", "cy"),
    ]
    rows.append((4, "ab" * 9 + "z" * 40))
    assert_same_rows(
        get_findings(spark, rows, "kind", "start", "end"),
        [(1, "url", 39, 55), (3, "random", 37, 73)],
    )
