"""Test PII redaction against Python regexes. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest

from tests.llm import support
from tests.llm.support import sort_rows, make_documents_df, text, collect_sorted_rows
from trendlake.llm import pii, queries

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_entity_spans(body):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, body or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def check(result):
    for row in result.collect():
        assert [
            span[:3] for span in row.spans if span.kind != "term"
        ] == find_entity_spans(row.text)
        body, segments, last_end = row.text or "", [], 0
        for span in (span for span in row.spans if span.end > last_end):
            segments += [body[last_end : span.start], span.replacement]
            last_end = span.end
        assert row.sanitised_text == "".join(segments) + body[last_end:]


def test_sanitises_random_fragments_without_python_udfs(spark):
    fragments = [
        "a@b.co",
        "+1 (555) 010-0199",
        "4111 1111 1111 1111",
        "1.2.3.4",
        *"@.- +",
    ]
    fragments += [
        "256",
        "0",
        "00000000000000000000001",
        "_x",
        "😀",
        "é",
        "\ufeff",
        "\n",
        "٣",
        "7.",
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(1500)
    ]
    result = pii.sanitise(make_documents_df(spark, rows))
    check(result)
    assert not re.search("Python|Arrow|Pandas", support.get_executed_plan(result))


def test_handles_edge_case_rows(spark):
    rows = support.edge_case_rows() + [
        (None, "a@b.co"),
        (1, "one 1.2.3.4"),
        (1, "one 1.2.3.4"),
    ]
    rows.append(
        (2, " é ".join(f"user{n}@example.com 10.0.{n % 300}.1" for n in range(5000)))
    )
    extra_columns = support.conflicting_columns("spans", "risks", "term", "entity")
    docs = make_documents_df(spark, rows, **extra_columns)
    result = pii.sanitise(docs)
    check(result)
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(rows)
    support.assert_extra_columns_preserved(
        result, extra_columns, ["spans", "sanitised_text"]
    )
    redacted_df = pii.replace_in_texts(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert {(9001, None), (1, "one [IP]")} <= set(
        collect_sorted_rows(redacted_df, "doc_id", "text")
    )


def test_long_repetitive_text_avoids_stack_overflow_and_quadratic_time(spark):
    texts = ["1" * 500_000, "1 " * 250_000, "a" * 500_000 + "@", "a@b" + ".c" * 250_000]
    rows = list(enumerate(texts, start=1))
    actual = collect_sorted_rows(
        pii.sanitise(make_documents_df(spark, rows)), "doc_id", "spans.end"
    )
    assert actual == [(1, []), (2, []), (3, []), (4, [500_003])]


def test_generalises_or_removes_terms_that_disclose_an_email(spark):
    rows = [(n, f"write to the big office {n}x") for n in range(97)]
    rows += [
        (100 + n, f"Zelda Brandt: write to zb@example.com {n}x, zelda")
        for n in range(3)
    ]
    docs = make_documents_df(spark, rows)
    assert collect_sorted_rows(pii.find_disclosing_terms(docs), "*") == [
        ("email:zb@example.com", "brandt", 1.0, True),
        ("email:zb@example.com", "zelda", 1.0, False),
    ]
    sanitised_by_id = dict(
        collect_sorted_rows(pii.sanitise(docs), "doc_id", "sanitised_text")
    )
    assert sanitised_by_id[100] == "[REMOVED] B*: write to [EMAIL] 0x, [REMOVED]"
    assert all(sanitised_by_id[doc_id] == body for doc_id, body in rows[:97])


def test_disclosure_equals_pmi_divided_by_information_content(spark):
    rows = [(n, f"harbour {n}x 10.0.0.1") for n in range(4)] + [
        (0, "harbour 0x 10.0.0.1")
    ]
    rows += [(n, "harbour") for n in range(5)] + [(n, "other") for n in range(90)]
    docs = make_documents_df(spark, rows)
    expected = math.log((5 / 100) / (5 / 100 * 10 / 100)) / -math.log(5 / 100)
    assert pii.find_disclosing_terms(docs, 0.7, 2).first().disclosure == pytest.approx(
        expected
    )
    assert pii.find_disclosing_terms(docs, 0.8, 2).isEmpty()


def test_duplicate_texts_count_once_towards_min_support(spark):
    rows = [(n, "Zelda zb@example.com") for n in range(5)] + [
        (n, text(5, n)) for n in range(50)
    ]
    assert collect_sorted_rows(
        pii.find_disclosing_terms(make_documents_df(spark, rows)), "term"
    ) == [("zelda",)]
    assert pii.find_disclosing_terms(
        make_documents_df(spark, rows), min_support=2
    ).isEmpty()


def test_detects_names_at_any_distance_when_supported_by_distinct_texts(spark):
    filler = "and so on " * 10
    texts = [f"Zelda {filler * (n + 1)} zb@example.com" for n in range(10)]
    texts += [f"Quirin {filler * n} qm@example.com" for n in range(10)]
    texts += [
        f"{'Yara' * (n < 2)} {filler * (n + 1)} yara@example.com" for n in range(10)
    ]
    docs = make_documents_df(spark, list(enumerate(texts + [f"{filler} zoo"] * 200)))
    assert collect_sorted_rows(pii.find_disclosing_terms(docs), "*") == [
        ("email:qm@example.com", "quirin", 1.0, False),
        ("email:yara@example.com", "yara", 1.0, False),
        ("email:zb@example.com", "zelda", 1.0, True),
    ]
    assert (
        dict(collect_sorted_rows(pii.replace_in_texts(docs), "*"))[0]
        == f"Z* {filler} [EMAIL]"
    )


@pytest.mark.parametrize(
    "options, far", [({}, []), ({"context_words": None}, ["early", "late"])]
)
def test_single_text_context_window_extends_past_other_numbers(spark, options, far):
    before = "exp 12/27, a b c d card"
    after = "cvc 123 a b c d e f g"
    body = f"Early Zelda Brandt, {before} 4111 1111 1111 1111 {after} Quirin late"
    docs = make_documents_df(
        spark, list(enumerate([body] + [f"{before} {after}"] * 50))
    )
    actual = collect_sorted_rows(pii.find_disclosing_terms(docs, **options), "term")
    assert actual == sort_rows((term,) for term in ["zelda", "brandt", "quirin", *far])


def test_handles_empty_table(spark):
    assert pii.sanitise(make_documents_df(spark, [])).isEmpty()


def test_query_matches_python_reference(spark, sample_dir):
    text_by_id = dict(support.read_document_rows(spark, sample_dir))
    actual = queries.personal_data(spark, sample_dir).collect()
    assert len(actual) == len(text_by_id)
    for row in actual:
        spans = find_entity_spans(text_by_id[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert [
            part for part in row.spans.split(",") if part[:4] not in ("", "term")
        ] == span_strings
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in PATTERNS
        )
        assert spans or not row.spans
    assert any("term" in row.spans for row in actual)
