import hashlib
import random
import re

import pytest

from shelfcast.llm.jobs import personal_data
from shelfcast.llm.pii import find_pii
from tests.llm.documents import make_documents, make_edge_case_documents, table

# All addresses and numbers in this file are synthetic test data.
OBFUSCATED_PII = {
    "jane [at] example [dot] org": "email",
    "jane.roe(AT)mail.example.org": "email",
    "jane dot roe at mail dot example dot org": "email",
    "jane @ example.org": "email",
    "jane AT example.org": "email",
    "jane_at_example_dot_org": "email",
    "&#106;&#x61;ne&commat;example&#46;or&#103;": "email",
    "jane%40example%2Eorg": "email",
    "jаne@exаmple.оrg": "email",
    "ja\u200bne＠exam\u00adple．org": "email",
    "10[.]0[.]0[.]12": "ip",
    "one nine two dot zero dot two dot five five": "ip",
    "١٠.0.0.٧": "ip",
    "four" + " one" * 15: "card",
    "4111 1111 one-one-one-one 111１": "card",
    "plus one five five five, zero one zero, zero one two three": "phone",
    "＋1 (555) 010-zero one two three": "phone",
}

NON_PII_TEXTS = [
    "We met at example.org and left at noon.",
    "MEET US AT EXAMPLE.ORG, or open look_at_me.png.",
    "Fish &#38; chips are 40%2b off &#0; &#x110000; &#55296; &#11;",
    "No one has two or three of these, plus one more.",
    "Buy 3 @ 4.50 each; the dot is at the end.",
    "Version 1.2.3 of the tone, the zone and the weight.",
    "Приходите в 10.30, хорошо?",
]


def is_card_number(digits: str) -> bool:
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    values = [int(digit) for digit in reversed(digits)]
    checksum = sum(values[::2]) + sum(doubled[value] for value in values[1::2])
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: is_card_number(extract_digits(m))),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def run_pii_scan(spark, texts):
    return find_pii(table(spark, make_documents(texts))).orderBy("doc_id").collect()


def test_unobfuscated_spans_match_reference(spark):
    rng = random.Random(0)
    parts = [*"@@..--  ++()_aé012", "a.b", "255", "256", "1.2.3", "555 0100", " one "]
    parts.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(3000)]
    detected_kinds = set()
    for text, row in zip(texts, run_pii_scan(spark, texts), strict=True):
        assert [
            span[:3] for span in row.pii if not span.disguised
        ] == reference_pii_spans(text)
        detected_kinds |= {span.kind for span in row.pii}
    assert len(detected_kinds) == 4


def test_obfuscated_spans_map_to_source_offsets(spark):
    prefix = "\U0001f600 two\u200b [dot] é, see: "
    rows = run_pii_scan(
        spark, [f"{prefix}{obfuscated}; thanks" for obfuscated in OBFUSCATED_PII]
    )
    for (obfuscated, kind), row in zip(OBFUSCATED_PII.items(), rows, strict=True):
        assert (
            kind,
            len(prefix),
            len(prefix + obfuscated),
            True,
        ) in row.pii, obfuscated
        assert row.masked == f"{prefix}<{kind.upper()}>; thanks"


def test_text_without_pii_is_unchanged(spark):
    rows = run_pii_scan(spark, NON_PII_TEXTS)
    assert [(row.pii, row.masked) for row in rows] == [
        ([], text) for text in NON_PII_TEXTS
    ]


def test_overlapping_spans_are_masked_with_one_tag(spark):
    (row,) = run_pii_scan(spark, ["to root@10.0.0.1 and 10.0.0.2."])
    assert [span.kind for span in row.pii] == ["email", "ip", "ip"]
    assert row.masked == "to <EMAIL> and <IP>."


@pytest.mark.parametrize(
    "filler", ["a", "7", "a@", "0.", "+1", " at a", "_at_a", "&#97;", "one "]
)
def test_scan_does_not_hang_on_long_repetitive_input(spark, filler):
    (row,) = run_pii_scan(spark, [f"{filler * 100_000}! jane [at] example.org"])
    assert row.masked.endswith("! <EMAIL>")


def test_edge_case_rows_pass_through_unchanged(spark):
    rows = find_pii(table(spark, make_edge_case_documents())).collect()
    assert len(rows) == len(make_edge_case_documents())
    assert all(
        row.pii == [] and row.masked == row.text and row["a.b"] == "extra"
        for row in rows
    )
    assert find_pii(table(spark, [])).collect() == []


def test_pii_job_spans_and_hashes_match_reference(spark, small_dir, corpus):
    rows_by_id = {row.doc_id: row for row in personal_data(spark, small_dir).collect()}
    assert len(rows_by_id) == len(corpus) and any(
        row.spans for row in rows_by_id.values()
    )
    for doc in corpus:
        spans, row = reference_pii_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == serialized.count(kind)
