"""All copyright holders in these tests are fictitious."""

import textwrap

from duewatch.llm.corpus import read_corpus
from duewatch.llm.license_texts import FULL_TEXTS_DIR, MIT, LICENSE_TEXTS
from duewatch.llm.licenses import built_in_licenses, scan_licenses
from duewatch.llm.queries import document_licenses
from duewatch.sources.tables import from_rows
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows


def test_detects_all_sample_notices_without_false_positives(spark, sample_dir):
    license_by_keyword = {
        "MIT": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    license_by_keyword["All rights"] = "LicenseRef-All-Rights-Reserved"
    texts = collect_sorted_rows(
        read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
    )
    notices = [
        (
            doc_id,
            [line for line in text.split("\n") if "icense" in line or "rights" in line],
        )
        for doc_id, text in texts
    ]
    expected = [
        (
            doc_id,
            sorted(
                {
                    license_by_keyword[k]
                    for k in license_by_keyword
                    for line in lines
                    if k in line
                }
            ),
        )
        for doc_id, lines in notices
    ]
    assert (
        collect_sorted_rows(document_licenses(spark, sample_dir), "doc_id", "licenses")
        == expected
    )


def test_variants_match_and_changed_terms_do_not(spark):
    respelled = (
        MIT.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace('"', "“")
        .replace(" and ", " & ")
    )
    commented = textwrap.indent(
        f"Copyright 2020 A. Nobody\n\n{LICENSE_TEXTS['Apache-2.0']}",
        " * ",
        lambda line: True,
    )
    cases = [
        (
            f"MIT License\r\n\r\nCopyright (c) 2019 Example Ltd\r\nAll rights reserved.\r\n\r\n{MIT}",
            "MIT",
            True,
        ),
        ("© 1999 Someone\n" + textwrap.fill(respelled.upper(), 40), "MIT", True),
        (
            LICENSE_TEXTS["BSD-3-Clause"].replace("1. ", "* ").replace("2. ", "(b) "),
            "BSD-3-Clause",
            True,
        ),
        (
            f"/*\n{commented.replace('http:', 'https:')}\n */\nint main() {{}}",
            "Apache-2.0",
            False,
        ),
        (
            f"{generate_text(1, 100_000)}\n\n{LICENSE_TEXTS['BSD-2-Clause']}",
            "BSD-2-Clause",
            False,
        ),
        (
            "x = 1\n# SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: ISC",
            "ISC",
            False,
        ),
        ("Ask us first.", "House", True),
        (MIT.replace("free of charge", "not free of charge"), None, False),
        ("This is not released under the MIT License.", None, False),
        ("Copyright 2020 A. Nobody", None, False),
        ("", None, False),
        (None, None, False),
    ]
    custom_licenses = from_rows(
        spark,
        [("House", "restricted", "ASK US, first"), ("Void", None, None)],
        "a string, b string, c string",
    )
    rows = [*enumerate(text for text, *_ in cases), (0, cases[0][0]), (None, MIT)]
    result = scan_licenses(
        documents(spark, rows), built_in_licenses(spark).union(custom_licenses)
    )
    expected = [
        (None, None, False),
        (0, "MIT", True),
        *[(doc_id, *case[1:]) for doc_id, case in enumerate(cases)],
    ]
    assert collect_sorted_rows(result, "doc_id", "license", "whole_text") == expected


def test_detects_full_text_of_long_licenses(spark):
    cases = []
    for (
        name
    ) in "Apache-2.0 CC-BY-SA-4.0 CC0-1.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-2.0 Unlicense".split():
        text = (FULL_TEXTS_DIR / f"{name}.txt").read_text(encoding="utf-8")
        cases += [
            (text, name, True),
            (text.partition("END OF TERMS")[0].upper(), name, True),
        ]
        cases.append((f"{generate_text(1, 50)}\n\n{text}", name, False))
    docs = documents(spark, list(enumerate(text for text, *_ in cases)))
    result = collect_sorted_rows(
        scan_licenses(docs, built_in_licenses(spark)), "doc_id", "license", "whole_text"
    )
    assert result == [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, []), built_in_licenses(spark)).isEmpty()
